"""Counting tokens by byte-pair merging, without producing the tokens.

A word starts as one symbol for each byte. The adjacent pair of lowest rank is merged
again and again: a heap hands out the pairs, and a linked list joins neighbours in place,
so that a word of n bytes takes n log n steps, however long it is. Each merge leaves one
symbol less, so the count is the initial symbols minus the merges.

The split of a text into words, and their normal form, come from the tokenizer's own
file. This holds for tokenizers that drop white space: texts are then counted word by
word, and each worker remembers the counts of words that it has seen.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sortline.llm.rows import ROW, pack
from sortline.session import ship_package

# A worker remembers the counts of so many texts, none longer than this. Others are counted anew.
REMEMBERED = 1 << 20
LONGEST = 64


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair has a rank.

    Of pairs with equal rank the first is merged first.
    """
    end = len(symbols)
    pairs = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(pairs)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    merges = 0
    while pairs:
        rank, left = heapq.heappop(pairs)
        right = after[left]
        if right == end or ranks.get((symbols[left], symbols[right])) != rank:
            continue  # One of the two has been merged since.
        merges += 1
        joined = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        first, following = before[left], after[right]
        after[left] = following
        if following < end:
            before[following] = left
            if (new := ranks.get((joined, symbols[following]))) is not None:
                heapq.heappush(pairs, (new, left))
        if first >= 0 and (new := ranks.get((symbols[first], joined))) is not None:
            heapq.heappush(pairs, (new, first))
    return end - merges


class Remembered(dict):
    """Results of ``compute`` by text, filled in when a text is first asked for."""

    def __init__(self, compute: Callable[[str], int]):
        self.compute = compute

    def __missing__(self, text: str) -> int:
        result = self.compute(text)
        if len(text) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = result
        return result


class TokenCounter:
    """Counts the tokens of texts as the tokenizer with this definition (its JSON file) makes them."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        if "".join(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(" a b ")) != "ab":
            raise ValueError("this tokenizer keeps white space, so words cannot be counted one by one")
        fields = json.loads(definition)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(fields["model"]["merges"])}
        self.word_end = fields["model"]["end_of_word_suffix"] or ""
        self.special = re.compile("|".join(re.escape(t["content"]) for t in fields["added_tokens"]) or r"(?!)")
        # Between blanks stand stretches of raw text; words are what the tokenizer makes of them.
        self.of_stretch = Remembered(self.count_stretch)
        self.of_word = Remembered(self.count_word)

    def count(self, text: str) -> int:
        return sum(map(self.of_stretch.__getitem__, text.replace("\n", " ").split(" ")))

    def count_stretch(self, stretch: str) -> int:
        parts = self.special.split(stretch)
        count = len(parts) - 1
        for part in parts:
            normal = self.tokenizer.normalizer.normalize_str(part)
            count += sum(self.of_word[word] for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        return count

    def count_word(self, word: str) -> int:
        return count_after_merges([*word[:-1], word[-1] + self.word_end], self.ranks)


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Each row, packed, with ``n_tokens``: the tokens of its whole text.

    No token is added at the ends. The strings of special tokens inside a text count as
    one token each. A null or empty text has none. ``tokenizer_file`` is read by the
    caller alone; the workers get its contents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = token_counter(definition.value)
        return pd.Series([counter.count(text) if text else 0 for text in texts], dtype="int64")

    return pack(docs, text=F.col(text_col)).select(ROW, count("text").alias("n_tokens"))
