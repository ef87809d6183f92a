"""Aligning the tokens of two tokenizers over the same texts.

Both token sequences cover the same bytes, so each token start lies in exactly one token
of the other side. An as-of merge by document finds it, for the starts of either side;
both directions together give every pair of tokens that overlap. Where tokens of both
sides end at the same byte, the text falls into groups that match as a whole.

How often two token ids are linked is counted in documents, over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sortline.llm.points import chunks, column_texts
from sortline.session import materialize, ship_package

# Characters aligned at once; a longer text is aligned alone.
CHUNK = 1 << 20
# Neither vocabulary has a token across a blank that follows other text, so texts are
# encoded in stretches that start with such a blank and have more than that.
STRETCH = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
# A worker keeps the tokens of this many stretches; then it starts anew.
REMEMBERED = 1 << 20
# Links between token ids whose counts are looked up at once: bounds what a task holds.
BLOCK = 1 << 22


class ByteTokens:
    """A byte-level tokenizer (``tokenizers`` JSON): each character of an entry stands for a byte."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        of_character = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        entries = (self.tokenizer.id_to_token(i) or "" for i in range(self.size))
        self.bytes = [bytes(of_character.get(c, 0) for c in entry) for entry in entries]

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)]


class PieceTokens:
    """A ``sentencepiece`` model, which puts a blank before every text itself."""

    def __init__(self, definition: bytes):
        self.model = SentencePieceProcessor(model_proto=definition)
        self.size = self.model.vocab_size()
        piece = lambda i: self.model.id_to_piece(i)
        one_byte = lambda i: bytes([int(piece(i)[3:5], 16)])
        self.bytes = [
            one_byte(i) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.size)
        ]

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return self.model.encode([stretch[1:] for stretch in stretches], num_threads=1)


def as_text(values: np.ndarray) -> np.ndarray:
    """Each number's decimal digits, right-aligned in a row of bytes, with room for a separator after them."""
    digits = np.array([str(v).rjust(len(str(values.max())), "\0") + "\0" for v in values], "S")
    return np.frombuffer(digits.astype(f"S{len(str(values.max())) + 1}").tobytes(), np.uint8).reshape(len(values), -1)


class Side:
    """One tokenizer's tokens of all remembered stretches, in a row."""

    def __init__(self, tokens: ByteTokens | PieceTokens):
        self.tokens = tokens
        self.lengths = np.array([len(b) for b in tokens.bytes])
        self.digits = as_text(np.arange(tokens.size))
        self.clear()

    def clear(self) -> None:
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, stretches: list[str]) -> np.ndarray:
        """Encodes new stretches; returns whether their tokens spell them."""
        encoded = self.tokens.encode(stretches)
        spelled = [b"".join(map(self.tokens.bytes.__getitem__, ids)) == s.encode() for ids, s in zip(encoded, stretches)]
        ends = self.starts[-1] + np.cumsum([len(ids) for ids in encoded], dtype=np.int64)
        self.ids = np.concatenate([self.ids, *[np.array(ids, np.int64) for ids in encoded]])
        self.starts = np.concatenate([self.starts, ends])
        return np.array(spelled, bool)

    def of(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of remembered stretches, one after the other, and how many each has."""
        first, counts = self.starts[stretches], self.starts[stretches + 1] - self.starts[stretches]
        skipped = np.cumsum(counts) - counts
        return self.ids[np.arange(counts.sum()) + np.repeat(first - skipped, counts)], counts


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, left: bytes, right: bytes):
        self.sides = Side(ByteTokens(left)), Side(PieceTokens(right))
        self.known: dict[str, int] = {}
        self.spelled = np.zeros(0, bool)

    def stretches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' stretches, and how many each text has."""
        split = [STRETCH.split(" " + text) for text in texts]
        new = list(dict.fromkeys(s for text in split for s in text if s not in self.known))
        if len(self.known) + len(new) > REMEMBERED and self.known:
            self.__dict__ |= {"known": {}, "spelled": np.zeros(0, bool)}
            for side in self.sides:
                side.clear()
            return self.stretches(texts)
        self.known |= {s: len(self.known) + i for i, s in enumerate(new)}
        if new:
            left, right = (side.add(new) for side in self.sides)
            self.spelled = np.concatenate([self.spelled, left & right])
        counts = np.array([len(text) for text in split])
        return np.fromiter((self.known[s] for text in split for s in text), np.int64, counts.sum()), counts

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """For each text its token, group and link counts, the digest of its groups, and its linked ids.

        A text whose tokens do not spell it, and an empty one, counts as one without tokens.
        """
        n = len(texts)
        numbers, counts = self.stretches(texts)
        doc = np.repeat(np.arange(n), counts)
        fits = np.array([text != "" for text in texts])
        np.logical_and.at(fits, doc, self.spelled[numbers])
        numbers, doc = numbers[fits[doc]], doc[fits[doc]]
        frames = []
        for side in self.sides:
            ids, per_stretch = side.of(numbers)
            ends = np.cumsum(side.lengths[ids])
            frames.append(pd.DataFrame({"doc": np.repeat(doc, per_stretch), "at": ends - side.lengths[ids], "end": ends, "id": ids}))
        left, right = frames
        a, b = overlaps(left, right)
        shared = np.intersect1d(left["end"], right["end"], assume_unique=True)
        of_group = np.zeros(len(shared), np.int64)
        of_group[:] = left["doc"].to_numpy()[np.searchsorted(left["end"], shared)]
        link_doc = left["doc"].to_numpy()[a]
        linked = left["id"].to_numpy()[a] * self.sides[1].tokens.size + right["id"].to_numpy()[b]
        order = np.lexsort((linked, link_doc))
        link_doc, linked = link_doc[order], linked[order]
        first = np.flatnonzero(np.diff(link_doc, prepend=-1) | np.diff(linked, prepend=-1))
        per_doc = np.concatenate([[0], np.cumsum(np.bincount(link_doc[first], minlength=n))]).astype(np.int32)
        return {
            "n_a": np.bincount(left["doc"], minlength=n),
            "n_b": np.bincount(right["doc"], minlength=n),
            "n_groups": np.bincount(of_group, minlength=n),
            "n_links": np.bincount(link_doc, minlength=n),
            "groups_sha256": self.digests(left, right, shared, n),
            "linked": pa.ListArray.from_arrays(per_doc, linked[first]),
            "times": pa.ListArray.from_arrays(per_doc, np.diff(first, append=len(linked)).astype(np.int32)),
        }

    def digests(self, left: pd.DataFrame, right: pd.DataFrame, shared: np.ndarray, n: int) -> list[str]:
        """SHA-256 of each text's groups: ``a1,a2|b1;a3|b2,b3`` with decimal ids; empty without tokens."""
        groups = [np.searchsorted(shared, tokens["end"]) for tokens in (left, right)]
        sizes = [np.bincount(g, minlength=len(shared)) for g in groups]
        # Tokens of both sides in the order of writing: by group, the left side first.
        before = [np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])]
        width = max(side.digits.shape[1] for side in self.sides)
        written = np.zeros((len(left) + len(right), width), np.uint8)
        doc = np.zeros(len(written), np.int64)
        for side, tokens, group, others, last in zip(self.sides, (left, right), groups, before, "|;"):
            place = np.arange(len(tokens)) + others[group]
            digits = side.digits[tokens["id"].to_numpy()]
            digits[:, -1] = np.where(np.diff(group, append=-1), ord(last), ord(","))
            written[place, width - digits.shape[1] :] = digits
            doc[place] = tokens["doc"]
        used = written != 0
        ends = np.cumsum(np.bincount(doc, weights=used.sum(axis=1), minlength=n).astype(np.int64))
        text = written[used].tobytes()
        starts = np.concatenate([[0], ends[:-1]])
        return [hashlib.sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(starts, ends)]


def overlaps(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows whose tokens share a byte.

    Each token start is merged with the other side's last token that starts no later in
    the same document. Tokens with the same start find each other both ways and count once.
    """
    number = lambda tokens, name: tokens[["doc", "at"]].assign(**{name: np.arange(len(tokens))})
    a, b = number(left, "a"), number(right, "b")
    covering_a = pd.merge_asof(a, b, on="at", by="doc")
    covering_b = pd.merge_asof(b, a.assign(start=a["at"]), on="at", by="doc")
    covering_b = covering_b[covering_b["at"] != covering_b["start"]]
    both = pd.concat([covering_a[["a", "b"]], covering_b[["a", "b"]]])
    return both["a"].to_numpy(np.int64), both["b"].to_numpy(np.int64)


@lru_cache(maxsize=1)
def aligner(left: bytes, right: bytes) -> Aligner:
    return Aligner(left, right)


def align_texts(docs: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """The alignment of each row's text, with its ``id``."""
    models = docs.sparkSession.sparkContext.broadcast((left, right))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(column_texts(batch, "text"), CHUNK):
                ids = batch.column("id").slice(first, len(texts))
                yield pa.record_batch({"id": ids} | aligner(*models.value).align(texts))

    own = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, linked array<long>, times array<int>"
    return docs.mapInArrow(align, f"id {docs.schema['id'].dataType.simpleString()}, {own}")


def link_blocks(counts: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All links with their counts and whether none of the same left id is more frequent, in bounded blocks.

    A block holds whole left ids. There are as many as the vocabulary has, and each has
    at most as many links as the other vocabulary has ids.
    """
    sizes = counts.groupBy("left").count().orderBy("left").collect()
    first, size = 0, 0
    borders = []
    for left, n in sizes:
        if size and size + n > BLOCK:
            borders.append((first, left))
            first, size = left, 0
        size += n
    borders.append((first, sizes[-1][0] + 1) if sizes else (0, 0))
    for low, high in borders:
        block = counts.where((F.col("left") >= low) & (F.col("left") < high)).select("link", "docs", "best").toPandas()
        yield tuple(block.sort_values("link")[name].to_numpy() for name in ("link", "docs", "best"))


def weigh_links(aligned: DataFrame, block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """For each ``row`` its links among the most frequent of their left ids, and the sum of their counts.

    Only links in the block add to either.
    """
    known = aligned.sparkSession.sparkContext.broadcast(block)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, docs, best = known.value
        for batch in batches:
            linked, times = (batch.column(name).flatten().to_numpy() for name in ("linked", "times"))
            at = np.minimum(np.searchsorted(links, linked), len(links) - 1)
            times = np.where(links[at] == linked, times, 0)
            bounds = np.cumsum([0, *batch.column("linked").value_lengths().to_pylist()])
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
            yield pa.record_batch({"row": batch.column("row"), "n_best": total(times * best[at]), "count_sum": total(times * docs[at])})

    return aligned.select("row", "linked", "times").mapInArrow(weigh, "row long, n_best long, count_sum long")


def token_alignment(docs: DataFrame, byte_bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in each text: one row for each row, with its ``id``.

    The byte-level tokenizer (A) reads the text after a blank; the sentencepiece model (B)
    adds that blank itself. Special tokens in a text are plain text. ``n_a`` and ``n_b``
    count tokens, ``n_groups`` the stretches between common token ends, and ``n_links``
    the overlapping pairs. ``n_best`` counts links whose pair of ids occurs in as many
    documents as any of its A id does, and ``count_sum`` adds up those numbers of documents.
    ``groups_sha256`` is the digest of the groups' ids. Null and empty texts, and texts
    that either tokenizer cannot spell, have no tokens.
    """
    ship_package(docs.sparkSession)
    definitions = []
    for path in (byte_bpe_file, piece_file):
        with open(path, "rb") as f:
            definitions.append(f.read())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = align_texts(texts, *definitions).withColumn("row", F.monotonically_increasing_id())
    aligned = materialize(aligned, "aligned-texts")

    left = F.floor(F.col("link") / PieceTokens(definitions[1]).size)
    counts = aligned.select(F.explode("linked").alias("link")).groupBy("link").agg(F.count("*").alias("docs"))
    most = F.max("docs").over(Window.partitionBy("left"))
    counts = materialize(counts.withColumn("left", left).withColumn("best", F.col("docs") == most), "link-counts")
    weighed = [weigh_links(aligned, block) for block in link_blocks(counts) if len(block[0])]
    if not weighed:
        return aligned.drop("row", "linked", "times").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    sums = reduce(DataFrame.unionByName, weighed).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("linked", "times").join(sums, "row").drop("row")
