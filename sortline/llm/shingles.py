"""Five-word shingles of texts as hashes with TF-IDF weights, in NumPy.

A word is a run of letters and digits in lower case. A shingle that occurs n times in
the text weighs 1 + ln n, times the mean inverse document frequency of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortline.llm.points import chunks, code_points, column_texts, table
from sortline.session import ship_package

SIZE = 5
# Odd multipliers: of characters by place in a word, of words by place in a shingle.
STEP = 0x9E3779B97F4A7C15
PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
# Document frequencies are counted in 2^18 cells by word hash. Words found in fewer
# than one in a hundred documents all weigh the same: what strangers add to a cell
# is far below that share, at any number of documents.
CELL_BITS = 18
RARE = 0.01


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers from 1 to ``size``, modulo 2^64."""
    return np.cumprod(np.full(size, base, np.uint64))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's words, in order.

    All words are hashed at once: running sums of the characters, each times a power
    of ``STEP``, give a word's sum as a difference.
    """
    points, ends = code_points([t.lower() + " " for t in texts])
    inside = table(str.isalnum)[points]
    border = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = border[::2], border[1::2]
    size = 1 << int(len(points)).bit_length()
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(mixed(points.astype(np.uint64)) * powers(STEP, size)[: len(points)], out=sums[1:])
    words = mixed((sums[stops] - sums[starts]) * powers(pow(STEP, -1, 1 << 64), size)[starts])
    return np.split(words, np.searchsorted(starts, ends[1:-1]))


def cells(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def weighted_shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct shingles, sorted, and their weights.

    A text of fewer than five words is one shingle; one without words has none.
    """
    if len(words) == 0:
        return words, np.zeros(0, np.float32)
    size = min(SIZE, len(words))
    n = len(words) - size + 1
    rarity = idf[cells(words)]
    hashes, weights = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    for k in range(size):
        hashes += words[k : n + k] * PLACES[k]
        weights += rarity[k : n + k]
    found, first, counts = np.unique(mixed(hashes), return_index=True, return_counts=True)
    return found, weights[first] / np.float32(size) * (1 + np.log(counts.astype(np.float32)))


def jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight; 0 without shingles."""
    (left, left_weight), (right, right_weight) = a, b
    if len(left) == 0 or len(right) == 0:
        return 0.0
    at = np.minimum(np.searchsorted(right, left), len(right) - 1)
    both = right[at] == left
    shared = float(np.minimum(left_weight[both], right_weight[at[both]]).sum(dtype=np.float64))
    return shared / (float(left_weight.sum(dtype=np.float64)) + float(right_weight.sum(dtype=np.float64)) - shared)


def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by word cell in this part of the table; cell -1 counts all documents."""
    total, counts = 0, np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for _, texts in chunks(column_texts(batch, "text")):
            for words in word_hashes(texts):
                counts[np.unique(cells(words))] += 1
                total += len(words) > 0
    used = np.flatnonzero(counts)
    yield pa.record_batch({"cell": np.append(used, -1), "n": np.append(counts[used], total)})


def word_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of every word cell, over all documents with words.

    It runs from 1 for words in every document to 2 for rare ones. A wider range would
    count the few altered words of near copies for more than all that they share.
    The table has a fixed 2^18 entries, whatever the number of documents.
    """
    ship_package(docs.sparkSession)
    counts = (
        docs.select(F.col(text_col).alias("text"))
        .mapInArrow(count_cells, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .set_index("cell")["n"]
    )
    total = max(int(counts.get(-1, 0)), 1)
    share = np.full(1 << CELL_BITS, RARE)
    found = counts[counts.index >= 0]
    share[found.index.to_numpy()] = np.clip(found.to_numpy() / total, RARE, 1.0)
    return (1.0 + np.log(share) / np.log(RARE)).astype(np.float32)
