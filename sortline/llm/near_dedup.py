"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is a bag of five-word shingles with TF-IDF weights. Consistent weighted
sampling draws one (shingle, weight level) from it so that two documents draw the same
with a probability equal to their weighted Jaccard similarity. There are a hundred
draws, and each of sixty bands joins eight of them. Documents of similarity 0.8 then meet
in a bucket with probability 0.998, and those of 0.3, which often just share a common
passage, with probability 0.004. Of documents that meet, the share of equal draws estimates the similarity; unless it is
five standard deviations too low, the similarity is computed exactly from the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortline.llm.buckets import similar_groups
from sortline.llm.points import chunks, column_texts
from sortline.llm.rows import pack, unpack
from sortline.llm.shingles import CELL_BITS, cells, jaccard, mixed, weighted_shingles, word_hashes, word_rarity
from sortline.session import materialize, ship_package

DRAWS = 100
BANDS = 60
ROWS = 8
# Random variates are drawn once into a table of 2^13 rows; a shingle's hash picks its row
# anew for each draw. For drawing, weights are rounded to eighths of their logarithm.
DRAW_BITS = 13
LEVELS = 40
SHINGLES_AT_ONCE = 512


@lru_cache(maxsize=1)
def draw_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An odd multiplier for each draw, and for each weight level and table row its value and step.

    Improved consistent weighted sampling: for weight S, t = floor(ln S / r + beta), and the
    draw is the shingle with the smallest value ln c - r (t - beta + 1), together with its t.
    """
    random = np.random.default_rng(5)
    multipliers = random.integers(0, 1 << 31, DRAWS, np.uint32) * np.uint32(2) + np.uint32(1)
    size = 1 << DRAW_BITS
    r, c, beta = random.gamma(2, 1, size), random.gamma(2, 1, size), random.random(size)
    step = np.floor(np.arange(LEVELS)[:, None] / 8 / r + beta)
    value = np.log(c) - r * (step - beta + 1)
    return multipliers[:, None], value.astype(np.float32).ravel(), step.astype(np.int64).view(np.uint64).ravel()


def draws(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each draw takes from the bag, as one hash of shingle and step."""
    multipliers, values, steps = draw_tables()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    level = np.clip(np.rint(np.log(weights) * 8), 0, LEVELS - 1).astype(np.int64) << DRAW_BITS
    lowest = np.full(DRAWS, np.inf, np.float32)
    drawn = np.zeros(DRAWS, np.uint64)
    each = np.arange(DRAWS)
    for i in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        at = ((multipliers * short[part]) >> np.uint32(32 - DRAW_BITS)) + level[part]
        value = values.take(at)
        first = value.argmin(axis=1)
        best = value[each, first]
        sample = mixed(shingles[part][first] + steps[at[each, first]] * np.uint64(0x9E3779B97F4A7C15))
        drawn = np.where(best < lowest, sample, drawn)
        lowest = np.minimum(best, lowest)
    return drawn


@lru_cache(maxsize=1)
def band_draws() -> np.ndarray:
    """Which draws make up each band."""
    random = np.random.default_rng(6)
    return np.stack([random.permutation(DRAWS)[:ROWS] for _ in range(BANDS)])


def band_keys(drawn: np.ndarray) -> np.ndarray:
    """One key for each band of draws."""
    joined = drawn[band_draws()] * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)
    return mixed(mixed(joined.sum(axis=1, dtype=np.uint64)) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def rarest_share(
    shingles: np.ndarray, weights: np.ndarray, counts: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """The text's rarest shingles that together weigh more than 1 - ``threshold`` of it, without those of no other text.

    Two texts with at least the threshold's similarity have one of these in common: what they
    share weighs at least the threshold's part of each, so it cannot lie in the rest alone.
    With each shingle comes what it and all more frequent ones weigh, the most that the text
    shares with another if this is the rarest shingle of both; last, the text's part of what
    two texts must share. ``counts`` has the number of texts for each shingle cell.
    """
    found = counts[cells(shingles)]
    order = np.lexsort((shingles, found))
    weight = np.cumsum(weights[order], dtype=np.float64)
    size = np.searchsorted(weight, (1 - threshold + 1e-6) * weight[-1], side="right") + 1
    known = np.flatnonzero(found[order[:size]] > 1)
    room = weight[-1] - weight[known] + weights[order[known]]
    return shingles[order[known]], room, (1 - 1e-6) * threshold / (1 + threshold) * weight[-1]


def text_bags(batch: pa.RecordBatch, idf: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, shingles and weights of each text with words."""
    for first, texts in chunks(column_texts(batch, "text")):
        for i, words in enumerate(word_hashes(texts)):
            if len(words):
                yield first + i, *weighted_shingles(words, idf)


def shingle_counts(docs: DataFrame, idf: np.ndarray) -> np.ndarray:
    """The number of texts for each shingle cell.

    Tasks send a row for each cell that they found, so no task holds the counts of several others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, shingles, _ in text_bags(batch, idf):
                counts[np.unique(cells(shingles))] += 1
        used = np.flatnonzero(counts)
        yield pa.record_batch({"cell": used, "n": counts[used]})

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def rare_buckets(docs: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """``id``, ``component`` and a ``bucket`` with ``room`` and ``need`` for each of the text's rarest shingles.

    Near copies of one text have most shingles in common, but hardly the rarest ones, unless
    they are similar enough.
    """
    docs = materialize(docs.select("id", "component", "text"), "crowded-texts")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, idf))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, weights in text_bags(batch, idf):
                buckets, room, need = rarest_share(shingles, weights, counts.value, threshold)
                item = {c: np.full(len(buckets), batch.column(c)[row].as_py()) for c in ("id", "component")}
                yield pa.record_batch(item | {"bucket": buckets.view(np.int64), "room": room, "need": np.full(len(buckets), need)})

    return docs.mapInArrow(deal, "id long, component long, bucket long, room double, need double").distinct()


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``id``, ``content`` (equal for equal bags of shingles), ``bands`` and ``sketch`` of texts with words.

    The sketch has one byte of each draw.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(column_texts(batch, "text")):
                ids, contents, bands, sketches = [], [], [], []
                for i, words in enumerate(word_hashes(texts)):
                    shingles, weights = weighted_shingles(words, idf)
                    if len(shingles):
                        ids.append(batch.column("id")[first + i].as_py())
                        bag = hashlib.blake2b(shingles.tobytes() + weights.tobytes(), digest_size=16)
                        contents.append(bag.digest())
                        drawn = draws(shingles, weights)
                        bands.append(band_keys(drawn))
                        sketches.append(drawn.astype(np.uint8).tobytes())
                if ids:
                    yield pa.record_batch({"id": pa.array(ids, pa.int64()), "content": contents, "bands": bands, "sketch": sketches})

    return docs.mapInArrow(sign, "id long, content binary, bands array<long>, sketch binary")


def similar_texts(pairs: DataFrame, signed: DataFrame, docs: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs of ids whose texts have at least the threshold's weighted Jaccard similarity."""

    @F.pandas_udf("double")
    def equal_draws(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, DRAWS) for side in (left, right))
        return pd.Series((a == b).mean(axis=1))

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        scores, known, known_bag = [], None, None
        for a, b in zip(left, right):
            if b != known:
                known, known_bag = b, weighted_shingles(word_hashes([b])[0], idf)
            scores.append(jaccard(weighted_shingles(word_hashes([a])[0], idf), known_bag))
        return pd.Series(scores, dtype=float)

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        side = lambda end: table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}"))
        return pairs.join(side("a"), "a").join(side("b"), "b")

    margin = 5 * (threshold * (1 - threshold) / DRAWS) ** 0.5
    likely = with_both(pairs, signed, "sketch").where(equal_draws("sketch_a", "sketch_b") >= threshold - margin)
    likely = materialize(likely.select("a", "b"), "likely-pairs")
    return with_both(likely, docs, "text").where(similarity("text_a", "text_b") >= threshold).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``group_id`` of every document that has a near duplicate.

    Groups are the connected components of the pairs with at least ``threshold``
    similarity, named by their smallest id. Documents of equal shingles are one for
    the comparisons. Texts without a word, null ones and rows with a null id have no
    near duplicates. Rows that share an id are one document.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    idf = word_rarity(texts)
    signed = materialize(signatures(texts, idf), "signatures")
    contents = signed.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    contents = materialize(contents, "contents")
    members = signed.join(contents, (F.col("id") == F.col("first")) & (signed["content"] == contents["content"]), "left_semi")
    members = members.select("id", F.explode("bands").alias("bucket")).distinct()
    similar = similar_groups(
        members,
        similar=lambda pairs: similar_texts(pairs, signed, texts, idf, threshold).distinct(),
        finer=lambda ids: rare_buckets(texts.join(ids, "id"), idf, threshold),
    )
    similar = materialize(similar, "similar-texts")

    named = contents.join(similar.withColumnRenamed("id", "first"), "first", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    named = materialize(named.select("content", F.coalesce("component", "first").alias("group_id")), "named-contents")
    return (
        signed.join(named, "content").groupBy(F.col("id").alias("doc_id")).agg(F.min("group_id").alias("group_id"))
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows without those that have a near duplicate of smaller id in their group."""
    groups = near_duplicate_groups(docs, threshold, id_col, text_col)
    extra = materialize(groups.where("doc_id != group_id").select(F.col("doc_id").alias("_id")), "near-copies")
    return unpack(pack(docs, _id=F.col(id_col).cast("long")).join(extra, "_id", "left_anti"))
