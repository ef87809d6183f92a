"""Passages that repeat across documents, wherever they stand in the text.

A shared passage seldom starts where a line does, so every stretch of 27 words counts
as a paragraph, and the smallest hash of its five-word shingles is its MinHash.
Neighbouring paragraphs mostly have the same one; about one for twelve words remains. A
passage of 50 words holds two paragraphs that do not overlap, so it has at least two
MinHashes. Two in a row and their distance make a band, and documents that share a
band are candidates.

They are compared with the first document that has the band. From the shared place
the match grows in both directions, over small edits. The first document may hold only
a short quote of what others share, or a common sentence in other company. Where a match
is too short, every stretch of the wanted length around the band is therefore looked up
as a whole, in all documents with the band: equal stretches are certain matches, so one
comparison with the first of them is enough, however many share the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortline.llm.components import connected_components
from sortline.llm.points import chunks, column_texts
from sortline.llm.shingles import PLACES, SIZE, STEP, mixed, powers, word_hashes
from sortline.session import materialize, ship_package

# Shingles in a paragraph of 27 words.
PARAGRAPH = 23
# Matches this many words apart in both texts are one passage.
EDIT = 4


def paragraph_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bands of a text: where their first shingle stands, and their hashes."""
    n = len(words) - SIZE + 1
    if n < PARAGRAPH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = mixed(sum(words[k : n + k] * PLACES[k] for k in range(SIZE)))
    # Of equal hashes the last one counts, so that a repeated word gives few keys.
    backwards = np.lib.stride_tricks.sliding_window_view(hashes[::-1], PARAGRAPH)
    places = np.unique(n - 1 - np.arange(len(backwards)) - backwards.argmin(axis=1))
    one, two = hashes[places[:-1]], hashes[places[1:]]
    bands = mixed(one * PLACES[0] + two * PLACES[1] + np.diff(places).astype(np.uint64))
    return places[:-1], bands.view(np.int64)


def stretch_keys(words: np.ndarray, places: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every stretch of ``least`` words around the shingles at ``places``."""
    n = len(words) - least + 1
    places = places[places + SIZE <= len(words)]
    if n < 1 or len(places) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.clip(places + SIZE - least, 0, n), 1)
    np.add.at(edges, np.clip(places + 1, 0, n), -1)
    starts = np.flatnonzero(np.cumsum(edges[:n]))
    size = 1 << len(words).bit_length()
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(STEP, size)[: len(words)], out=sums[1:])
    hashes = mixed((sums[starts + least] - sums[starts]) * powers(pow(STEP, -1, 1 << 64), size)[starts])
    return starts, hashes.view(np.int64)


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words from the start on are equal."""
    done, step, n = 0, 64, min(len(a), len(b))
    while done < n:
        differ = np.flatnonzero(a[done : done + step][: n - done] != b[done : done + step][: n - done])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return n


def common_passages(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int]], least: int) -> list[tuple[int, int, int, int]]:
    """Start and length in both texts of the passages around the given shared places."""
    runs: list[list[int]] = []
    for at, other in sorted(places):
        last = runs[-1] if runs else None
        inside = last and at < last[1] and last[2] <= other < last[3]
        if inside and (last[1] - last[0] >= least or at - last[0] == other - last[2]):
            continue
        before = agreeing(a[:at][::-1], b[:other][::-1])
        after = agreeing(a[at:], b[other:])
        run = [at - before, at + after, other - before, other + after]
        if last and 0 <= run[0] - last[1] <= EDIT and 0 <= run[2] - last[3] <= EDIT:
            last[1], last[3] = run[1], run[3]
        else:
            runs.append(run)
    return [(s, e - s, o, x - o) for s, e, o, x in runs if e - s >= least and x - o >= least]


def too_short(found: list[tuple[int, int, int, int]], at: int, other: int) -> bool:
    """Whether no passage holds the place in both texts."""
    return not any(s <= at < s + n and o <= other < o + m for s, n, o, m in found)


def meetings(keyed: DataFrame) -> DataFrame:
    """Pairs of documents (``a`` > ``b``) to compare, and the ``places`` of their common keys.

    Every place of a key meets the first one; further places in the first document meet
    the last document.
    """
    ends = keyed.groupBy("key").agg(F.min(F.struct("id", "place")).alias("first"), F.max(F.struct("id", "place")).alias("last"))
    ends = materialize(ends.where("first.id < last.id"), "shared-keys")
    led = F.col("id") > F.col("first.id")
    place = F.struct(
        F.when(led, F.col("place")).otherwise(F.col("last.place")).alias("at"),
        F.when(led, F.col("first.place")).otherwise(F.col("place")).alias("other"),
        "key",
    )
    pairs = keyed.join(ends, "key").select(F.when(led, F.col("id")).otherwise(F.col("last.id")).alias("a"), F.col("first.id").alias("b"), place.alias("place"))
    return materialize(pairs.groupBy("a", "b").agg(F.collect_set("place").alias("places")), "passage-pairs")


def repeated_passages(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every passage of at least ``least`` words that another document has too.

    Returns ``doc_id``, ``start`` and ``words`` (counted in words), ``other_id``, the
    document it was matched with, ``group_id``, the smallest id among all documents
    connected by passages, and ``removed``: whether the match removes this copy. The copy
    in the document with the smaller id stays, so each passage stays somewhere.
    Null and short texts have none; rows that share an id are one document, and rows
    with a null id are left out.
    """
    if least - SIZE + 1 < 2 * PARAGRAPH:
        raise ValueError("passages under 50 words may hold fewer than two paragraphs")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, part in chunks(column_texts(batch, "text")):
                found = [paragraph_keys(words) for words in word_hashes(part)]
                own = np.repeat(ids[first : first + len(part)], [len(p) for p, _ in found])
                yield pa.record_batch({
                    "id": own,
                    "place": np.concatenate([p for p, _ in found]).astype(np.int32),
                    "key": np.concatenate([k for _, k in found]),
                })

    keyed = materialize(texts.mapInArrow(keys, "id long, place int, key long"), "paragraph-keys")

    @F.pandas_udf("struct<found:array<struct<start_a:int,words_a:int,start_b:int,words_b:int>>,short:array<long>>")
    def compare(left: pd.Series, right: pd.Series, places: pd.Series) -> pd.DataFrame:
        passages, short, known, known_words = [], [], None, None
        for a, b, shared in zip(left, right, places):
            if b != known:
                known, known_words = b, word_hashes([b])[0]
            found = common_passages(word_hashes([a])[0], known_words, [(p["at"], p["other"]) for p in shared], least)
            passages.append(found)
            short.append([p["key"] for p in shared if too_short(found, p["at"], p["other"])])
        return pd.DataFrame({"found": passages, "short": short})

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
        )
        return materialize(both.select("a", "b", compare("text_a", "text_b", "places").alias("match")).select("a", "b", "match.*"), "passages")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column("id").to_numpy(), batch.column("places")
            for first, part in chunks(column_texts(batch, "text")):
                found = [stretch_keys(words, np.array(places[first + i].as_py()), least) for i, words in enumerate(word_hashes(part))]
                yield pa.record_batch({
                    "id": np.repeat(ids[first : first + len(part)], [len(p) for p, _ in found]),
                    "place": np.concatenate([p for p, _ in found]).astype(np.int32),
                    "key": np.concatenate([k for _, k in found]),
                })

    pairs = meetings(keyed)
    matched = compared(pairs)
    unsettled = keyed.join(matched.select(F.explode("short").alias("key")).distinct(), "key")
    around = unsettled.groupBy("id").agg(F.collect_set("place").alias("places")).join(texts, "id")
    further = meetings(materialize(around.mapInArrow(stretches, "id long, place int, key long"), "stretch-keys"))
    # Pairs that meet again are compared at all their places, so that edits are bridged.
    again = further.join(pairs.select("a", "b", F.col("places").alias("before")), ["a", "b"], "left")
    again = again.select("a", "b", F.concat("places", F.coalesce("before", F.array())).alias("places"))
    matched = matched.join(further.select("a", "b"), ["a", "b"], "left_anti").unionByName(compared(again))
    matched = materialize(matched.select("a", "b", F.explode("found").alias("found")).select("a", "b", "found.*").distinct(), "passages")
    groups = materialize(connected_components(matched.select("a", "b").distinct()), "passage-groups")
    sides = F.array(
        F.struct(F.col("a").alias("id"), F.col("start_a").alias("start"), F.col("words_a").alias("words"), F.col("b").alias("other_id"), F.lit(True).alias("removed")),
        F.struct(F.col("b").alias("id"), F.col("start_b").alias("start"), F.col("words_b").alias("words"), F.col("a").alias("other_id"), F.lit(False).alias("removed")),
    )
    return (
        matched.select(F.inline(sides))
        .distinct()
        .join(groups, "id")
        .select(F.col("id").alias("doc_id"), "start", "words", "other_id", F.col("component").alias("group_id"), "removed")
    )
