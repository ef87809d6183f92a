"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, but no more than a number of
passes over its words. What a capped source cannot take is dealt to the others in
proportion to their weights, until none is above its cap. A source whose target is
1.4 times its words is then taken once as a whole and 0.4 times more: documents in
a seeded order, up to the word where the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortline.llm.rows import ROW, pack, unpack
from sortline.session import materialize

# A word is a run of anything but blanks and the control characters from tab to return.
WORD = r"[^\x20\x09-\x0D]+"
# A source's seeded order is cut into 2^16 slices; only the one holding the end is sorted.
SLICE_BITS = 48


def words(text: Column) -> Column:
    """Number of words in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(groups: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds ``weight``: ``weights`` in turn over the sources by code point, null last.

    Positions are counted by range partitions, so no task holds all sources.
    """
    ordered = materialize(
        groups.repartitionByRange(F.col("source").isNull(), "source")
        .sortWithinPartitions(F.col("source").isNull(), "source")
        .withColumn("_at", F.monotonically_increasing_id()),
        "sources",
    ).withColumn("_part", F.shiftright("_at", 33))
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", before.alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return ordered.join(offsets, "_part").select(
        "source", "source_size", listed[(place % len(weights)).cast("int")].alias("weight")
    )


def fill_targets(sources: DataFrame, share: float, passes: float) -> DataFrame:
    """Adds ``target`` words to sources with ``source_size`` and ``weight``.

    The targets sum to ``share`` of all words, as far as ``passes`` over each source
    allow. Each round deals what the capped sources leave over to the open ones by
    weight and caps those that would exceed their limit, until no source is newly
    capped. Only three sums a round reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(passes))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, -1
    while True:
        capped = F.col("weight") * F.lit(level) > cap
        taken, open_weight, n = sources.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)
        ).first()
        if n == before or not open_weight:
            break
        level, before = (total - (taken or 0.0)) / open_weight, n
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def last_taken(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``last`` for each source: the end of its ``extra`` words in the seeded order.

    Words are summed by slice first. Only the slice in which the sum passes the
    wanted words is sorted by document, and the end that comes closest is chosen.
    """
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    ends = (
        slices.where("words > 0")
        .withColumn("before", upto - F.col("words"))
        .join(sources.select(F.col("source").alias("of"), "extra"), F.col("source").eqNullSafe(F.col("of")))
        .where("before <= extra AND extra < before + words")
        .select("of", F.col("slice").alias("end_slice"), "before", "extra")
    )
    inside = sizes.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("end_slice")))
    passed = F.sum("size").over(Window.partitionBy("of").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0))
    taken = F.col("before") + F.col("passed") - F.col("size") / 2 <= F.col("extra")
    # Below the lowest slice there is nothing to take: null.
    below = F.try_subtract(F.shiftleft(F.col("end_slice"), SLICE_BITS), F.lit(1))
    return (
        inside.withColumn("passed", passed)
        .groupBy("of", "end_slice")
        .agg(F.max(F.when(taken, F.col("order"))).alias("last"))
        .select("of", F.coalesce("last", below).alias("last"))
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    passes: float = 2.0,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Each row, packed, with the number of ``copies`` that the mix takes of it.

    Beside the packed row stand its ``size`` in words and its source's
    ``source_size`` and ``target``. The taken words of a source miss its target by
    at most half a document. The seeded order depends on the seed and the ids
    alone, so reruns agree; rows that repeat an id share its place in the order. A
    source without words has target 0 and is not taken. Null is a source of its own.
    """
    source = F.col(source_col).cast("string")
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    sizes = materialize(
        docs.select(source.alias("source"), words(F.col(text_col)).alias("size"), order.alias("order")).withColumn(
            "slice", F.shiftright("order", SLICE_BITS)
        ),
        "document-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = fill_targets(materialize(numbered(totals, weights), "source-weights"), share, passes)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("long")).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")
    )
    sources = materialize(
        sources.join(last_taken(sizes, sources), F.col("source").eqNullSafe(F.col("of")), "left"), "source-targets"
    ).select(F.col("source").alias("of"), "source_size", "target", "whole", "last")

    rows = pack(docs, source=source, size=words(F.col(text_col)), order=order)
    again = F.coalesce(F.col("order") <= F.col("last"), F.lit(False)).cast("long")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        ROW, "size", "source_size", "target", (F.col("whole") + again).alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as ``plan_mix`` takes it."""
    planned = plan_mix(docs, **options).where("copies > 0")
    return unpack(planned.select(ROW, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))))
