"""Exact quantiles that scale, and other grouped statistics.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a group of billions of rows. The
exact quantile here is a selection in distributed passes instead, the same at
any size:

1. ``percentile_approx`` brackets each wanted rank within a narrow value window;
2. one aggregation counts the values below each window as one row, and those in
   it by distinct value, so a frequent value is one row too;
3. running totals over range partitions give every candidate its rank, and the
   wanted order statistics are interpolated linearly at position q*(n-1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortline.session import materialize


def running_totals(df: DataFrame, keys: Sequence[str], order: str, amount: str, output: str = "before") -> DataFrame:
    """Adds the sum of ``amount`` over the earlier rows of each group, nulls first.

    Rows are range-partitioned on the group and the order. Each partition sums its own
    rows, and the sums of the partitions before it are added, so no task needs a whole
    group.
    """
    place = [*keys, F.col(order).asc_nulls_first()]
    ordered = df.repartitionByRange(*place).sortWithinPartitions(*place).withColumn("_part", F.spark_partition_id())
    ordered = materialize(ordered, "ordered")
    inside = Window.partitionBy("_part", *keys).orderBy(F.col(order).asc_nulls_first())
    earlier = Window.partitionBy(*keys).orderBy("_part")
    before = lambda column, window: F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    parts = ordered.groupBy("_part", *keys).agg(F.sum(amount).alias("_total"))
    offsets = parts.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_part").alias("_at"), before("_total", earlier).alias("_offset"))
    same = F.col("_part") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return (
        ordered.withColumn("_own", before(amount, inside))
        .join(offsets, same)
        .withColumn(output, F.col("_own") + F.col("_offset"))
        .select(*df.columns, output)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group of ``keys``.

    Returns one row per group and quantile: ``keys``, ``prob``, ``quantile`` and
    ``n`` (the group's count of non-null values). Groups without values are
    absent.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    base = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*keys, F.col(value).cast("double").alias("_v"))
    # The sketch's rank error is at most n / accuracy; the window is three times as wide.
    margin = 3.0 / accuracy
    edges = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    stats = base.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    wanted = []
    for i, p in enumerate(probs):
        at = F.lit(p) * (F.col("n") - 1)
        # In a small group the margin is less than one rank, so its window is open.
        few = F.col("n") <= accuracy
        low = F.when(few | F.lit(p <= margin), float("-inf")).otherwise(F.col("_edges")[2 * i])
        high = F.when(few | F.lit(p >= 1 - margin), float("inf")).otherwise(F.col("_edges")[2 * i + 1])
        wanted.append(F.struct(
            F.lit(p).alias("prob"), low.alias("_low"), high.alias("_high"),
            F.floor(at).alias("_rank"), (at - F.floor(at)).alias("_part_way"),
        ))
    targets = materialize(stats.select(*keys, "n", F.inline(F.array(*wanted))), "quantile-targets")

    group = [*keys, "prob"]
    counted = (
        base.join(targets, keys)
        .where(F.col("_v") <= F.col("_high"))
        .groupBy(*group, "n", "_rank", "_part_way", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v"))
        .agg(F.count("*").alias("_count"))
    )
    ranked = running_totals(counted, group, "_v", "_count")
    holds = lambda rank: F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("_count")), F.col("_v")))
    last = F.col("n") - 1
    found = ranked.groupBy(*group, "n", "_part_way").agg(
        holds(F.col("_rank")).alias("_first"), holds(F.least(F.col("_rank") + 1, last)).alias("_second")
    )
    first = F.coalesce("_first", F.raise_error(F.lit("a quantile lies outside its window")).cast("double"))
    between = F.when(F.col("_part_way") > 0, F.col("_part_way") * (F.col("_second") - first)).otherwise(0.0)
    return found.select(*group, (first + between).alias("quantile"), "n")


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (``name``, ``value``) rows, all cast to double."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), name, value
    )
