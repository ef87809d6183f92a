"""Data-quality audits and distribution statistics.

Each returns the small table behind a chart or an audit line. They are one or
two aggregation passes over the rows; the tables they join back (statistics
per split or class and feature) have a row per group, not per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortline.functions.randomness import uniform
from sortline.functions.stats import exact_quantiles, to_long
from sortline.functions.text import is_plain_number, repair_label, strip_white_space
from sortline.schema import FEATURES, LABEL, NUMERIC_FEATURES
from sortline.session import materialize

KDE_FEATURES = ["Area", "Perimeter", "roundness", "Solidity"]
BOX_FEATURES = ["Area", "roundness", "Solidity", "AspectRation"]


def missing_summary(df: DataFrame, columns: Sequence[str] = FEATURES + [LABEL], split: str = "split") -> DataFrame:
    """Null cells per split and column, non-zero counts only."""
    counts = df.groupBy(split).agg(
        F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    long = counts.unpivot([split, "rows"], list(columns), "column", "missing")
    return long.where(F.col("missing") > 0).select(split, "column", F.col("missing").cast("long"), F.col("rows").cast("long"))


def iqr_outliers(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES, approximate: bool = False, accuracy: int = 10000, keep_zero: bool = False) -> DataFrame:
    """Values strictly outside [q1 - 1.5 IQR, q3 + 1.5 IQR] per column.

    Quartiles are exact (interpolated at q*(n-1)) unless ``approximate``.
    """
    long = to_long(df, [], columns, "column").where(F.col("value").isNotNull())
    if approximate:
        qs = long.groupBy("column").agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q")).select(
            "column", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")
        )
    else:
        ex = exact_quantiles(long, ["column"], "value", [0.25, 0.75], accuracy=accuracy)
        qs = ex.groupBy("column").agg(
            F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
            F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"),
        )
    iqr = F.col("q3") - F.col("q1")
    out = (
        long.join(F.broadcast(qs), "column")
        .groupBy("column", "q1", "q3")
        .agg(
            F.count_if((F.col("value") < F.col("q1") - 1.5 * iqr) | (F.col("value") > F.col("q3") + 1.5 * iqr))
            .cast("long")
            .alias("outliers")
        )
    )
    out = out.select("column", F.col("q1").cast("double"), F.col("q3").cast("double"), "outliers")
    return out if keep_zero else out.where(F.col("outliers") > 0)


def label_variants(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Raw spellings of the label, how often each occurs, and its repaired form."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count("*").alias("n"))
        .withColumn("canonical", repair_label(label))
    )


def unit_suffix_audit(df: DataFrame, column: str = "Compactness", marker: str = "cm", examples: int = 5, row_id: str = "row_id") -> DataFrame:
    """Cells containing ``marker`` and the first few distinct such values.

    Examples are ordered by the smallest row_id at which each value occurs;
    the top few are found by a distributed top-k, then folded into one row.
    """
    polluted = df.where(F.col(column).contains(marker))
    values = polluted.groupBy(column).agg(F.min(row_id).alias("_first"), F.count("*").alias("_n"))
    top = values.orderBy("_first", column).limit(examples).select("_first", F.col(column).alias("_v"), F.lit(0).alias("_n"))
    totals = values.select(F.lit(None).cast("long").alias("_first"), F.lit(None).cast("string").alias("_v"), "_n")
    both = top.unionByName(totals)
    return both.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("polluted"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("_v").isNotNull(), F.struct("_first", "_v")))),
            lambda s: s["_v"],
        ).alias("examples"),
    )


def class_balance(df: DataFrame, label: str = LABEL, split: str = "split") -> DataFrame:
    """Rows per class and split, with each class's share of its split."""
    counts = df.where(F.col(label).isNotNull()).groupBy(split, label).agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(split)))


def correlation_matrix(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson r of every ordered pair of features.

    Two aggregation passes: the means, then the sums of products of centred
    values (centring keeps the sums numerically stable). r is null when either
    column is constant.
    """
    feats = list(features)
    means = df.agg(*[F.avg(f).alias(f) for f in feats], *[(F.min(f) < F.max(f)).alias(f"_varies_{f}") for f in feats]).first()
    centred = df.select(*[(F.col(f) - F.lit(means[f] if means[f] is not None else 0.0)).alias(f"_c{i}") for i, f in enumerate(feats)])
    pairs = [(i, j) for i in range(len(feats)) for j in range(i, len(feats))]
    sums = centred.agg(*[F.sum(F.col(f"_c{i}") * F.col(f"_c{j}")).alias(f"_s_{i}_{j}") for i, j in pairs]).first()
    # The sums form a features x features matrix, so the last step is local.
    rows = []
    for i, a in enumerate(feats):
        for j, b in enumerate(feats):
            lo, hi = min(i, j), max(i, j)
            sii, sjj, sij = sums[f"_s_{i}_{i}"], sums[f"_s_{j}_{j}"], sums[f"_s_{lo}_{hi}"]
            r = None
            if means[f"_varies_{a}"] and means[f"_varies_{b}"] and sii > 0 and sjj > 0:
                r = 1.0 if i == j else max(-1.0, min(1.0, sij / math.sqrt(sii * sjj)))
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def _group_moments(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    n = F.count("value")
    s = F.stddev_samp("value")
    return long.groupBy(*keys).agg(
        n.alias("n"), s.alias("s"), F.min("value").alias("lo"), F.max("value").alias("hi")
    ).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))


def _grid_x(points: int) -> F.Column:
    start = F.col("lo") - 3 * F.col("h")
    step = (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(points - 1)
    return start + F.col("point") * step


_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


# Values whose distances to all grid points are held at once.
KDE_VALUES = 2048


def kernel_sums(df: DataFrame, stats: DataFrame, features: Sequence[str], points: int, split: str) -> DataFrame:
    """For each split, feature and grid point, the summed kernel of all values.

    Each task keeps one running total for each curve and returns these alone, so the rows
    that are shuffled follow from the number of tasks, not of values.
    """
    curves = {(r[split], r["feature"]): (r["lo"] - 3 * r["h"], r["hi"] + 3 * r["h"], r["h"]) for r in stats.collect() if r["h"]}

    def add_up(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {curve: np.zeros(points) for curve in curves}
        for chunk in chunks:
            for name, rows in chunk.groupby(split, dropna=False):
                for feature in features:
                    if (curve := (None if pd.isna(name) else name, feature)) in curves:
                        low, high, h = curves[curve]
                        grid, values = np.linspace(low, high, points)[:, None], rows[feature].dropna().to_numpy()
                        for i in range(0, len(values), KDE_VALUES):
                            totals[curve] += np.exp(-0.5 * np.square((grid - values[i : i + KDE_VALUES]) / h)).sum(axis=1)
        yield pd.DataFrame([(*curve, total) for curve, total in totals.items()], columns=[split, "feature", "sums"])

    numbers = df.select(split, *[F.col(f).cast("double").alias(f) for f in features])
    parts = numbers.mapInPandas(add_up, f"{split} string, feature string, sums array<double>")
    return parts.select(split, "feature", F.posexplode("sums").alias("point", "_k")).groupBy(split, "feature", "point").agg(F.sum("_k").alias("_k"))


def kde_by_split(df: DataFrame, features: Sequence[str] = KDE_FEATURES, points: int = 200, split: str = "split") -> DataFrame:
    """Exact Gaussian density on a grid per split and feature; none for a constant feature."""
    keys = [split, "feature"]
    stats = materialize(_group_moments(to_long(df, [split], features).where(F.col("value").isNotNull()), keys), "moments")
    return (
        kernel_sums(df, stats, features, points, split).join(F.broadcast(stats), keys)
        .select(
            split,
            "feature",
            F.col("point").cast("int"),
            _grid_x(points).alias("x"),
            (F.col("_k") * F.lit(_INV_SQRT_2PI) / (F.col("n") * F.col("h"))).alias("density"),
        )
    )


def kde_binned(df: DataFrame, features: Sequence[str] = KDE_FEATURES, points: int = 200, split: str = "split", bins_per_bandwidth: int = 16) -> DataFrame:
    """Gaussian density from pre-binned values; cost independent of rows x grid.

    Values are grouped into bins of width h / ``bins_per_bandwidth``; each
    occupied bin contributes its count at its mean value. The grid and
    bandwidth equal ``kde_by_split``'s, and the error is far below 1% of the
    curve's peak.
    """
    keys = [split, "feature"]
    long = to_long(df, [split], features).where(F.col("value").isNotNull())
    stats = _group_moments(long, keys)
    width = F.col("h") / F.lit(float(bins_per_bandwidth))
    binned = (
        long.join(F.broadcast(stats), keys)
        .withColumn("_bin", F.when(width > 0, F.floor((F.col("value") - F.col("lo")) / width)).otherwise(F.lit(0)))
        .groupBy(*keys, "_bin")
        .agg(F.count("*").alias("_c"), F.avg("value").alias("_m"))
    )
    expanded = binned.join(F.broadcast(stats), keys).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    z = (_grid_x(points) - F.col("_m")) / F.col("h")
    sums = expanded.groupBy(*keys, "point").agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"))
    return (
        sums.join(F.broadcast(stats), keys)
        .select(
            split,
            "feature",
            F.col("point").cast("int"),
            _grid_x(points).alias("x"),
            (F.col("_k") * F.lit(_INV_SQRT_2PI) / (F.col("n") * F.col("h"))).alias("density"),
        )
    )


def box_stats(df: DataFrame, features: Sequence[str] = BOX_FEATURES, by: str = LABEL) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group and feature."""
    keys = [by, "feature"]
    long = to_long(df.where(F.col(by).isNotNull()), [by], features).where(F.col("value").isNotNull())
    q = exact_quantiles(long, keys, "value", [0.25, 0.5, 0.75]).groupBy(*keys).agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n) for p, n in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]]
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return (
        long.join(F.broadcast(q), keys)
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("value") >= low_fence, F.col("value"))).alias("low_whisker"),
            F.max(F.when(F.col("value") <= high_fence, F.col("value"))).alias("high_whisker"),
            F.count_if((F.col("value") < low_fence) | (F.col("value") > high_fence)).cast("long").alias("outliers"),
        )
        .select(by, "feature", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")
    )


def sample_fixed(df: DataFrame, size: int = 1000, seed: int = 42, row_id: str = "row_id") -> DataFrame:
    """Exactly min(size, n) rows, uniform without replacement, repeatable.

    Rows are ranked by a hash of (seed, row_id) and the first ``size`` are taken
    by a distributed top-k (each partition keeps its own best ``size``).
    """
    return df.withColumn("_u", uniform(seed, row_id)).orderBy("_u", row_id).limit(size).drop("_u")


def feature_drift(df: DataFrame, features: Sequence[str] = FEATURES, split: str = "split", reference: str = "train") -> DataFrame:
    """Mean and sample deviation of each split against the reference split."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_samp(f).alias(f"s__{f}")]
    wide = df.groupBy(split).agg(*aggs)
    long = wide.select(
        split,
        F.inline(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m__{f}").alias("mean"), F.col(f"s__{f}").alias("sd")) for f in features])
        ),
    )
    ref = long.where(F.col(split) == reference).select("feature", F.col("mean").alias("train_mean"), F.col("sd").alias("train_sd"))
    return (
        long.where(F.col(split) != reference)
        .join(F.broadcast(ref), "feature", "left")
        .withColumn("smd", F.when(F.col("train_sd") != 0, (F.col("mean") - F.col("train_mean")) / F.col("train_sd")))
        .select(split, "feature", "mean", "sd", "train_mean", "train_sd", "smd")
    )


def _text_is_bad(c: str) -> F.Column:
    t = strip_white_space(c)
    return F.col(c).isNull() | ~is_plain_number(t)


def dirty_row(df: DataFrame, label: str = LABEL) -> F.Column:
    """True for a raw row that needs any repair or fill."""
    lab = F.col(label)
    return (
        F.coalesce(F.col("Area") < 0, F.lit(False))
        | F.col("Perimeter").isNull()
        | F.col("Extent").isNull()
        | _text_is_bad("Solidity")
        | _text_is_bad("Compactness")
        | lab.isNull()
        | (lab != repair_label(label))
    )


def lot_quality(df: DataFrame, lot: str = "lot_code", label: str = LABEL) -> DataFrame:
    """Per lot: rows, dirty rows and share, distinct varieties, the top variety.

    Counting by (lot, variety) first keeps the hot lot to a handful of rows
    after map-side combine; the top variety is then picked per lot from that
    small table.
    """
    tagged = df.select(lot, dirty_row(df, label).alias("_dirty"), repair_label(label).alias("_c"))
    per_class = tagged.groupBy(lot, "_c").agg(F.count("*").alias("_n"), F.count_if("_dirty").alias("_d"))
    ranked = per_class.withColumn(
        "_r",
        F.row_number().over(Window.partitionBy(lot).orderBy(F.col("_c").isNull().asc(), F.col("_n").desc(), F.col("_c").asc())),
    )
    return ranked.groupBy(lot).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum("_d").cast("long").alias("dirty_rows"),
        (F.sum("_d") / F.sum("_n")).alias("dirty_share"),
        F.count("_c").cast("long").alias("classes"),
        F.max(F.when((F.col("_r") == 1) & F.col("_c").isNotNull(), F.col("_c"))).alias("top_class"),
        (
            F.max(F.when((F.col("_r") == 1) & F.col("_c").isNotNull(), F.col("_n")))
            / F.sum(F.when(F.col("_c").isNotNull(), F.col("_n")))
        ).alias("top_share"),
    )


def late_arrivals(df: DataFrame, captured: str = "captured_at", ingested: str = "ingested_at") -> DataFrame:
    """Per UTC capture day: rows and how many landed over 1 hour, 1 day, 7 days late."""
    micros_per_day = 86_400_000_000
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(captured)) / micros_per_day).cast("int"))
    delay = F.unix_micros(F.col(ingested)) - F.unix_micros(F.col(captured))
    hour, d1 = 3_600_000_000, micros_per_day
    return (
        df.select(day.alias("day"), delay.alias("_d"))
        .groupBy("day")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_d") > hour).cast("long").alias("late_1h"),
            F.count_if(F.col("_d") > d1).cast("long").alias("late_1d"),
            F.count_if(F.col("_d") > 7 * d1).cast("long").alias("late_7d"),
            F.floor(F.max("_d") / 1_000_000).cast("long").alias("max_delay_s"),
        )
    )
