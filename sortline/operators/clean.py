"""Repairs of labels and measurements, and split-wise statistics fills.

The row-wise repairs are pure projections. The fills that need a statistic of a
split (medians, clip bounds) compute one small table per split and feature and
join it back; that table has one row per split, so joining it is a broadcast of
a handful of rows whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortline.functions.stats import exact_quantiles, to_long
from sortline.functions.text import parse_number, repair_label
from sortline.schema import FEATURES, FOUR_PI, LABEL, TEXT_FEATURES
from sortline.session import materialize


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def repair_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Canonical labels: stripped, upper-cased and with the known typos fixed."""
    return df.withColumn(label, repair_label(label))


def parse_text_numbers(df: DataFrame, columns: Sequence[str] = TEXT_FEATURES) -> DataFrame:
    """Parse measurements stored as text; numeric columns are left alone."""
    present = [c for c in columns if c in df.columns and _is_text(df, c)]
    return df.withColumns({c: parse_number(c) for c in present}) if present else df


def repair_sign(df: DataFrame, column: str = "Area") -> DataFrame:
    """Undo negated values (a typing slip) by taking the absolute value."""
    return df.withColumn(column, F.abs(column)) if column in df.columns else df


def ratio_rule(num: str = "Area", den: str = "ConvexArea") -> Column:
    """``num / den`` where both are present and ``den`` is not 0, else null."""
    return F.when(
        F.col(num).isNotNull() & F.col(den).isNotNull() & (F.col(den) != 0),
        F.col(num).cast("double") / F.col(den).cast("double"),
    )


def perimeter_rule(area: str = "Area", roundness: str = "roundness") -> Column:
    """``sqrt(4*pi*area/roundness)`` where roundness is positive and that is finite, else null."""
    # NaN counts as greater than any number, so the last condition drops it as well.
    length = F.sqrt(F.lit(FOUR_PI) * F.col(area).cast("double") / F.col(roundness))
    return F.when(F.col(area).isNotNull() & (F.col(roundness) > 0) & (length < float("inf")), length)


# The formula fills, in the order they are applied: (column, rule, inputs).
FORMULA_FILLS = [
    ("Solidity", ratio_rule, ("Area", "ConvexArea")),
    ("Perimeter", perimeter_rule, ("Area", "roundness")),
]


def fill_from_formulas(df: DataFrame) -> DataFrame:
    """Rebuild missing values from the other measurements, in rule order."""
    for column, rule, inputs in FORMULA_FILLS:
        if column in df.columns and all(c in df.columns for c in inputs):
            df = df.withColumn(column, F.coalesce(F.col(column).cast("double"), rule(*inputs)))
    return df


def as_doubles(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cast every feature to double, with NaN read as missing."""
    return df.withColumns(
        {
            c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            for c in features
            if c in df.columns
        }
    )


def row_repairs(df: DataFrame, label: str = LABEL) -> DataFrame:
    """All row-wise repairs: labels, text numbers, signs and formula fills.

    The result has every feature as a double; only what the formulas cannot
    rebuild is still missing.
    """
    out = repair_labels(df, label) if label in df.columns else df
    out = parse_text_numbers(out)
    out = repair_sign(out)
    out = fill_from_formulas(out)
    return as_doubles(out)


def split_medians(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    split: str = "split",
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Per split and feature: the median of the present values and the count of
    missing cells it would fill.

    Exact by default (the mean of the two middle values for an even count);
    ``approximate`` uses ``percentile_approx`` for very large tables.
    """
    long = to_long(df, [split], features)
    filled = long.groupBy(split, "feature").agg(
        F.count_if(F.col("value").isNull()).alias("filled"),
    )
    if approximate:
        med = long.groupBy(split, "feature").agg(
            F.percentile_approx("value", 0.5, accuracy).alias("median")
        )
    else:
        med = exact_quantiles(long, [split, "feature"], "value", [0.5], accuracy=accuracy).select(
            split, "feature", F.col("quantile").alias("median")
        )
    return filled.join(med, [split, "feature"], "left").select(
        split, "feature", F.col("median").cast("double").alias("median"), F.col("filled").cast("long")
    )


def wide_by_split(stats: DataFrame, value: str, features: Sequence[str], split: str = "split", prefix: str = "_s_") -> DataFrame:
    """One row per split with one column per feature (``prefix + feature``)."""
    return stats.groupBy(split).agg(
        *[F.max(F.when(F.col("feature") == f, F.col(value))).alias(prefix + f) for f in features]
    )


def fill_with_medians(
    df: DataFrame,
    medians: DataFrame,
    features: Sequence[str] = FEATURES,
    split: str = "split",
    by_split: bool = True,
) -> DataFrame:
    """Fill missing features with medians.

    With ``by_split`` each split uses its own medians; otherwise ``medians``
    holds one set (its ``split`` value ignored) applied to every row, which is
    what scoring a new batch with train's state needs.
    """
    prefix = "_m_"
    if not by_split:
        # One fitted set: its size is the number of features, so it is held as
        # literals in the plan rather than joined.
        values = {r["feature"]: r["median"] for r in medians.select("feature", "median").collect()}
        return df.withColumns({f: F.coalesce(F.col(f), F.lit(values.get(f)).cast("double")) for f in features})
    wide = wide_by_split(medians, "median", features, split, prefix)
    joined = df.join(F.broadcast(wide), split, "left")
    return joined.withColumns({f: F.coalesce(F.col(f), F.col(prefix + f)) for f in features}).drop(
        *[prefix + f for f in features]
    )


def clean(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, medians: DataFrame | None = None) -> DataFrame:
    """Row repairs, then fill what is left with each split's exact median.

    The repaired rows are written once, since the medians take several passes over them.
    Pass ``medians`` (for example train's) to fill every row from that one set
    instead of its own split.
    """
    repaired = row_repairs(df, label)
    if medians is None:
        repaired = materialize(repaired, "repaired-rows")
        return fill_with_medians(repaired, split_medians(repaired, features), features)
    return fill_with_medians(repaired, medians, features, by_split=False)


def clip_bounds(df: DataFrame, features: Sequence[str] = FEATURES, split: str = "split", width: float = 3.0) -> DataFrame:
    """Per split and feature: mean -/+ ``width`` sample standard deviations.

    One wide aggregate computes every feature's moments in a single pass.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"_mean_{f}"), F.stddev_samp(f).alias(f"_sd_{f}")]
    wide = df.groupBy(split).agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            (F.col(f"_mean_{f}") - width * F.col(f"_sd_{f}")).alias("lower"),
            (F.col(f"_mean_{f}") + width * F.col(f"_sd_{f}")).alias("upper"),
        )
        for f in features
    ]
    return wide.select(split, F.inline(F.array(*rows)))


def apply_clip(df: DataFrame, bounds: DataFrame, features: Sequence[str] = FEATURES, split: str = "split", by_split: bool = True) -> DataFrame:
    """Cap each feature to its bounds; null bounds cap nothing."""
    lo, hi = "_lo_", "_hi_"
    wide = bounds.groupBy(split).agg(
        *[F.max(F.when(F.col("feature") == f, F.col("lower"))).alias(lo + f) for f in features],
        *[F.max(F.when(F.col("feature") == f, F.col("upper"))).alias(hi + f) for f in features],
    )
    if by_split:
        joined = df.join(F.broadcast(wide), split, "left")
    else:
        row = wide.drop(split).first()
        joined = df.withColumns({k: F.lit(row[k] if row else None).cast("double") for k in wide.columns if k != split})
    capped = {}
    for f in features:
        x, low, high = F.col(f), F.col(lo + f), F.col(hi + f)
        capped[f] = (
            F.when(x.isNull(), x)
            .when(low.isNotNull() & (x < low), low)
            .when(high.isNotNull() & (x > high), high)
            .otherwise(x)
        )
    return joined.withColumns(capped).drop(*[lo + f for f in features], *[hi + f for f in features])


def clip_report(df: DataFrame, bounds: DataFrame, features: Sequence[str] = FEATURES, split: str = "split") -> DataFrame:
    """Per split and feature: the bounds and how many values each side caps."""
    long = to_long(df, [split], features)
    counts = (
        long.join(F.broadcast(bounds), [split, "feature"])
        .groupBy(split, "feature")
        .agg(
            F.count_if(F.col("value") < F.col("lower")).alias("n_low"),
            F.count_if(F.col("value") > F.col("upper")).alias("n_high"),
        )
    )
    return bounds.join(counts, [split, "feature"], "left").select(
        split,
        "feature",
        "lower",
        "upper",
        F.coalesce("n_low", F.lit(0)).cast("long").alias("n_low"),
        F.coalesce("n_high", F.lit(0)).cast("long").alias("n_high"),
    )
