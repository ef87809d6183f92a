"""Fitted feature state: clip bounds, scaler, label codes; and mini-batches.

Each step follows the estimator/model pattern: ``fit`` runs one distributed
aggregate over the train rows and keeps only the resulting parameters (their
size depends on the number of features or classes, never on rows); ``transform``
applies them to any DataFrame as literal expressions, so applying the state is
a pure projection with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortline.schema import FEATURES, LABEL


class NotFitted(RuntimeError):
    """A transform was asked for before its state was fitted."""


class UnseenLabel(ValueError):
    """A row carries a label the fitted codes do not know."""


# --- clipping -------------------------------------------------------------------


@dataclass
class ClipModel:
    """Per-feature [lower, upper] caps; ``None`` bounds cap nothing."""

    bounds: dict[str, tuple[float | None, float | None]]

    def expr(self, f: str) -> Column:
        lo, hi = self.bounds.get(f, (None, None))
        x = F.col(f)
        out = x
        if lo is not None:
            out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
        if hi is not None:
            out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
        return F.when(x.isNull(), x).otherwise(out)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: self.expr(f) for f in self.bounds})


def fit_clip(df: DataFrame, features: Sequence[str] = FEATURES, width: float = 3.0) -> ClipModel:
    """Mean -/+ ``width`` sample standard deviations of each feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    bounds = {}
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        if m is None or s is None or s != s:
            bounds[f] = (None, None)
        else:
            bounds[f] = (m - width * s, m + width * s)
    return ClipModel(bounds)


# --- scaling --------------------------------------------------------------------


@dataclass
class ScaleModel:
    """``(x - mean) / sd`` per feature; ``sd`` of a constant feature is 1."""

    mean: dict[str, float]
    sd: dict[str, float]
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    def expr(self, f: str) -> Column:
        return (F.col(f) - F.lit(self.mean[f])) / F.lit(self.sd[f])

    def array(self) -> Column:
        return F.array(*[self.expr(f) for f in self.features])

    def transform(self, df: DataFrame, output: str = "scaled") -> DataFrame:
        return df.withColumn(output, self.array())


def fit_scale(df: DataFrame, features: Sequence[str] = FEATURES) -> ScaleModel:
    """Mean and population standard deviation of each feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    mean, sd = {}, {}
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        mean[f] = 0.0 if m is None else float(m)
        sd[f] = 1.0 if (s is None or s != s or s == 0.0) else float(s)
    return ScaleModel(mean, sd, list(features))


# --- label codes ----------------------------------------------------------------


@dataclass
class LabelCodes:
    """Sorted train labels mapped to 0..k-1."""

    labels: list[str]
    counts: dict[str, int] = field(default_factory=dict)

    def code(self, c: str | Column = LABEL) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        if not self.labels:
            return F.lit(None).cast("int")
        codes = F.create_map(*[x for i, lab in enumerate(self.labels) for x in (F.lit(lab), F.lit(i))])
        return F.try_element_at(codes, col).cast("int")

    def check(self, df: DataFrame, label: str = LABEL) -> None:
        """Raise ``UnseenLabel`` if any non-null label has no code."""
        unseen = df.where(F.col(label).isNotNull() & ~F.col(label).isin(self.labels)).select(label).limit(5).collect()
        if unseen:
            raise UnseenLabel(f"labels unseen in train: {sorted({r[0] for r in unseen})}")

    def transform(self, df: DataFrame, label: str = LABEL, output: str = "label") -> DataFrame:
        return df.withColumn(output, self.code(label))

    def table(self, spark) -> DataFrame:
        rows = [(lab, i, int(self.counts.get(lab, 0))) for i, lab in enumerate(self.labels)]
        return spark.createDataFrame(rows, "Class string, code int, n_train bigint")


def fit_labels(df: DataFrame, label: str = LABEL) -> LabelCodes:
    """Distinct non-null labels of ``df`` sorted by code point, with counts.

    The collected table has one row per class.
    """
    rows = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    labels = sorted((r[0] for r in rows), key=lambda s: [ord(ch) for ch in s])
    return LabelCodes(labels, {r[0]: r[1] for r in rows})


# --- the model-ready features ---------------------------------------------------


@dataclass
class Preprocessor:
    """Clip each split by its own bounds, scale by train's, encode labels.

    ``fit`` learns train's state; ``transform`` fails without it. The per-split
    clip bounds follow the original pipeline; pass ``clip_by_split=False`` to
    clip every row with train's bounds, as scoring a new batch needs.
    """

    features: list[str] = field(default_factory=lambda: list(FEATURES))
    label: str = LABEL
    clip_width: float = 3.0
    clip_by_split: bool = True
    train_clip: ClipModel | None = None
    scaler: ScaleModel | None = None
    codes: LabelCodes | None = None

    def fit(self, df: DataFrame, split: str = "split") -> "Preprocessor":
        train = df.where(F.col(split) == "train")
        self.train_clip = fit_clip(train, self.features, self.clip_width)
        self.scaler = fit_scale(self.train_clip.transform(train), self.features)
        self.codes = fit_labels(train, self.label)
        return self

    def _require(self) -> None:
        if self.scaler is None or self.codes is None or self.train_clip is None:
            raise NotFitted("fit the preprocessor on train rows before applying it")

    def clip(self, df: DataFrame, split: str = "split") -> DataFrame:
        from sortline.operators.clean import apply_clip, clip_bounds

        self._require()
        if not self.clip_by_split:
            return self.train_clip.transform(df)
        return apply_clip(df, clip_bounds(df, self.features, split, self.clip_width), self.features, split)

    def transform(self, df: DataFrame, split: str = "split", check_labels: bool = True) -> DataFrame:
        self._require()
        if check_labels and self.label in df.columns:
            self.codes.check(df, self.label)
        clipped = self.clip(df, split)
        out = clipped.withColumn("features", self.scaler.array())
        if self.label in df.columns:
            out = out.withColumn("label", self.codes.code(self.label))
        return out


# --- mini-batches ---------------------------------------------------------------


def assign_minibatches(
    df: DataFrame,
    batch_size: int = 64,
    epochs: int = 3,
    seed: int = 7,
    row_id: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Per epoch, a repeatable shuffle cut into batches of ``batch_size``.

    Each epoch orders the rows by a hash of (seed, epoch, row_id). The global
    position in that order is computed without a single-task sort: the rows are
    range-partitioned on (epoch, hash), each partition's row count is taken,
    and a position is the partition's offset plus the row's index within it.
    """
    spark = df.sparkSession
    n_parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    keyed = df.select(row_id).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))).withColumn(
        "_k", F.xxhash64(F.lit(seed), F.col("epoch"), F.col(row_id))
    )
    ordered = keyed.repartitionByRange(n_parts, "epoch", "_k", row_id).sortWithinPartitions("epoch", "_k", row_id)
    indexed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    from sortline.session import materialize

    indexed = materialize(indexed, "minibatch-order")
    counts = indexed.groupBy("_pid", "epoch").agg(F.count("*").alias("_c"), F.min("_idx").alias("_first"))
    w = Window.partitionBy("epoch").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    pos = indexed.join(F.broadcast(offsets.select("_pid", "epoch", "_off", "_first")), ["_pid", "epoch"]).withColumn(
        "_pos", F.col("_off") + F.col("_idx") - F.col("_first")
    )
    return pos.select(
        row_id,
        F.col("epoch").cast("int").alias("epoch"),
        F.floor(F.col("_pos") / batch_size).cast("long").alias("batch_id"),
        (F.col("_pos") % batch_size).cast("int").alias("pos"),
    )
