"""Decisions from logged class probabilities, and the metrics built on them.

A decision table has one row per (run, model, row) with the true label, the
raw arg-max prediction, the possibly rejected prediction and the confidence.
Every metric groups it by (run, model) in one aggregation; the per-class
tables that precision and recall need have one row per (run, model, class).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortline.functions.text import repair_label
from sortline.schema import CLASS_NAMES

REJECTING_MODELS = ("ANN",)
THRESHOLD = 0.4
GROUP = ["run_id", "model"]


def latest_scores(scores: DataFrame, keys: Sequence[str] = ("run_id", "model", "row_id")) -> DataFrame:
    """The latest score of each key: latest scored_at, then the larger score_id.

    ``max_by`` over a struct ordering is a plain aggregate with map-side
    combine, so a key scored many times never needs a sort of its rows.
    """
    keys = list(keys)
    order = F.struct("scored_at", "score_id")
    return scores.groupBy(*keys).agg(
        F.max_by(F.struct("score_id", "scored_at", "probability"), order).alias("_s")
    ).select(*keys, "_s.score_id", "_s.scored_at", "_s.probability")


def top_class(p: Column) -> tuple[Column, Column]:
    """(confidence, arg-max index with the lowest index on ties)."""
    conf = F.array_max(p)
    return conf, (F.array_position(p, conf) - 1).cast("int")


def class_code(label: Column, names: Sequence[str] = CLASS_NAMES) -> Column:
    """Index of a repaired label in ``names``; null if absent or null."""
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), label)
    return F.when(pos > 0, (pos - 1).cast("int"))


def reject(model: Column, confidence: Column, raw: Column, threshold: float = THRESHOLD, models: Sequence[str] = REJECTING_MODELS) -> Column:
    """-1 for a rejecting model whose confidence is strictly below threshold."""
    return F.when(model.isin(*models) & (confidence < F.lit(threshold)), F.lit(-1)).otherwise(raw).cast("int")


def decisions(scores: DataFrame, rows: DataFrame, threshold: float = THRESHOLD, keep_probability: bool = False) -> DataFrame:
    """One decision per (run, model, row) from its latest non-null score.

    ``rows`` are scan rows (each row_id once) giving split and raw label.
    """
    latest = latest_scores(scores).where(F.col("probability").isNotNull())
    conf, raw = top_class(F.col("probability"))
    scored = latest.select(
        "run_id", "model", "row_id", "probability", conf.alias("confidence"), raw.alias("raw_prediction")
    )
    labels = rows.select("row_id", "split", class_code(repair_label("Class")).alias("label"))
    out = scored.join(labels, "row_id", "left").withColumn(
        "prediction", reject(F.col("model"), F.col("confidence"), F.col("raw_prediction"), threshold)
    )
    cols = ["run_id", "model", "row_id", "split", "label", "raw_prediction", "prediction", "confidence"]
    return out.select(*cols, *(["probability"] if keep_probability else []))


def labelled_test(dec: DataFrame) -> DataFrame:
    return dec.where((F.col("split") == "test") & F.col("label").isNotNull())


def accuracy(dec: DataFrame, group: Sequence[str] = GROUP, prediction: str = "prediction") -> DataFrame:
    """rows, correct and accuracy per group; a rejection is never correct."""
    return dec.groupBy(*group).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(prediction) == F.col("label")).cast("long").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def class_counts(dec: DataFrame, group: Sequence[str] = GROUP, classes: int = len(CLASS_NAMES)) -> DataFrame:
    """Per group and class: support, predicted and hits, for classes that occur
    as a label or a prediction (rejections are nobody's prediction)."""
    group = list(group)
    label_side = dec.select(*group, F.col("label").alias("c"), F.lit(1).alias("_s"), F.lit(0).alias("_p"), (F.col("prediction") == F.col("label")).cast("int").alias("_h"))
    pred_side = dec.where(F.col("prediction") >= 0).select(*group, F.col("prediction").alias("c"), F.lit(0).alias("_s"), F.lit(1).alias("_p"), F.lit(0).alias("_h"))
    del classes
    return (
        label_side.unionByName(pred_side)
        .groupBy(*group, "c")
        .agg(
            F.sum("_s").cast("long").alias("support"),
            F.sum("_p").cast("long").alias("predicted"),
            F.sum("_h").cast("long").alias("hits"),
        )
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def per_class(dec: DataFrame, group: Sequence[str] = GROUP, names: Sequence[str] = CLASS_NAMES) -> DataFrame:
    """Per-class support, predicted, hits, precision, recall, F1 and name."""
    cc = class_counts(dec, group)
    p = _safe_div(F.col("hits"), F.col("predicted"))
    r = _safe_div(F.col("hits"), F.col("support"))
    out = cc.withColumn("precision", p).withColumn("recall", r)
    out = out.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("c") + 1)
    return out.select(*group, F.col("c").cast("int").alias("label"), name.alias("name"), "support", "predicted", "hits", "precision", "recall", "f1")


def weighted_prf(dec: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Support-weighted precision, recall and F1 per group."""
    pc = per_class(dec, group)
    tot = F.sum("support")
    return pc.groupBy(*group).agg(
        (F.sum(F.col("precision") * F.col("support")) / tot).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / tot).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / tot).alias("f1"),
    )


def rejection(dec: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Rejected rows, rejection rate and accuracy on accepted rows."""
    acc = F.col("prediction") != -1
    return dec.groupBy(*group).agg(
        F.count("*").alias("rows"),
        F.count_if(~acc).cast("long").alias("rejected"),
        F.count_if(acc).alias("_a"),
        F.count_if(acc & (F.col("prediction") == F.col("label"))).alias("_ac"),
    ).select(
        *group,
        "rows",
        "rejected",
        (F.col("rejected") / F.col("rows")).alias("rejection_rate"),
        _safe_div(F.col("_ac"), F.col("_a")).alias("filtered_accuracy"),
    )


def confusion(dec: DataFrame, models: DataFrame, group: Sequence[str] = GROUP, classes: int = len(CLASS_NAMES)) -> DataFrame:
    """Dense classes x classes counts per group of ``models``.

    The grid is generated per group with ``explode(sequence)``, then the
    observed counts are left-joined onto it.
    """
    group = list(group)
    counts = (
        dec.where(F.col("prediction") != -1)
        .groupBy(*group, "label", "prediction")
        .agg(F.count("*").alias("n"))
    )
    grid = (
        models.select(*group).distinct()
        .withColumn("label", F.explode(F.sequence(F.lit(0), F.lit(classes - 1))))
        .withColumn("prediction", F.explode(F.sequence(F.lit(0), F.lit(classes - 1))))
    )
    return grid.join(counts, group + ["label", "prediction"], "left").select(
        *group,
        F.col("label").cast("int"),
        F.col("prediction").cast("int"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def normalize_confusion(cells: DataFrame, group: Sequence[str] = GROUP, names: Sequence[str] = CLASS_NAMES) -> DataFrame:
    """Each cell as a share of its true-class row, with class names."""
    group = list(group)
    row_total = F.sum("n").over(Window.partitionBy(*group, "label"))
    arr = F.array(*[F.lit(n) for n in names])
    return cells.select(
        *group,
        "label",
        "prediction",
        F.element_at(arr, F.col("label") + 1).alias("label_name"),
        F.element_at(arr, F.col("prediction") + 1).alias("prediction_name"),
        "n",
        _safe_div(F.col("n"), row_total).alias("share"),
    )


def overfit_gap(dec: DataFrame, group: Sequence[str] = GROUP, high: float = 0.08) -> DataFrame:
    """Train minus test accuracy on raw predictions, relative gap and risk."""
    hit = F.col("raw_prediction") == F.col("label")
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    agg = dec.where(F.col("label").isNotNull()).groupBy(*group).agg(
        F.count_if(is_train).alias("_tn"),
        F.count_if(is_train & hit).alias("_th"),
        F.count_if(is_test).alias("_sn"),
        F.count_if(is_test & hit).alias("_sh"),
    ).where((F.col("_tn") > 0) & (F.col("_sn") > 0))
    tr, te = F.col("_th") / F.col("_tn"), F.col("_sh") / F.col("_sn")
    return agg.select(
        *group,
        tr.alias("train_accuracy"),
        te.alias("test_accuracy"),
        (tr - te).alias("gap"),
        _safe_div(tr - te, tr).alias("relative_gap"),
        F.when(tr - te > F.lit(high), "High").otherwise("Low").alias("risk"),
    )


def cross_entropy(dec: DataFrame, group: Sequence[str] = ("run_id", "model", "split"), floor: float = 1e-7) -> DataFrame:
    """Mean -ln(p[label]) (p raised to ``floor``) and raw accuracy per group."""
    p = F.greatest(F.element_at("probability", F.col("label") + 1), F.lit(floor))
    return dec.where(F.col("label").isNotNull()).groupBy(*group).agg(
        F.count("*").alias("rows"),
        F.avg(-F.ln(p)).alias("loss"),
        F.avg((F.col("raw_prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def threshold_sweep(dec: DataFrame, thresholds: Sequence[float], group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Rejection rate and accuracies per group at each confidence threshold.

    The thresholds are a parameter list, expanded per row with ``explode`` and
    summed map-side, so the pass is one aggregation.
    """
    t = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    expanded = dec.select(*group, "confidence", "raw_prediction", "label", t)
    accepted = F.col("confidence") >= F.col("threshold")
    hit = accepted & (F.col("raw_prediction") == F.col("label"))
    agg = expanded.groupBy(*group, "threshold").agg(
        F.count("*").alias("_n"), F.count_if(~accepted).alias("_r"), F.count_if(accepted).alias("_a"), F.count_if(hit).alias("_h")
    )
    return agg.select(
        *group,
        "threshold",
        (F.col("_r") / F.col("_n")).alias("rejection_rate"),
        _safe_div(F.col("_h"), F.col("_a")).alias("filtered_accuracy"),
        (F.col("_h") / F.col("_n")).alias("accuracy"),
    )
