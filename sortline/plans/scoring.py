"""Jobs over logged model scores: decisions, rejection and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import scores as SC
from sortline.plans.sql_parts import SCANS_CTE, class_name_sql, label_sql
from sortline.schema import CLASS_NAMES
from sortline.session import materialize
from sortline.sources.tables import read_table, scan_rows

THRESHOLDS = [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def decision_table(spark: SparkSession, folder: str, keep_probability: bool = False) -> DataFrame:
    """Latest decision per (run, model, row), written once for the metric jobs.

    Redelivered score copies need no separate pass: an identical copy cannot
    change which score is latest.
    """
    scores = read_table(spark, folder, "model_scores")
    dec = SC.decisions(scores, scan_rows(spark, folder, ["split", "Class"]), keep_probability=keep_probability)
    return materialize(dec, "decisions")


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One decision per run, model and row with label, predictions and confidence."""
    scores = read_table(spark, folder, "model_scores")
    return SC.decisions(scores, scan_rows(spark, folder, ["split", "Class"]))


_NAMES = "[" + ", ".join(f"'{c}'" for c in CLASS_NAMES) + "]"

DECISIONS_CTE = f"""{SCANS_CTE},
s AS (SELECT DISTINCT * FROM model_scores),
latest AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY run_id, model, row_id ORDER BY scored_at DESC, score_id DESC) = 1),
lab AS (SELECT row_id, split, {label_sql('Class')} AS c FROM scans),
dec AS (
  SELECT l.run_id, l.model, l.row_id, lab.split,
         CAST(CASE WHEN list_contains({_NAMES}, lab.c) THEN list_position({_NAMES}, lab.c) - 1 END AS INTEGER) AS label,
         CAST(list_position(l.probability, list_max(l.probability)) - 1 AS INTEGER) AS raw_prediction,
         CAST(CASE WHEN l.model = 'ANN' AND list_max(l.probability) < 0.4 THEN -1
                   ELSE list_position(l.probability, list_max(l.probability)) - 1 END AS INTEGER) AS prediction,
         list_max(l.probability) AS confidence, l.probability
  FROM latest l LEFT JOIN lab USING (row_id)
  WHERE l.probability IS NOT NULL),
tl AS (SELECT * FROM dec WHERE split = 'test' AND label IS NOT NULL)"""

SCORED_ROWS_SQL = f"""WITH {DECISIONS_CTE}
SELECT run_id, model, row_id, split, label, raw_prediction, prediction, confidence FROM dec"""


def confidence_reject(spark: SparkSession, folder: str) -> DataFrame:
    """The network's decisions with its confidence filter at 0.4."""
    dec = decision_table(spark, folder)
    conf, raw = F.col("confidence"), F.col("raw_prediction")
    return dec.where(F.col("model") == "ANN").select(
        "run_id", "row_id", "confidence", "raw_prediction",
        F.when(conf < F.lit(SC.THRESHOLD), F.lit(-1)).otherwise(raw).cast("int").alias("prediction"),
    )


CONFIDENCE_REJECT_SQL = f"""WITH {DECISIONS_CTE}
SELECT run_id, row_id, confidence, raw_prediction, prediction FROM dec WHERE model = 'ANN'"""


def validation_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy and raw accuracy per run, model and split."""
    return SC.cross_entropy(decision_table(spark, folder, keep_probability=True))


VALIDATION_LOSS_SQL = f"""WITH {DECISIONS_CTE}
SELECT run_id, model, split, CAST(count(*) AS BIGINT) AS rows,
       avg(-ln(greatest(probability[label + 1], 1e-7))) AS loss,
       avg(CASE WHEN raw_prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM dec WHERE label IS NOT NULL GROUP BY run_id, model, split"""


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return SC.labelled_test(decision_table(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy per run and model, a rejection counting as wrong."""
    return SC.accuracy(_test(spark, folder))


ACCURACY_SQL = f"""WITH {DECISIONS_CTE}
SELECT run_id, model, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM tl GROUP BY run_id, model"""


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class support, precision, recall and F1 per run and model."""
    return SC.per_class(_test(spark, folder))


PER_CLASS_CTE = f"""{DECISIONS_CTE},
sides AS (
  SELECT run_id, model, label AS c, 1 AS s, 0 AS p, CASE WHEN prediction = label THEN 1 ELSE 0 END AS h FROM tl
  UNION ALL SELECT run_id, model, prediction AS c, 0, 1, 0 FROM tl WHERE prediction >= 0),
cc AS (SELECT run_id, model, c, sum(s) AS support, sum(p) AS predicted, sum(h) AS hits FROM sides GROUP BY run_id, model, c),
pc AS (SELECT *, CASE WHEN predicted > 0 THEN hits / predicted ELSE 0 END AS precision,
              CASE WHEN support > 0 THEN hits / support ELSE 0 END AS recall FROM cc),
pcf AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM pc)"""

PER_CLASS_METRICS_SQL = f"""WITH {PER_CLASS_CTE}
SELECT run_id, model, CAST(c AS INTEGER) AS label, {class_name_sql('c')} AS name, CAST(support AS BIGINT) AS support,
       CAST(predicted AS BIGINT) AS predicted, CAST(hits AS BIGINT) AS hits, precision, recall, f1 FROM pcf"""


def weighted_prf(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per run and model."""
    return SC.weighted_prf(_test(spark, folder))


WEIGHTED_PRF_SQL = f"""WITH {PER_CLASS_CTE}
SELECT run_id, model, sum(precision * support) / sum(support) AS precision,
       sum(recall * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1
FROM pcf GROUP BY run_id, model"""


def rejection_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected test rows, rejection rate and accuracy on accepted rows."""
    return SC.rejection(_test(spark, folder))


REJECTION_METRICS_SQL = f"""WITH {DECISIONS_CTE}
SELECT run_id, model, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prediction = -1) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE prediction = -1) / count(*) AS rejection_rate,
       CASE WHEN count(*) FILTER (WHERE prediction <> -1) > 0
            THEN count(*) FILTER (WHERE prediction <> -1 AND prediction = label) / count(*) FILTER (WHERE prediction <> -1)
            ELSE 0 END AS filtered_accuracy
FROM tl GROUP BY run_id, model"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 7 x 7 test confusion counts per run and model."""
    dec = decision_table(spark, folder)
    models = dec.where(F.col("split") == "test")
    return SC.confusion(SC.labelled_test(dec), models)


CONFUSION_CTE = f"""{DECISIONS_CTE},
g AS (SELECT DISTINCT run_id, model FROM dec WHERE split = 'test'),
grid AS (SELECT run_id, model, CAST(l.range AS INTEGER) AS label, CAST(p.range AS INTEGER) AS prediction
         FROM g, range(7) l, range(7) p),
cnt AS (SELECT run_id, model, label, prediction, count(*) AS n FROM tl WHERE prediction <> -1 GROUP BY ALL),
cells AS (SELECT grid.run_id, grid.model, grid.label, grid.prediction, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
          FROM grid LEFT JOIN cnt USING (run_id, model, label, prediction))"""

CONFUSION_MATRIX_SQL = f"WITH {CONFUSION_CTE} SELECT * FROM cells"


def confusion_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion cells as shares of their true-class row, with class names."""
    return SC.normalize_confusion(confusion_matrix(spark, folder))


CONFUSION_NORMALIZED_SQL = f"""WITH {CONFUSION_CTE}
SELECT run_id, model, label, prediction, {class_name_sql('label')} AS label_name, {class_name_sql('prediction')} AS prediction_name, n,
       CASE WHEN sum(n) OVER (PARTITION BY run_id, model, label) > 0 THEN n / sum(n) OVER (PARTITION BY run_id, model, label) ELSE 0 END AS share
FROM cells"""


def overfit_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Train minus test raw accuracy per run and model, with the risk flag."""
    return SC.overfit_gap(decision_table(spark, folder))


OVERFIT_GAP_SQL = f"""WITH {DECISIONS_CTE},
a AS (SELECT run_id, model,
             count(*) FILTER (WHERE split = 'train' AND raw_prediction = label) / count(*) FILTER (WHERE split = 'train') AS tr,
             count(*) FILTER (WHERE split = 'test' AND raw_prediction = label) / count(*) FILTER (WHERE split = 'test') AS te
      FROM dec WHERE label IS NOT NULL GROUP BY run_id, model
      HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0)
SELECT run_id, model, tr AS train_accuracy, te AS test_accuracy, tr - te AS gap,
       CASE WHEN tr <> 0 THEN (tr - te) / tr ELSE 0 END AS relative_gap,
       CASE WHEN tr - te > 0.08 THEN 'High' ELSE 'Low' END AS risk FROM a"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The network's rejection/accuracy trade-off over thresholds 0.3 to 0.9."""
    dec = SC.labelled_test(decision_table(spark, folder)).where(F.col("model") == "ANN")
    return SC.threshold_sweep(dec, THRESHOLDS)


THRESHOLD_SWEEP_SQL = f"""WITH {DECISIONS_CTE},
t AS (SELECT unnest({THRESHOLDS}::DOUBLE[]) AS threshold)
SELECT run_id, threshold,
       count(*) FILTER (WHERE confidence < threshold) / count(*) AS rejection_rate,
       CASE WHEN count(*) FILTER (WHERE confidence >= threshold) > 0
            THEN count(*) FILTER (WHERE confidence >= threshold AND raw_prediction = label) / count(*) FILTER (WHERE confidence >= threshold)
            ELSE 0 END AS filtered_accuracy,
       count(*) FILTER (WHERE confidence >= threshold AND raw_prediction = label) / count(*) AS accuracy
FROM tl, t WHERE model = 'ANN' GROUP BY run_id, threshold"""
