"""Feature jobs: scaling, label codes, the model-ready table and mini-batches."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import features as FT
from sortline.operators.preparation import FeaturePreparation
from sortline.plans.prep import prepared_rows
from sortline.plans.sql_parts import PREPARED_CTE
from sortline.schema import FEATURES
from sortline.session import materialize, work_folder


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every prepared row scaled with train's mean and population deviation."""
    prepared = prepared_rows(spark, folder)
    scaler = FT.fit_scale(prepared.where(F.col("split") == "train"))
    return scaler.transform(prepared).select("row_id", "split", "scaled")


_TRAIN_MOMENTS = ", ".join(
    f"avg({f}) AS m_{f}, CASE WHEN coalesce(stddev_pop({f}), 0) = 0 THEN 1 ELSE stddev_pop({f}) END AS s_{f}"
    for f in FEATURES
)
_SCALED_LIST = "[" + ", ".join(f"(p.{f} - t.m_{f}) / t.s_{f}" for f in FEATURES) + "]"

STANDARD_SCALE_SQL = f"""WITH {PREPARED_CTE},
t AS (SELECT {_TRAIN_MOMENTS} FROM prepared WHERE split = 'train')
SELECT p.row_id, p.split, {_SCALED_LIST} AS scaled FROM prepared p, t"""


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Train labels, sorted, with codes 0..k-1 and their train row counts.

    Fails if a val or test row carries a label train never saw.
    """
    prepared = prepared_rows(spark, folder)
    codes = FT.fit_labels(prepared.where(F.col("split") == "train"))
    codes.check(prepared.where(F.col("split") != "train"))
    return codes.table(spark)


LABEL_ENCODE_SQL = f"""WITH {PREPARED_CTE}
SELECT Class, CAST(row_number() OVER (ORDER BY Class COLLATE "binary") - 1 AS INTEGER) AS code, n_train
FROM (SELECT Class, CAST(count(*) AS BIGINT) AS n_train FROM prepared WHERE split = 'train' AND Class IS NOT NULL GROUP BY Class)"""


def fitted_preprocessor(prepared: DataFrame) -> FT.Preprocessor:
    return FT.Preprocessor().fit(prepared)


def model_ready(spark: SparkSession, folder: str) -> tuple[DataFrame, FT.Preprocessor]:
    """Prepared rows clipped, scaled and label-coded, written once."""
    prepared = prepared_rows(spark, folder)
    pre = fitted_preprocessor(prepared)
    ready = pre.transform(prepared).select("row_id", "split", "features", "label")
    return materialize(ready, "model-ready"), pre


def fit_preprocess(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Model-ready features and label codes for every prepared row.

    The fitted state is saved in ``store`` as a pipeline model, and applied as read back.
    """
    store = store or work_folder(spark, "preparation")
    prepared = prepared_rows(spark, folder)
    Pipeline(stages=[FeaturePreparation()]).fit(prepared).save(store)
    return PipelineModel.load(store).transform(prepared).select("row_id", "split", "features", "label")


_CLIP_BOUNDS = ", ".join(
    f"avg({f}) - 3 * stddev_samp({f}) AS lo_{f}, avg({f}) + 3 * stddev_samp({f}) AS hi_{f}" for f in FEATURES
)
_CLIPPED = ", ".join(
    f"CASE WHEN p.{f} IS NULL OR b.lo_{f} IS NULL THEN p.{f} ELSE least(greatest(p.{f}, b.lo_{f}), b.hi_{f}) END AS {f}"
    for f in FEATURES
)
_FP_SCALED = "[" + ", ".join(f"(c.{f} - t.m_{f}) / t.s_{f}" for f in FEATURES) + "]"

FIT_PREPROCESS_SQL = f"""WITH {PREPARED_CTE},
b AS (SELECT split, {_CLIP_BOUNDS} FROM prepared GROUP BY split),
c AS (SELECT p.row_id, p.split, {_CLIPPED}, p.Class FROM prepared p JOIN b USING (split)),
t AS (SELECT {_TRAIN_MOMENTS} FROM c WHERE split = 'train'),
codes AS (SELECT Class, CAST(row_number() OVER (ORDER BY Class COLLATE "binary") - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT Class FROM c WHERE split = 'train' AND Class IS NOT NULL))
SELECT c.row_id, c.split, {_FP_SCALED} AS features, codes.code AS label
FROM c CROSS JOIN t LEFT JOIN codes USING (Class)"""


def minibatch_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Three epochs of repeatable shuffles of the train rows, in batches of 64."""
    train = prepared_rows(spark, folder).where(F.col("split") == "train")
    return FT.assign_minibatches(train, batch_size=64, epochs=3, seed=7)
