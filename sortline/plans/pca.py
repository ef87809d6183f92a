"""Projection jobs: components of the train features and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortline.operators import features as FT
from sortline.operators import pca as P
from sortline.plans.features import model_ready
from sortline.plans.prep import clean_table_written
from sortline.schema import FEATURES, LABEL
from sortline.session import materialize, spread


def fitted_pca(ready: DataFrame, k: int = 10) -> P.PCAModel | None:
    return P.fit_pca(ready.where(F.col("split") == "train"), k)


def pca_fit(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The leading components of the clipped, scaled train features; none for k = -1."""
    if k == -1:
        return spark.createDataFrame([], P.TABLE_SCHEMA)
    ready, _ = model_ready(spark, folder)
    return P.require(fitted_pca(ready, k)).table(spark)


def projected(spark: SparkSession, folder: str, k: int = 10):
    """Every prepared row projected on train's components, written once.

    With k = -1 the scaled features themselves stand in for the projection.
    Returns (rows with ``pcs`` and ``label``, preprocessor, PCA model).
    """
    ready, pre = model_ready(spark, folder)
    model = fitted_pca(ready, k)
    rows = model.transform(ready) if model else ready.withColumn("pcs", F.col("features"))
    out = rows.select("row_id", "split", "pcs", "label")
    return spread(materialize(out, "projected")), pre, model


def pca_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Every split projected on train's ten components, unwhitened."""
    return projected(spark, folder)[0]


def _clean_train(spark: SparkSession, folder: str) -> DataFrame:
    return clean_table_written(spark, folder).where(F.col("split") == "train")


def pca_projection_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned train rows on their two leading components, null labels as Unknown."""
    return projection_2d(_clean_train(spark, folder))


def projection_2d(train: DataFrame) -> DataFrame:
    rows = FT.fit_scale(train).transform(train, "features")
    model = P.fit_pca(rows, 2)
    pcs = model.project("features")
    return rows.select(
        "row_id", pcs[0].alias("pc1"), pcs[1].alias("pc2"), F.coalesce(F.col(LABEL), F.lit("Unknown")).alias(LABEL)
    )


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Explained and cumulative variance ratio of all components, against 95%."""
    return variance_table(_clean_train(spark, folder))


def variance_table(train: DataFrame) -> DataFrame:
    model = P.fit_pca(FT.fit_scale(train).transform(train, "features"), len(FEATURES))
    table = train.sparkSession.createDataFrame(
        [(i + 1, float(r)) for i, r in enumerate(model.ratio)], "component int, ratio double"
    )
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return table.withColumn("cumulative", F.sum("ratio").over(w)).withColumn(
        "reaches_95", F.col("cumulative") >= F.lit(0.95)
    )
