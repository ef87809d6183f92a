"""Network jobs: training with its loss history, and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import network as N
from sortline.plans.pca import projected


def trained_network(spark: SparkSession, folder: str, cfg: N.NetworkConfig | None = None):
    rows, pre, pca = projected(spark, folder)
    rows = rows.cache()
    k = len(pre.codes.labels)
    net = N.train_network(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "val"), k, cfg or N.NetworkConfig())
    return net, rows, pre, pca


def mlp_train(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch train loss, val loss and learning rate of the default network fit."""
    net, *_ = trained_network(spark, folder)
    return spark.createDataFrame(net.history, "epoch int, train_loss double, val_loss double, lr double")


def mlp_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Softmax probabilities and arg-max class of the test rows."""
    net, rows, *_ = trained_network(spark, folder)
    return net.scores(rows.where(F.col("split") == "test")).select("row_id", "probability", "raw_prediction")
