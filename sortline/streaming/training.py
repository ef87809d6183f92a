"""Live monitor of network fits from the training-log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortline.operators.training_log import FIT, patience_for
from sortline.streaming import changelog

EPOCH_KEYS = FIT + ["epoch"]


def monitor(history: DataFrame) -> DataFrame:
    """Monitor columns per fit from resolved epochs (one row per fit and epoch)."""
    watched = F.coalesce("val_loss", "train_loss")
    w = Window.partitionBy(*FIT).orderBy("epoch")
    before = F.min(watched).over(w.rowsBetween(Window.unboundedPreceding, -1))
    tagged = history.withColumn("_w", watched).withColumn("_imp", before.isNull() | (watched < before))
    agg = tagged.groupBy(*FIT).agg(
        F.max("epoch").alias("last_epoch"),
        F.min("_w").alias("best_loss"),
        F.min_by("epoch", F.struct("_w", "epoch")).alias("best_epoch"),
        F.max(F.when(F.col("_imp"), F.col("epoch"))).alias("_last_imp"),
    )
    return agg.select(
        *FIT, "last_epoch", "best_loss", "best_epoch",
        (F.col("last_epoch") - F.col("_last_imp")).cast("int").alias("since_best"),
        patience_for(F.col("stage")).alias("patience"),
    ).withColumn("exhausted", F.col("since_best") >= F.col("patience"))


def training_monitor_stream(log: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Resolve re-logged epochs in streaming state and refresh the monitor row
    of every fit a micro-batch touches.

    State per (fit, epoch) keeps the latest logged values; each micro-batch
    appends the changed epochs to an epoch change log and rewrites the monitor
    rows of the touched fits from that log.
    """
    resolved = log.groupBy(*EPOCH_KEYS).agg(
        F.max_by(F.struct("train_loss", "val_loss", "lr"), F.struct("logged_at", "log_id")).alias("_v")
    ).select(*EPOCH_KEYS, "_v.train_loss", "_v.val_loss", "_v.lr")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changelog.write_batch(batch, batch_id, f"{sink}/epochs")
        touched = batch.select(*FIT).distinct()
        history = changelog.read_current(spark, f"{sink}/epochs", EPOCH_KEYS).join(touched, FIT, "left_semi")
        changelog.write_batch(monitor(history), batch_id, f"{sink}/fits")

    return (
        resolved.writeStream.outputMode("update")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_monitor(spark: SparkSession, sink: str) -> DataFrame:
    return changelog.read_current(spark, f"{sink}/fits", FIT).select(
        *FIT, "last_epoch", "best_loss", "best_epoch", "since_best", "patience", "exhausted"
    )
