"""Streaming landing of scan rows: deduplicated and repaired as they arrive,
and the per-lot hourly variety counts with a seven-day lateness bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortline.operators.clean import row_repairs
from sortline.functions.text import repair_label
from sortline.schema import FEATURES
from sortline.streaming import changelog

CLEAN_COLUMNS = ["row_id", "split", "lot_code", "captured_at", "ingested_at", *FEATURES, "Class"]
LATE_LIMIT = "7 days"


def clean_scan_stream(scans: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Drop redelivered copies (by row_id, however far apart they arrive) and
    apply the row-wise repairs; append to a Parquet table.

    The seen row_ids are streaming state in the checkpoint; the file sink
    commits each micro-batch exactly once. Split medians are not filled, since
    they are unknown until a split has landed completely.
    """
    repaired = row_repairs(scans.dropDuplicates(["row_id"])).select(*CLEAN_COLUMNS)
    return (
        repaired.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def lot_hourly_stream(scans: DataFrame, sink: str, late_sink: str, checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Counts per lot, capture hour and repaired variety, rows up to 7 days late.

    A row that lands more than seven days after capture goes to ``late_sink``
    instead. On-time rows are counted with a watermark of seven days on
    capture time: since rows arrive in landing order, no on-time row is ever
    behind the watermark, and window state older than it is dropped. Updated
    counts are written to a change log per micro-batch.
    """
    rows = scans.dropDuplicates(["row_id"]).select(
        "row_id", "lot_code", "captured_at", "ingested_at", repair_label("Class").alias("Class")
    ).where(F.col("captured_at").isNotNull() & F.col("Class").isNotNull())
    too_late = (F.col("ingested_at").cast("double") - F.col("captured_at").cast("double")) > F.lit(7 * 86400.0)
    late = (
        rows.where(too_late)
        .writeStream.format("parquet")
        .option("path", late_sink)
        .option("checkpointLocation", f"{checkpoint}/late")
        .trigger(availableNow=True)
        .start()
    )
    counts = (
        rows.where(~too_late)
        .withWatermark("captured_at", LATE_LIMIT)
        .groupBy("lot_code", F.window("captured_at", "1 hour").alias("w"), "Class")
        .agg(F.count("*").alias("n"))
        .select("lot_code", F.col("w.start").alias("hour"), "Class", "n")
    )
    on_time = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, b: changelog.write_batch(df, b, sink))
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(availableNow=True)
        .start()
    )
    return on_time, late


def read_lot_hourly(spark: SparkSession, sink: str) -> DataFrame:
    return changelog.read_current(spark, sink, ["lot_code", "hour", "Class"]).select("lot_code", "hour", "Class", "n")
