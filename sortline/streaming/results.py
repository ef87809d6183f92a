"""Streaming merge of result documents into the current-results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortline.operators.results import invalid_reason
from sortline.streaming import changelog

KEYS = ["experiment", "model"]


def results_stream_merge(results: DataFrame, sink: str, quarantine: str, checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Quarantine invalid documents; merge valid ones into the current table.

    State per (experiment, model) holds its latest write and its latest full-run
    time. The current table keeps a model's latest write unless a later full
    run of the experiment removed it, so late and out-of-order arrivals give
    the same table as replaying the writes in time order.
    """
    tagged = results.withColumn("reason", invalid_reason())
    bad = (
        tagged.where(F.col("reason").isNotNull())
        .select("result_id", "experiment", "run_id", "model", "reason")
        .dropDuplicates(["result_id"])
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    state = (
        tagged.where(F.col("reason").isNull())
        .groupBy(*KEYS)
        .agg(
            F.max_by(F.struct("result_id", "run_id", "written_at"), F.struct("written_at", "result_id")).alias("_k"),
            F.max(F.when(F.col("scope") == "all", F.col("written_at"))).alias("full_run_at"),
        )
        .select(*KEYS, "_k.result_id", "_k.run_id", "_k.written_at", "full_run_at")
    )
    merged = (
        state.writeStream.outputMode("update")
        .foreachBatch(lambda df, b: changelog.write_batch(df, b, sink))
        .option("checkpointLocation", f"{checkpoint}/merge")
        .trigger(availableNow=True)
        .start()
    )
    return merged, bad


def read_current_results(spark: SparkSession, sink: str) -> DataFrame:
    cur = changelog.read_current(spark, sink, KEYS)
    resets = cur.groupBy("experiment").agg(F.max("full_run_at").alias("_t"))
    return (
        cur.join(resets, "experiment")
        .where(F.col("_t").isNull() | (F.col("written_at") >= F.col("_t")))
        .select(*KEYS, "result_id", "run_id", "written_at")
    )
