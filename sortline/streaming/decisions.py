"""Streaming decisions from logged scores, upserted by run, model and row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortline.functions.text import repair_label
from sortline.operators import scores as SC
from sortline.session import materialize
from sortline.streaming import changelog

KEYS = ["run_id", "model", "row_id"]


def score_decision_stream(scores: DataFrame, rows: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the latest score per (run, model, row) as streaming state and
    upsert its decision into a change log.

    ``rows`` is the static scan table (each row_id once); its splits and
    labels are written once and joined in every micro-batch. A key whose latest score has no
    probability is written as a removal (null prediction) so it leaves the
    table.
    """
    latest = scores.groupBy(*KEYS).agg(
        F.max_by(F.struct("score_id", "scored_at", "probability"), F.struct("scored_at", "score_id")).alias("_s")
    ).select(*KEYS, "_s.probability")
    labels = materialize(rows.select("row_id", "split", SC.class_code(repair_label("Class")).alias("label")), "scan-labels")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        conf, raw = SC.top_class(F.col("probability"))
        dec = batch.join(labels, "row_id", "left").select(
            *KEYS, "split", "label", raw.alias("raw_prediction"),
            SC.reject(F.col("model"), conf, raw).alias("prediction"), conf.alias("confidence"),
        )
        changelog.write_batch(dec, batch_id, sink)

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_decisions(spark: SparkSession, sink: str) -> DataFrame:
    cur = changelog.read_current(spark, sink, KEYS)
    return cur.where(F.col("confidence").isNotNull()).select(
        *KEYS, "split", "label", "raw_prediction", "prediction", "confidence"
    )
