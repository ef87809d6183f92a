"""Grading unlabelled beans as they land, with state fitted earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortline.schema import FEATURES
from sortline.streaming import changelog


def grade_lots(beans: DataFrame, state, graded: str, reinspect: str, checkpoint: str) -> StreamingQuery:
    """Score each bean once; ``state`` is a fitted ``ScoringState`` and is never refitted.

    Each micro-batch adds a folder to ``graded``, and its rejected beans one to
    ``reinspect``. A batch that is repeated after a stop replaces its own folders, and the
    row_ids seen are in the checkpoint, so no bean is lost or counted twice.
    """
    varieties = F.array(*[F.lit(label) for label in state.codes.labels])
    scored = state.score(beans.select("row_id", "lot_code", *FEATURES).dropDuplicates(["row_id"]), keep=["lot_code"])
    named = scored.select(
        "row_id", "lot_code", F.when(F.col("prediction") >= 0, F.get(varieties, F.col("prediction"))).alias("variety"), "confidence"
    )

    def write(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        changelog.write_batch(batch, number, graded)
        changelog.write_batch(batch.where(F.col("variety").isNull()), number, reinspect)
        batch.unpersist()

    return named.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_lot_counts(spark: SparkSession, graded: str) -> DataFrame:
    """Beans by lot and variety; null stands for the rejected ones."""
    return spark.read.parquet(graded).groupBy("lot_code", "variety").agg(F.count("*").alias("n"))
