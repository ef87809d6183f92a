"""A keyed table kept as a change log of micro-batch folders.

Batch ``b`` writes its changed rows to ``<path>/batch_id=b``, replacing that
folder if the batch is replayed after a failure, so writes are idempotent. The
current table is the row of each key from the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    log = spark.read.parquet(path)
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, "_v.*")
