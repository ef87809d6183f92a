"""Landing raw scan rows in a table of their own."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sortline.schema import SCAN_SCHEMA
from sortline.session import work_folder
from sortline.sources.tables import scan_rows


def landed_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """What the table holds already, or None if it does not exist yet."""
    try:
        return spark.read.schema(SCAN_SCHEMA).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_ingest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Land the scan rows, each row_id once, in a table partitioned by split.

    A missing column or one of another type fails before anything is written. Rows that
    the table has already are skipped, so a run that was stopped can simply be repeated:
    it adds what is missing.
    """
    table = table or work_folder(spark, "landed-scans")
    rows = scan_rows(spark, folder)
    landed = landed_rows(spark, table)
    if landed is not None:
        rows = rows.join(landed.select("row_id"), "row_id", "left_anti").select(*SCAN_SCHEMA.names)
    rows.write.mode("append").partitionBy("split").parquet(table)
    return spark.read.schema(SCAN_SCHEMA).parquet(table).select(*SCAN_SCHEMA.names)
