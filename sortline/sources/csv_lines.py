"""Typed scans of CSV files that keep their malformed lines.

Lines are read as text and parsed on their own, so a broken line costs nothing but itself
and its text is still there to be looked at. Nothing is inferred: a cell that does not
fit its declared type makes its line malformed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortline.session import work_folder

# Cells that stand for a missing value in any column.
MISSING_CELLS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]


def cells(line: Column, names: Sequence[str]) -> Column:
    """The cells of a line as text, by column name, and ``_broken`` where their number is wrong.

    Cells may be quoted; a quote inside is doubled.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken", "quote": '"', "escape": '"'}
    return F.from_csv(line, ", ".join(f"`{name}` string" for name in [*names, "_broken"]), options)


def read_csv_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row for each data line of a CSV file or folder, with ``malformed`` beside the declared columns.

    The first line of a file names the columns; lines like it are headers wherever they
    stand. A line is malformed if it has too few or too many cells, an open quote, or a cell
    that does not fit its column. It has its text in ``malformed`` and nulls elsewhere. White space
    and case of text cells are kept.
    """
    names = schema.names
    lines = spark.read.text(path).where(F.col("value") != ",".join(names))
    parsed = lines.withColumn("cell", cells(F.col("value"), names))
    known = {name: F.when(~F.col(f"cell.{name}").isin(MISSING_CELLS), F.col(f"cell.{name}")) for name in names}
    typed = {field.name: known[field.name].try_cast(field.dataType) for field in schema}
    misfit = [known[name].isNotNull() & typed[name].isNull() for name in names if schema[name].dataType != T.StringType()]
    blank = F.trim("value") == "" if len(names) > 1 else F.lit(False)
    open_quote = F.regexp_count("value", F.lit('"')) % 2 == 1
    broken = reduce(Column.__or__, misfit, F.col("cell._broken").isNotNull() | blank | open_quote)
    return parsed.withColumn("broken", broken).select(
        *[F.when(~F.col("broken"), typed[name]).alias(name) for name in names],
        F.when(F.col("broken"), F.col("value")).alias("malformed"),
    )


def read_csv_splits(
    spark: SparkSession, paths: dict[str, str], schema: T.StructType, table: str | None = None, split: str = "split"
) -> DataFrame:
    """The lines of several CSV files, each a split, with the split's name in a column of its own.

    They are parsed once and written to a new ``table``, partitioned by ``quarantined``:
    malformed lines have a folder of their own, ``quarantined=true``. ``schema`` is that of
    the result; the files have all its columns but ``split``.
    """
    table = table or work_folder(spark, "csv-rows")
    own = T.StructType([field for field in schema if field.name != split])
    for name, path in paths.items():
        rows = read_csv_lines(spark, path, own).withColumn(split, F.lit(name))
        rows.withColumn("quarantined", F.col("malformed").isNotNull()).write.mode("append").partitionBy("quarantined").parquet(table)
    stored = T.StructType([*schema, T.StructField("malformed", T.StringType()), T.StructField("quarantined", T.BooleanType())])
    return spark.read.schema(stored).parquet(table).select(*schema.names, "malformed")
