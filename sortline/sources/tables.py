"""Scans of the landed Parquet tables.

Every table is read with its declared schema and checked against it before any
work is planned: a missing column or a column of another type is an error, not
something to infer around. Redelivered copies of an event (rows equal in the
table's copy key) are dropped here, once, so operators see each event once.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sortline.schema import COPY_KEYS, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Fail if ``df`` lacks a declared column or holds it with another type.

    Timestamps with and without a zone count as the same declared type only if
    they are equal; extra columns are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table, validated against its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return df
    return check_schema(df, declared, name)


def read_events(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a landed event table, or some of its columns, each event once.

    Redelivered copies are identical in every column, so the needed columns and the copy
    key are selected first and then made distinct: nothing else is read or shuffled, and
    an event delivered many times is collapsed before the shuffle.
    """
    df = read_table(spark, folder, name)
    if columns is not None:
        df = df.select(*dict.fromkeys([COPY_KEYS[name], *columns]))
    return df.distinct()


def scan_rows(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw bean scan rows, each row_id once; ``row_id`` comes with any ``columns``."""
    return read_events(spark, folder, "bean_scans", columns)
