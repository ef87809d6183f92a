"""Carrying whole rows through an operator without name clashes.

A table may have any extra columns, also ones named like an operator's own. The
operators therefore pack each row into one struct column and unpack it at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "_row"


def pack(df: DataFrame, **derived: Column) -> DataFrame:
    """One struct column holding each row, and the derived columns beside it."""
    return df.select(F.struct("*").alias(ROW), *[value.alias(name) for name, value in derived.items()])


def unpack(df: DataFrame) -> DataFrame:
    return df.select(f"{ROW}.*")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
