"""Adding up vectors that tasks compute, such as gradients or model states.

Each task returns one vector of fixed size. Up to ``fan_in`` of them are added on the
driver; more are first added on the executors, in a tree, so what reaches the driver
does not grow with the number of tasks. Vectors are added in a fixed order, so the sum
does not depend on which task ends first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_SCHEMA = "part int, vector binary"


def as_part(part: int, vector: np.ndarray) -> pd.DataFrame:
    """What a task returns: its number and its vector."""
    return pd.DataFrame({"part": [part], "vector": [np.asarray(vector, np.float64).tobytes()]})


def _add(vectors) -> np.ndarray:
    total = None
    for raw in vectors:
        vector = np.frombuffer(raw, np.float64)
        total = vector.copy() if total is None else total + vector
    return total


def total_vector(parts: DataFrame, count: int, fan_in: int = 64) -> np.ndarray:
    """The sum of the vectors of ``parts``, whose numbers run from 0 to ``count`` - 1."""

    def add_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        return as_part(int(group["part"].iloc[0]) // fan_in, _add(group["vector"]))

    while count > fan_in:
        parts = parts.groupBy(F.floor(F.col("part") / fan_in)).applyInPandas(add_group, PART_SCHEMA)
        count = -(-count // fan_in)
    return _add(row["vector"] for row in sorted(parts.collect(), key=lambda row: row["part"]))
