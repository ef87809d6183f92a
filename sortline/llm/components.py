"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its component's smallest id, for every linked id.

    ``links`` has columns ``a`` and ``b``; order and repeats do not matter. Large-star
    and small-star steps alternate: each hangs the neighbours of a node under the
    smallest of them, until every component is one star. Both steps are a minimum by
    node and a join with it, so a node with very many links is pre-aggregated and
    its join can be split. Each round is written out.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = materialize(edges, "links")
    while not are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(small.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "links")
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("id"))
    )


def are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs under one node that hangs under none."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("above"), F.lit(0).alias("below")).unionByName(
        edges.select(F.col("v").alias("id"), F.lit(0).alias("above"), F.lit(1).alias("below"))
    )
    counts = ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return counts.where("above > 1 OR (above = 1 AND below = 1)").isEmpty()
