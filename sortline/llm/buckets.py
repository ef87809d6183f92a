"""From locality-sensitive buckets to groups of similar items, without all pairs.

Items that share a bucket may be similar. Comparing every pair of a large bucket
would take the square of its size, so each bucket first compares its members with one
leader, in a few rounds with other leaders. Members found similar are connected through
them, and only pairs of one bucket that are still in different groups need a comparison
of their own. Where many such members are left, most resemble each other but not enough;
they are dealt anew into buckets of which all similar items share one, but few others do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortline.llm.components import connected_components
from sortline.session import materialize

ROUNDS = 2
# A bucket with more open members than this is crowded.
CROWD = 30


def similar_groups(
    members: DataFrame, similar: Callable[[DataFrame], DataFrame], finer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of all items with a similar partner.

    ``members`` has one row for each ``id`` and ``bucket`` it falls into. ``similar``
    takes distinct pairs (``a`` < ``b``) and returns those that are similar. ``finer``
    takes distinct items with their ``component`` and adds each ``bucket`` of a finer kind
    that they fall into; any two similar items must share one in which the ``room`` of each
    is at least the ``need`` of both together. So every two similar items that share a
    bucket end up connected, however large it is. The first leader of a bucket is the
    member with most company over all its buckets, as the original of many altered copies
    has; later ones are drawn by hash.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(members.join(sizes, "bucket"), "bucket-members")
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    placed = shared.join(company, "id").select("bucket", "id", "company", F.col("id").alias("component"))
    placed = materialize(placed, "bucket-members")
    tried = links = None
    for turn in range(ROUNDS + 1):
        if turn < ROUNDS:
            pairs = leader_pairs(placed, F.xxhash64("id", "bucket", F.lit(turn)) if turn else F.col("company"))
        else:
            pairs = remaining_pairs(materialize(less_crowded(placed, finer), "last-members"))
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "candidate-pairs")
        found = materialize(similar(pairs), "similar-pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        if turn < ROUNDS:
            placed = materialize(open_members(placed, nearby_groups(links)), "open-members")
    return connected_components(links)


def nearby_groups(links: DataFrame) -> DataFrame:
    """For each linked ``id`` the smallest id within two links, as its present ``component``.

    Equal ids prove a connection, which is all that the rounds need; followers of one
    leader always get the same.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
    return both.join(lowest, "b").groupBy(F.col("a").alias("id")).agg(F.min("low").alias("component"))


def open_members(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with their present group, in the buckets that still hold several groups."""
    now = placed.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return now.join(several.where("low < high").select("bucket"), "bucket")


def leader_pairs(placed: DataFrame, priority) -> DataFrame:
    """Each member with the leader of its bucket, unless they are connected."""
    leaders = placed.groupBy("bucket").agg(F.max(F.struct(priority.alias("priority"), "id", "component")).alias("top"))
    led = placed.join(leaders, "bucket").where("component != top.component")
    return led.select(F.least("id", "top.id").alias("a"), F.greatest("id", "top.id").alias("b")).distinct()


def less_crowded(placed: DataFrame, finer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Members of the buckets that are not crowded, and those of the others in finer buckets."""
    crowded = materialize(placed.groupBy("bucket").count().where(F.col("count") > CROWD).select("bucket"), "crowded-buckets")
    moved = placed.join(crowded, "bucket").select("id", "component").distinct()
    dealt = finer(moved).select("bucket", "id", "component", "room", "need")
    others = placed.join(crowded, "bucket", "left_anti").select("bucket", "id", "component")
    return others.withColumns({"room": F.lit(0.0), "need": F.lit(0.0)}).unionByName(dealt)


def remaining_pairs(placed: DataFrame) -> DataFrame:
    """All pairs of members of one bucket in different groups that have room for what both need.

    The largest group of a bucket is not paired with itself: only the members of other
    groups meet everyone.
    """
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("most"))
    apart = placed.join(largest, "bucket").where("component != most.component")
    apart = apart.select(
        "bucket", F.col("most.component").alias("largest"), *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "room", "need")]
    )
    # Two members outside the largest group would meet twice.
    met = placed.join(apart, "bucket").where("component != other_component AND (component = largest OR id < other_id)")
    met = met.where("least(room, other_room) >= need + other_need")
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
