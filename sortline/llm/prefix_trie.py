"""A trie of conversations, to see how much of their turns they share.

A conversation is a path of turns from the root, and conversations that start alike share
nodes. The trie is built as a burst trie. Below each trie head hangs a container of
suffixes, at first all of them below the root. A container with too many is burst: its
suffixes go to smaller containers by their next turn. What all of them still share is
passed in one step, so the number of rounds follows from the branchings, not from the
length. The containers that remain are sorted, and one sweep over each makes its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sortline.session import materialize, ship_package

# Different suffixes that one sweep may meet below a head.
CONTAINER = 10_000
# Rows that a sweep collects before it passes them on.
BATCH = 10_000
NOBODY = hashlib.sha256().hexdigest()
PATHS = pa.schema({"path": pa.list_(pa.binary()), "sizes": pa.list_(pa.int32()), "n": pa.int64(), "low": pa.int64(), "ends": pa.string()})
NODES = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")]
    + [("ends_sha256", pa.string()), ("top", pa.bool_())]
)


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each ``conv_id``: the digests of its turns in order, and their texts' bytes.

    All turn digests of one conversation stand in one row, 16 bytes each; texts do not.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turn = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    digest = F.unhex(F.left(F.sha2(turn, 256), F.lit(32)))
    steps = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("place", F.row_number().over(ordered))
        .select("conv_id", F.struct("place", digest.alias("id"), F.octet_length("text").alias("size")).alias("step"))
    )
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        paths = ids.unionByName(paths.select("conv_id")).distinct().join(paths, "conv_id", "left")
    field = lambda name: F.coalesce(F.col(f"steps.{name}"), F.array())
    return paths.select("conv_id", field("id").alias("path"), field("size").alias("sizes"))


def join_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal paths: how many, the first id, and the digest of all ids.

    The ids are digested as they pass, so that any number of copies takes no memory.
    """
    path = None
    for batch in batches:
        rows = []
        for conv_id, own, sizes in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "path", "sizes"))):
            if own != path:
                if path is not None:
                    rows.append((path, of, n, low, ids.hexdigest()))
                path, of, n, low, ids = own, sizes, 0, conv_id, hashlib.sha256()
            ids.update(f",{conv_id}".encode() if n else str(conv_id).encode())
            n += 1
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(PATHS.names, zip(*rows))), PATHS)
    if path is not None:
        yield pa.RecordBatch.from_pydict(dict(zip(PATHS.names, zip((path, of, n, low, ids.hexdigest())))), PATHS)


def burst(held: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """The containers that may stay, the heads of those that are too large, and what these burst into.

    A container is known by the smallest conversation under its head, ``top``, and the
    head's ``depth``. Its suffixes are equal up to ``upto``.
    """
    first = F.min(F.struct("path", "sizes", "n", "ends"))
    heads = held.groupBy("top", "depth").agg(
        F.count("*").alias("suffixes"), first.alias("first"), F.max("path").alias("last"), F.sum("n").alias("n"), F.first("above").alias("above")
    )
    differ = F.zip_with("first.path", "last", lambda a, b: ~a.eqNullSafe(b))
    heads = heads.where(F.col("suffixes") > most).withColumn("upto", F.array_position(differ, True).cast("int") - 1)
    heads = materialize(heads.drop("last"), "trie-heads")
    if heads.isEmpty():
        return held, None, None
    key = ["top", "depth"]
    large = held.join(heads.select(*key, "upto"), key).where(F.size("path") > F.col("upto"))
    large = large.withColumn("next", F.get("path", F.col("upto")))
    tops = large.groupBy(*key, "next").agg(F.min("low").alias("new_top"))
    parts = large.join(tops, [*key, "next"]).select(
        F.col("new_top").alias("top"), (F.col("upto") + 1).alias("depth"), F.col("top").alias("above"), "path", "sizes", "n", "low", "ends"
    )
    return held.join(heads.select(*key), key, "left_anti"), heads, materialize(parts, "trie-containers")


class Node:
    """An open node of the sweep, with totals over its subtree as far as it has been swept."""

    def __init__(self, depth: int, size: int):
        self.depth, self.size = depth, size
        self.n, self.low, self.leaves, self.saved, self.ends, self.children = 0, None, 0, 0, NOBODY, []


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers whose suffixes come in sorted order, each with its subtree's totals.

    Only the nodes on the way to the present suffix are open, and they hold their finished
    children, whose parent is not known by its smallest conversation before it closes.
    """
    names = ("top", "depth", "above", "path", "sizes", "n", "low", "ends")
    done: list[tuple] = []
    opened: list[Node] = []

    def close(above: int | None) -> None:
        node = opened.pop()
        done.extend((low, depth, node.low, *rest, False) for low, depth, *rest in node.children)
        node.saved += (node.n - 1) * node.size
        totals = (node.n, len(node.children), node.leaves or 1, node.saved, node.ends)
        if opened:
            parent = opened[-1]
            parent.children.append((node.low, node.depth, *totals))
            parent.n, parent.low = parent.n + node.n, min(node.low, node.low if parent.low is None else parent.low)
            parent.leaves, parent.saved = parent.leaves + totals[2], parent.saved + node.saved
        else:
            done.append((node.low, node.depth, above, *totals, True))

    def finished() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(dict(zip(NODES.names, zip(*done))), NODES)
        done.clear()
        return batch

    container, before, path = None, None, []
    for batch in batches:
        for top, depth, above, own, sizes, n, low, ends in zip(*(batch.column(name).to_pylist() for name in names)):
            if (top, depth) != container:
                while opened:
                    close(before)
                container, before, path = (top, depth), above, own[:depth]
                opened.append(Node(depth, sizes[depth - 1] if depth else 0))
            shared = next((i for i, (a, b) in enumerate(zip(own, path)) if a != b), min(len(own), len(path)))
            while opened[-1].depth > shared:
                close(None)
            opened.extend(Node(i + 1, sizes[i]) for i in range(shared, len(own)))
            node = opened[-1]
            node.n, node.ends = node.n + n, ends
            node.low = low if node.low is None else min(low, node.low)
            path = own
            if len(done) >= BATCH:
                yield finished()
    while opened:
        close(before)
    if done:
        yield finished()


def head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes from each burst head down to where its containers part, from the tops of these."""
    below = tops.groupBy(F.col("parent_conv_id").alias("top"), (F.col("depth") - 1).alias("upto")).agg(
        F.count("*").alias("parts"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("below")
    )
    last, top = F.col("at") == F.col("upto"), F.col("at") == F.col("depth")
    size = F.when(F.col("at") > 0, F.get("first.sizes", F.col("at") - 1)).otherwise(0)
    from_here = Window.partitionBy("top", "depth").orderBy(F.desc("at"))
    return (
        heads.join(below, ["top", "upto"])
        .withColumn("at", F.explode(F.sequence("depth", "upto")))
        .select(
            F.col("top").alias("conv_id"),
            F.col("at").cast("long").alias("depth"),
            F.when(top, F.col("above")).otherwise(F.col("top")).alias("parent_conv_id"),
            F.col("n").alias("n_convs"),
            F.when(last, F.col("parts")).otherwise(1).alias("n_children"),
            "n_leaves",
            (F.col("below") + F.sum((F.col("n") - 1) * size).over(from_here)).alias("saved_bytes"),
            F.when(last & (F.size("first.path") == F.col("upto")), F.col("first.ends")).otherwise(NOBODY).alias("ends_sha256"),
            top.alias("top"),
        )
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = CONTAINER) -> DataFrame:
    """The nodes of the trie over all conversations, each with totals over its subtree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn`` (null first, ties by role and text), and a null role or text is empty. Rows
    without a ``conv_id`` are left out. ``conversations`` may list ids that have no turns;
    they end at the root. No conversations make no nodes.

    A node is the start that ``n_convs`` conversations have in common; ``conv_id``, the
    smallest of them, and ``depth`` name it. ``saved_bytes`` is the text that need not be
    read again in its subtree if each node is read once. ``ends_sha256`` is the digest
    of the conversations that end here.
    """
    ship_package(turns.sparkSession)
    paths = turn_paths(turns, conversations).repartition("path").sortWithinPartitions("path", "conv_id")
    copies = paths.mapInArrow(join_copies, from_arrow_schema(PATHS))
    copies = materialize(copies, "conversation-paths")
    root = copies.agg(F.min("low")).first()[0]
    held = copies.withColumns({"top": F.lit(root).cast("long"), "depth": F.lit(0), "above": F.lit(None).cast("long")})
    small, bursts = [], []
    while held is not None:
        stays, heads, held = burst(held, most)
        small.append(stays)
        if heads is not None:
            bursts.append(heads)
    containers = small[0]
    for more in small[1:]:
        containers = containers.unionByName(more)
    containers = containers.select("top", "depth", "above", "path", "sizes", "n", "low", "ends").repartition("top", "depth")
    nodes = materialize(containers.sortWithinPartitions("top", "depth", "path").mapInArrow(sweep, from_arrow_schema(NODES)), "trie-nodes")
    for heads in reversed(bursts):
        nodes = nodes.unionByName(materialize(head_nodes(heads, nodes.where("top")), "trie-nodes"))
    return nodes.drop("top")
