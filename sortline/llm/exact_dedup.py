"""Exact deduplication against a persistent index of text digests.

The index is a bucketed Parquet table, hashed and sorted by digest, with one row
for each text ever accepted. New documents are digested, reduced to one row for
each distinct text, and anti-joined with the index; what is left is appended. The
index side of that sort-merge join needs no shuffle, since its files are already
bucketed.

Only digests move: texts are read twice and shuffled once, when rows are filtered.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.llm.rows import pack, unpack
from sortline.session import materialize, work_folder


def normalized(text: Column) -> Column:
    """The text as compared: null is empty, and A to Z are lower-cased."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(normalized(text), 256))


class DigestIndex:
    """One row for each accepted text: ``digest`` and the ``keep_id`` of its document.

    ``location`` is a folder that all executors reach. Opening the same folder
    again continues the index; the bucket count is fixed when it is created.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        self.spark, self.location = spark, location
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        self.buckets = buckets

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, texts: DataFrame) -> None:
        """Append the (digest, keep_id) rows whose digest is new.

        ``texts`` has each digest once. A run that is repeated after a failure
        finds what it had already appended and adds only the rest.
        """
        new = texts.join(self.read().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        (
            materialize(new, "new-digests")
            .repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .option("path", self.location)
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.table)
        )


def assign_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document, which document of its equal texts stays.

    Returns one row per input row: ``doc_id``, ``digest``, ``keep_id``,
    ``group_size`` (rows of this batch with the text) and ``kept``. The document
    indexed first stays; among new ones the largest id. Rows that repeat both id and
    text are one document, so they share ``kept``. A null text counts as empty. A row
    with a null id stays only if no row with an id has its text.
    """
    digests = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), digest(F.col(text_col)).alias("digest")), "digests"
    )
    groups = materialize(
        digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "texts"
    )
    index.add(groups)
    winners = groups.select("digest", "group_size").join(index.read(), "digest")
    return digests.join(winners, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns, each once.

    Of rows that repeat id and text, one stays, whichever extra columns they have.
    """
    chosen = (
        assign_copies(docs, index, id_col, text_col)
        .where("kept")
        .groupBy("doc_id", "digest")
        .agg(F.count("*").alias("copies"))
    )
    chosen = materialize(chosen, "kept-texts")
    rows = pack(docs, _id=F.col(id_col).cast("long"), _digest=digest(F.col(text_col)))
    same = rows["_id"].eqNullSafe(chosen["doc_id"]) & (rows["_digest"] == chosen["digest"])
    once = rows.join(chosen.where("copies = 1"), same, "left_semi")
    repeated = (
        rows.join(chosen.where("copies > 1"), same, "left_semi")
        .groupBy("_id", "_digest")
        .agg(F.first("_row").alias("_row"))
    )
    return unpack(once.select("_row").unionAll(repeated.select("_row")))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder of the session's shared work folder."""
    return DigestIndex(spark, work_folder(spark, "digest-index"))
