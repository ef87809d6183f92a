"""The corpus operators applied to the tables of a folder.

Each job takes a session and a folder with one Parquet file or folder for each table,
reads the whole table and returns one row for each document or page unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.llm import alignment, decontaminate, exact_dedup, language, mixing, near_dedup, passages, personal_data, quality, token_counts, urls
from sortline.llm.rows import ROW
from sortline.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def fold(folds: int):
    """A fixed split of documents: the remainder of their id's checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles learnt from four fifths of them.

    ``held_out`` marks the fifth that the profiles have not seen.
    """
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    profiles = language.fit_profiles(docs.where(fold(5) != 0))
    predicted = language.predict_language(docs.select("doc_id", "text"), profiles)
    return predicted.select(f"{ROW}.doc_id", "lang_pred", "score").select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 5, 2 and 1 in turn, the mix has 1.5 times the words of the table,
    and no source is passed more than twice.
    """
    planned = mixing.plan_mix(documents(spark, folder).select("doc_id", "text", "source"))
    return planned.select(
        f"{ROW}.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, on a new digest index."""
    docs = documents(spark, folder).select("doc_id", "text")
    return exact_dedup.assign_copies(docs, exact_dedup.new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document: the smallest id in it.

    ``kept`` marks the one document of each group that stays.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    groups = near_dedup.near_duplicate_groups(docs)
    group = F.coalesce("group_id", "doc_id")
    return docs.select("doc_id").join(groups, "doc_id", "left").select(
        "doc_id", group.alias("group_id"), (group == F.col("doc_id")).alias("kept")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents: one row for each document and item."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return decontaminate.find_items(documents(spark, folder), items)


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is blocked, by URL rules and by the pages that it is an alias of."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    judged = urls.judge_pages(pages, spark.createDataFrame(URL_RULES, "rule string, action string"))
    return judged.select(f"{ROW}.page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learnt from two thirds of the labelled ones.

    ``held_out`` marks the third whose labels the model has not seen.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "quality")
    field = quality.fit_quality(docs, labels.where(fold(3) != 1))
    scored = quality.score_quality(docs, field).select(f"{ROW}.doc_id", "score")
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, one row for each occurrence."""
    return passages.repeated_passages(documents(spark, folder).select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data.

    The counts and the digest cover the well-formed identifiers; ``spans`` lists those
    and the ones found by their surroundings, as ``kind:start:end``.
    """
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text"))
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    both = F.concat("base", "found")
    ordered = F.concat(*[F.array_sort(of_kind(both, kind)) for kind in personal_data.KINDS])
    return found.select(
        "doc_id",
        *[F.size(of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed(ordered).alias("spans"),
    )


TOKEN_LIMIT = 2048


def tokenizer_file(name: str, tokenizer_folder: str | None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens.

    The tokenizer files lie in ``tokenizer_folder``, by default the one that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json", tokenizer_folder))
    return counted.select(
        f"{ROW}.doc_id",
        F.coalesce(F.octet_length(f"{ROW}.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_token_alignment(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How a byte-level tokenizer's tokens match those of a sentencepiece model in each document."""
    files = [tokenizer_file(name, tokenizer_folder) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.token_alignment(documents(spark, folder), *files)
    return aligned.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
