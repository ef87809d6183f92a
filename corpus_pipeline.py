"""The corpus pipeline: from raw documents to a training mix.

``STAGES`` lists the steps in order. Each takes a session, the documents that the step
before left, and the folder of tables, and returns what stays. ``run`` applies them to
the folder's documents, writing each step's result once, so that a lost executor or a
failed step does not repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortline.llm import decontaminate, exact_dedup, language, mixing, near_dedup
from sortline.session import materialize
from sortline.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter or unlike every language of the table."""
    return language.recognised(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the folder's benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents until each source has its share of the mix."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
