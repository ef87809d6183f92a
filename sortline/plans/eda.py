"""The profiling run: every audit and chart table, written together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import profile as PR
from sortline.plans.pca import projection_2d, variance_table
from sortline.plans.prep import clean_table_written
from sortline.schema import FEATURES, LABEL
from sortline.session import work_folder
from sortline.sources.tables import scan_rows


def profile_tables(raw: DataFrame, cleaned: DataFrame) -> dict[str, DataFrame]:
    """The audits of raw rows first, then the statistics of cleaned ones."""
    raw_train, train = (df.where(F.col("split") == "train") for df in (raw, cleaned))
    return {
        "missing_summary": PR.missing_summary(raw),
        "iqr_outliers": PR.iqr_outliers(raw_train),
        "label_variants": PR.label_variants(raw_train),
        "unit_suffix_audit": PR.unit_suffix_audit(raw_train),
        "class_balance": PR.class_balance(cleaned),
        "correlation_matrix": PR.correlation_matrix(train),
        "kde_by_split": PR.kde_by_split(cleaned),
        "box_stats_by_class": PR.box_stats(train),
        "sample_fixed": PR.sample_fixed(train, 1000, 42).select("row_id", LABEL),
        "pca_projection_2d": projection_2d(train),
        "pca_variance": variance_table(train),
    }


def eda_profile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the rows once, write every profiling table of them to a folder of its own
    under ``out``, and return an index of (table, rows, path)."""
    out = out or work_folder(spark, "profile")
    raw = scan_rows(spark, folder, ["split", *FEATURES, LABEL])
    index = []
    for name, table in profile_tables(raw, clean_table_written(spark, folder)).items():
        path = f"{out}/{name}"
        table.write.parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "table string, rows bigint, path string")
