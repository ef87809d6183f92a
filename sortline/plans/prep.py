"""Preparation jobs: repair, fill, deduplicate and de-leak the scan splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import clean as C
from sortline.operators import splits as S
from sortline.plans.sql_parts import (
    CLEAN_CTE,
    FEATURE_LIST,
    PREPARED_CTE,
    REPAIRED_CTE,
    SCANS_CTE,
    TUPLE_EQ,
    label_sql,
    number_sql,
)
from sortline.schema import FEATURES, LABEL, TEXT_FEATURES
from sortline.session import materialize, work_folder
from sortline.sources.tables import scan_rows


# --- row-wise repairs -------------------------------------------------------


def label_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical variety labels per row."""
    return C.repair_labels(scan_rows(spark, folder, [LABEL])).select("row_id", LABEL)


LABEL_REPAIR_SQL = f"WITH {SCANS_CTE} SELECT row_id, {label_sql('Class')} AS Class FROM scans"


def parse_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Solidity and Compactness parsed from text."""
    return C.parse_text_numbers(scan_rows(spark, folder, TEXT_FEATURES)).select("row_id", "Solidity", "Compactness")


PARSE_NUMERIC_SQL = (
    f"WITH {SCANS_CTE} SELECT row_id, {number_sql('Solidity')} AS Solidity, "
    f"{number_sql('Compactness')} AS Compactness FROM scans"
)


def sign_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Area with negated values restored."""
    return C.repair_sign(scan_rows(spark, folder, ["Area"])).select("row_id", "Area")


SIGN_REPAIR_SQL = f"WITH {SCANS_CTE} SELECT row_id, abs(Area) AS Area FROM scans"


def ratio_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing Solidity rebuilt as Area / ConvexArea."""
    rows = C.repair_sign(C.parse_text_numbers(scan_rows(spark, folder, ["Area", "ConvexArea", "Solidity"])))
    return C.fill_from_formulas(rows).select("row_id", "Solidity")


RATIO_FILL_SQL = f"WITH {SCANS_CTE}, {REPAIRED_CTE} SELECT row_id, Solidity FROM repaired"


def formula_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing Perimeter rebuilt from Area and roundness."""
    rows = C.repair_sign(scan_rows(spark, folder, ["Area", "roundness", "Perimeter"]))
    return C.fill_from_formulas(rows).select("row_id", "Perimeter")


FORMULA_FILL_SQL = f"WITH {SCANS_CTE}, {REPAIRED_CTE} SELECT row_id, Perimeter FROM repaired"


# --- split statistics and the cleaned table ------------------------------------


def repaired_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row-wise repaired measurements, written once for the passes that medians take."""
    return materialize(C.row_repairs(scan_rows(spark, folder, ["split", *FEATURES])), "repaired-rows")


def cleaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every split repaired and filled with its own medians, with all features."""
    return C.clean(scan_rows(spark, folder, ["split", *FEATURES, LABEL]))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and measurements repaired, the rest filled with split medians."""
    return cleaned_rows(spark, folder).select("row_id", "split", *FEATURES, LABEL)


def clean_table_written(spark: SparkSession, folder: str) -> DataFrame:
    """``clean_table`` written once, for jobs that read it several times."""
    return materialize(clean_table(spark, folder), "clean")


CLEAN_TABLE_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and feature: the exact fill median and how many cells it fills."""
    return C.split_medians(repaired_rows(spark, folder))


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Split medians from ``percentile_approx`` (rank error under 0.001 n)."""
    return C.split_medians(repaired_rows(spark, folder), approximate=True)


def _long_sql(source: str, extra: str = "") -> str:
    parts = [f"SELECT split, '{f}' AS feature, {f} AS value FROM {source} {extra}" for f in FEATURES]
    return " UNION ALL ".join(parts)


MEDIAN_IMPUTE_SQL = f"""WITH {SCANS_CTE}, {REPAIRED_CTE},
long AS ({_long_sql('repaired')})
SELECT split, feature, median(value) AS median, CAST(count(*) - count(value) AS BIGINT) AS filled
FROM long GROUP BY split, feature"""


# --- duplicates, leaks and the prepared splits ---------------------------------


def _clean_train(spark: SparkSession, folder: str) -> DataFrame:
    return clean_table_written(spark, folder).where(F.col("split") == "train")


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned train rows that repeat an earlier train row."""
    return S.duplicate_count(_clean_train(spark, folder))


DUPLICATE_COUNT_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {FEATURE_LIST}, Class FROM clean WHERE split = 'train')) AS BIGINT) AS duplicates
FROM clean WHERE split = 'train'"""


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Kept train row ids: the first landed of each group of repeats."""
    return S.dedup_rows(_clean_train(spark, folder)).select("row_id")


DEDUP_ROWS_SQL = f"""WITH {CLEAN_CTE}
SELECT min(row_id) AS row_id FROM clean WHERE split = 'train' GROUP BY {FEATURE_LIST}, Class"""


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of repeated train rows with their members."""
    return S.group_members(_clean_train(spark, folder))


DUPLICATE_GROUPS_SQL = f"""WITH {CLEAN_CTE}
SELECT min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS n, list(row_id ORDER BY row_id) AS row_ids, Class
FROM clean WHERE split = 'train' GROUP BY {FEATURE_LIST}, Class HAVING count(*) >= 2"""


def _clean_and_kept_train(spark: SparkSession, folder: str):
    cleaned = clean_table_written(spark, folder)
    train = S.dedup_rows(cleaned.where(F.col("split") == "train"))
    others = cleaned.where(F.col("split") != "train")
    return train, others


def leakage_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per split (val, test): leaked rows and all rows."""
    train, others = _clean_and_kept_train(spark, folder)
    return S.leak_counts(others, train)


LEAKAGE_COUNT_SQL = f"""WITH {PREPARED_CTE}
SELECT split, CAST(count(*) FILTER (WHERE row_id IN (SELECT row_id FROM leaks)) AS BIGINT) AS leaked,
       CAST(count(*) AS BIGINT) AS rows
FROM others GROUP BY split"""


def leakage_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Val and test rows that do not leak from train, repeats kept."""
    train, others = _clean_and_kept_train(spark, folder)
    return S.remove_leaks(others, train).select("row_id", "split")


def leaked_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The val and test rows whose measurements occur in train."""
    train, others = _clean_and_kept_train(spark, folder)
    return S.leaked_rows(others, train).select("row_id")


LEAKAGE_REMOVE_SQL = f"""WITH {PREPARED_CTE}
SELECT row_id, split FROM others WHERE row_id NOT IN (SELECT row_id FROM leaks)"""


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Leaked rows whose label no train row with equal measurements carries."""
    train, others = _clean_and_kept_train(spark, folder)
    return S.label_conflicts(others, train)


LABEL_CONFLICTS_SQL = f"""WITH {PREPARED_CTE},
pairs AS (
  SELECT o.row_id, o.split, o.Class, coalesce(list_sort(list(DISTINCT t.Class) FILTER (WHERE t.Class IS NOT NULL)), []) AS train_classes
  FROM others o JOIN train_kept t ON {TUPLE_EQ}
  WHERE o.Class IS NOT NULL
  GROUP BY o.row_id, o.split, o.Class)
SELECT row_id, split, Class, train_classes FROM pairs
WHERE NOT list_contains(train_classes, Class)"""


def prepared_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared splits, written once and read back."""
    return materialize(S.prepare(clean_table_written(spark, folder)), "prepared")


def prepare_splits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean all splits, dedup train, drop leaked val/test rows; write the table.

    The prepared rows are written once under ``out`` (by default a new folder
    under the checkpoint root) together with a per-split report of duplicate
    and leak counts, and the job returns the written table, so later training
    and evaluation read it instead of re-planning the cleaning.
    """
    out = out or work_folder(spark, "prepared")
    cleaned = clean_table_written(spark, folder)
    prepared = S.prepare(cleaned)
    prepared.write.partitionBy("split").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    report = preparation_report(cleaned, written)
    report.write.parquet(f"{out}/report")
    return written.select("row_id", "split", *FEATURES, LABEL)


def preparation_report(cleaned: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per split: rows before and after, and the rows removed as repeats (train)
    or as leaks (val, test)."""
    before = cleaned.groupBy("split").agg(F.count("*").alias("rows_before"))
    after = prepared.groupBy("split").agg(F.count("*").alias("rows_after"))
    return before.join(after, "split", "left").select(
        "split",
        "rows_before",
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        F.when(F.col("split") == "train", F.col("rows_before") - F.coalesce("rows_after", F.lit(0))).otherwise(0).alias("duplicates"),
        F.when(F.col("split") != "train", F.col("rows_before") - F.coalesce("rows_after", F.lit(0))).otherwise(0).alias("leaked"),
    )


PREPARE_SPLITS_SQL = f"WITH {PREPARED_CTE} SELECT * FROM prepared"


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per variety in each prepared split."""
    return (
        prepared_rows(spark, folder)
        .where(F.col(LABEL).isNotNull())
        .groupBy("split", LABEL)
        .agg(F.count("*").alias("n"))
    )


SPLIT_CLASS_COUNTS_SQL = f"""WITH {PREPARED_CTE}
SELECT split, Class, CAST(count(*) AS BIGINT) AS n FROM prepared WHERE Class IS NOT NULL GROUP BY split, Class"""


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, features and classes per split, raw and prepared."""
    raw = C.repair_labels(scan_rows(spark, folder, ["split", LABEL])).withColumn("stage", F.lit("raw"))
    prepared = prepared_rows(spark, folder).withColumn("stage", F.lit("prepared"))
    both = raw.select("split", "stage", LABEL).unionByName(prepared.select("split", "stage", LABEL))
    return both.groupBy("split", "stage").agg(
        F.count("*").alias("rows"),
        F.lit(len(FEATURES)).alias("features"),
        F.count_distinct(LABEL).alias("classes"),
    )


SPLIT_SUMMARY_SQL = f"""WITH {PREPARED_CTE},
both_stages AS (
  SELECT split, 'raw' AS stage, {label_sql('Class')} AS Class FROM scans
  UNION ALL SELECT split, 'prepared' AS stage, Class FROM prepared)
SELECT split, stage, CAST(count(*) AS BIGINT) AS rows, CAST({len(FEATURES)} AS INTEGER) AS features,
       CAST(count(DISTINCT Class) AS BIGINT) AS classes
FROM both_stages GROUP BY split, stage"""


def sigma_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and feature: three-sigma bounds and how many values they cap."""
    prepared = prepared_rows(spark, folder)
    bounds = C.clip_bounds(prepared)
    return C.clip_report(prepared, bounds)


SIGMA_CLIP_SQL = f"""WITH {PREPARED_CTE},
long AS ({_long_sql('prepared')}),
b AS (SELECT split, feature, avg(value) - 3 * stddev_samp(value) AS lower, avg(value) + 3 * stddev_samp(value) AS upper
      FROM long GROUP BY split, feature)
SELECT b.split, b.feature, b.lower, b.upper,
       CAST(count(*) FILTER (WHERE l.value < b.lower) AS BIGINT) AS n_low,
       CAST(count(*) FILTER (WHERE l.value > b.upper) AS BIGINT) AS n_high
FROM b JOIN long l USING (split, feature) GROUP BY b.split, b.feature, b.lower, b.upper"""
