"""Profiling jobs: audits of the raw splits and statistics of the cleaned ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import profile as PR
from sortline.plans.prep import clean_table_written, prepared_rows
from sortline.plans.sql_parts import (
    CLEAN_CTE,
    PREPARED_CTE,
    SCANS_CTE,
    label_sql,
    strip_sql,
)
from sortline.schema import FEATURES, LABEL, NUMERIC_FEATURES, PLAIN_NUMBER
from sortline.sources.tables import scan_rows


def _raw_train(spark: SparkSession, folder: str) -> DataFrame:
    return scan_rows(spark, folder, ["split", *FEATURES, LABEL]).where(F.col("split") == "train")


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells per split and raw column (text tokens are not counted)."""
    return PR.missing_summary(scan_rows(spark, folder, ["split", *FEATURES, LABEL]))


MISSING_SUMMARY_SQL = f"""WITH {SCANS_CTE},
long AS ({' UNION ALL '.join(f"SELECT split, '{c}' AS \"column\", count(*) - count({c}) AS missing, count(*) AS rows FROM scans GROUP BY split" for c in FEATURES + [LABEL])})
SELECT split, "column", CAST(missing AS BIGINT) AS missing, CAST(rows AS BIGINT) AS rows FROM long WHERE missing > 0"""


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric raw train column: exact quartiles and values outside the fences."""
    return PR.iqr_outliers(_raw_train(spark, folder))


def approx_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """As ``iqr_outliers`` from approximate quartiles, zero counts included."""
    return PR.iqr_outliers(_raw_train(spark, folder), approximate=True, keep_zero=True)


_RAW_TRAIN_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM scans WHERE split = 'train' AND {c} IS NOT NULL"
    for c in NUMERIC_FEATURES
)

IQR_OUTLIERS_SQL = f"""WITH {SCANS_CTE},
long AS ({_RAW_TRAIN_LONG}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY "column")
SELECT "column", q1, q3, CAST(count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM long JOIN q USING ("column") GROUP BY "column", q1, q3
HAVING outliers > 0"""


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw train label spellings with counts and repaired form."""
    return PR.label_variants(scan_rows(spark, folder, ["split", LABEL]).where(F.col("split") == "train"))


LABEL_VARIANTS_SQL = f"""WITH {SCANS_CTE}
SELECT Class, CAST(count(*) AS BIGINT) AS n, {label_sql('Class')} AS canonical
FROM scans WHERE split = 'train' AND Class IS NOT NULL GROUP BY Class"""


def unit_suffix_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw train Compactness cells with a unit suffix, and five examples."""
    return PR.unit_suffix_audit(scan_rows(spark, folder, ["split", "Compactness"]).where(F.col("split") == "train"))


UNIT_SUFFIX_AUDIT_SQL = f"""WITH {SCANS_CTE},
p AS (SELECT Compactness, min(row_id) AS first, count(*) AS n FROM scans
      WHERE split = 'train' AND contains(Compactness, 'cm') GROUP BY Compactness)
SELECT CAST(coalesce((SELECT sum(n) FROM p), 0) AS BIGINT) AS polluted,
       coalesce((SELECT list(Compactness ORDER BY first, Compactness) FROM (SELECT * FROM p ORDER BY first, Compactness LIMIT 5)), []) AS examples"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per variety in each cleaned split (before dedup)."""
    return PR.class_balance(clean_table_written(spark, folder))


CLASS_BALANCE_SQL = f"""WITH {CLEAN_CTE},
c AS (SELECT split, Class, count(*) AS n FROM clean WHERE Class IS NOT NULL GROUP BY split, Class)
SELECT split, Class, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY split) AS share FROM c"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of all feature pairs over cleaned train rows."""
    return PR.correlation_matrix(clean_table_written(spark, folder).where(F.col("split") == "train"))


_CLEAN_TRAIN_LONG = " UNION ALL ".join(
    f"SELECT row_id, '{f}' AS feature, {f} AS value FROM clean WHERE split = 'train'" for f in FEATURES
)

CORRELATION_MATRIX_SQL = f"""WITH {CLEAN_CTE},
long AS ({_CLEAN_TRAIN_LONG})
SELECT x.feature AS a, y.feature AS b,
       CASE WHEN stddev_pop(x.value) > 0 AND stddev_pop(y.value) > 0
            THEN CASE WHEN x.feature = y.feature THEN 1.0 ELSE corr(x.value, y.value) END END AS r
FROM long x JOIN long y USING (row_id) GROUP BY x.feature, y.feature"""


def kde_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact density curves of Area, Perimeter, roundness, Solidity per split."""
    return PR.kde_by_split(clean_table_written(spark, folder))


def kde_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Density curves of the same features from pre-binned values."""
    return PR.kde_binned(clean_table_written(spark, folder))


_KDE_LONG = " UNION ALL ".join(
    f"SELECT split, '{f}' AS feature, {f} AS value FROM clean WHERE {f} IS NOT NULL" for f in PR.KDE_FEATURES
)

KDE_BY_SPLIT_SQL = f"""WITH {CLEAN_CTE},
long AS ({_KDE_LONG}),
st AS (SELECT split, feature, count(*) AS n, min(value) AS lo, max(value) AS hi,
              stddev_samp(value) * pow(count(*), -0.2) AS h FROM long GROUP BY split, feature),
grid AS (SELECT split, feature, n, h, CAST(p.point AS INTEGER) AS point,
                lo - 3 * h + p.point * (hi - lo + 6 * h) / 199 AS x
         FROM st, (SELECT range AS point FROM range(200)) p)
SELECT g.split, g.feature, g.point, g.x,
       sum(exp(-0.5 * ((g.x - l.value) / g.h) * ((g.x - l.value) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN long l USING (split, feature)
GROUP BY g.split, g.feature, g.point, g.x, g.n, g.h"""


def box_stats_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics per variety for four shape features (cleaned train)."""
    return PR.box_stats(clean_table_written(spark, folder).where(F.col("split") == "train"))


_BOX_LONG = " UNION ALL ".join(
    f"SELECT Class, '{f}' AS feature, {f} AS value FROM clean WHERE split = 'train' AND Class IS NOT NULL AND {f} IS NOT NULL"
    for f in PR.BOX_FEATURES
)

BOX_STATS_BY_CLASS_SQL = f"""WITH {CLEAN_CTE},
long AS ({_BOX_LONG}),
q AS (SELECT Class, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY Class, feature)
SELECT Class, feature, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       CAST(count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM long JOIN q USING (Class, feature) GROUP BY Class, feature, q1, median, q3"""


def sample_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable uniform sample of min(1000, n) cleaned train rows (seed 42)."""
    train = clean_table_written(spark, folder).where(F.col("split") == "train")
    return PR.sample_fixed(train, 1000, 42).select("row_id", LABEL)


def feature_drift_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of each feature in val and test against train."""
    return PR.feature_drift(prepared_rows(spark, folder))


_DRIFT_LONG = " UNION ALL ".join(f"SELECT split, '{f}' AS feature, {f} AS value FROM prepared" for f in FEATURES)

FEATURE_DRIFT_BY_SPLIT_SQL = f"""WITH {PREPARED_CTE},
long AS ({_DRIFT_LONG}),
m AS (SELECT split, feature, avg(value) AS mean, stddev_samp(value) AS sd FROM long GROUP BY split, feature)
SELECT m.split, m.feature, m.mean, m.sd, t.mean AS train_mean, t.sd AS train_sd,
       CASE WHEN t.sd <> 0 THEN (m.mean - t.mean) / t.sd END AS smd
FROM m JOIN m t ON t.feature = m.feature AND t.split = 'train' WHERE m.split <> 'train'"""


def lot_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dirt counts and variety mix per seed lot."""
    return PR.lot_quality(scan_rows(spark, folder))


def _bad_text_sql(c: str) -> str:
    return f"({c} IS NULL OR NOT regexp_matches({strip_sql(c)}, '{PLAIN_NUMBER}'))"


LOT_QUALITY_REPORT_SQL = f"""WITH {SCANS_CTE},
t AS (SELECT lot_code, {label_sql('Class')} AS c,
             (coalesce(Area < 0, false) OR Perimeter IS NULL OR Extent IS NULL OR {_bad_text_sql('Solidity')}
              OR {_bad_text_sql('Compactness')} OR Class IS NULL OR Class <> {label_sql('Class')}) AS dirty
      FROM scans),
pc AS (SELECT lot_code, c, count(*) AS n FROM t WHERE c IS NOT NULL GROUP BY lot_code, c),
top AS (SELECT lot_code, c AS top_class, n AS top_n, sum(n) OVER (PARTITION BY lot_code) AS labelled
        FROM pc QUALIFY row_number() OVER (PARTITION BY lot_code ORDER BY n DESC, c COLLATE "binary") = 1)
SELECT t.lot_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE dirty) AS BIGINT) AS dirty_rows,
       count(*) FILTER (WHERE dirty) / count(*) AS dirty_share, CAST(count(DISTINCT c) AS BIGINT) AS classes,
       any_value(top.top_class) AS top_class, any_value(top.top_n / top.labelled) AS top_share
FROM t LEFT JOIN top ON t.lot_code IS NOT DISTINCT FROM top.lot_code
GROUP BY t.lot_code"""


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture day: rows and late landings over 1 hour, 1 day and 7 days."""
    return PR.late_arrivals(scan_rows(spark, folder, ["captured_at", "ingested_at"]))


LATE_ARRIVAL_AUDIT_SQL = f"""WITH {SCANS_CTE},
d AS (SELECT CAST(to_timestamp(floor(epoch_us(captured_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(ingested_at) - epoch_us(captured_at) AS delay FROM scans)
SELECT day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS late_1d,
       CAST(count(*) FILTER (WHERE delay > 7 * 86400000000) AS BIGINT) AS late_7d,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY day"""
