"""How far reported accuracies can be trusted: leaked rows and chance differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.operators import scores as SC
from sortline.plans.prep import leaked_row_ids
from sortline.plans.scoring import DECISIONS_CTE, decision_table
from sortline.plans.sql_parts import PREPARED_CTE, SCANS_CTE


def leakage_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's test accuracy with and without the rows that leaked from train."""
    leaked = leaked_row_ids(spark, folder).withColumn("leaked", F.lit(True))
    rows = SC.labelled_test(decision_table(spark, folder)).join(leaked, "row_id", "left")
    right = (F.col("prediction") == F.col("label")).cast("double")
    shares = rows.groupBy("run_id", "model").agg(
        F.count("*").alias("rows"),
        F.count("leaked").alias("leaked"),
        F.avg(right).alias("accuracy"),
        F.avg(F.when(F.col("leaked"), right)).alias("leaked_accuracy"),
        F.avg(F.when(F.col("leaked").isNull(), right)).alias("clean_accuracy"),
    )
    # The same rows can sum in another order; without leaks the two shares are one.
    inflation = F.when(F.col("leaked") == 0, F.lit(0.0)).otherwise(F.col("accuracy") - F.col("clean_accuracy"))
    return shares.withColumn("inflation", inflation)


LEAKAGE_EFFECT_SQL = f"""WITH {PREPARED_CTE}, {DECISIONS_CTE.removeprefix(SCANS_CTE + ',')},
t AS (SELECT *, row_id IN (SELECT row_id FROM leaks) AS leak, CAST(prediction = label AS INTEGER) AS hit FROM tl)
SELECT run_id, model, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE leak) AS BIGINT) AS leaked,
       avg(hit) AS accuracy, avg(hit) FILTER (WHERE leak) AS leaked_accuracy, avg(hit) FILTER (WHERE NOT leak) AS clean_accuracy,
       avg(hit) - avg(hit) FILTER (WHERE NOT leak) AS inflation
FROM t GROUP BY run_id, model"""


def model_pair_test(spark: SparkSession, folder: str) -> DataFrame:
    """McNemar's test for each pair of a run's models, on the rows that both decided."""
    right = SC.labelled_test(decision_table(spark, folder)).select(
        "run_id", "row_id", "model", (F.col("prediction") == F.col("label")).alias("right")
    )
    a = right.withColumnsRenamed({"model": "model_a", "right": "a"})
    b = right.withColumnsRenamed({"model": "model_b", "right": "b"})
    pairs = a.join(b, ["run_id", "row_id"]).where("model_a < model_b").groupBy("run_id", "model_a", "model_b")
    counts = pairs.agg(
        F.count_if(F.col("a") & F.col("b")).alias("both_right"),
        F.count_if(F.col("a") & ~F.col("b")).alias("only_a"),
        F.count_if(~F.col("a") & F.col("b")).alias("only_b"),
        F.count_if(~F.col("a") & ~F.col("b")).alias("both_wrong"),
    )
    apart = F.col("only_a") + F.col("only_b")
    return counts.withColumn("statistic", F.when(apart > 0, F.pow(F.col("only_a") - F.col("only_b"), 2) / apart))


MODEL_PAIR_TEST_SQL = f"""WITH {DECISIONS_CTE},
h AS (SELECT run_id, row_id, model, prediction = label AS hit FROM tl),
c AS (SELECT run_id, a.model AS model_a, b.model AS model_b,
             CAST(count(*) FILTER (WHERE a.hit AND b.hit) AS BIGINT) AS both_right,
             CAST(count(*) FILTER (WHERE a.hit AND NOT b.hit) AS BIGINT) AS only_a,
             CAST(count(*) FILTER (WHERE NOT a.hit AND b.hit) AS BIGINT) AS only_b,
             CAST(count(*) FILTER (WHERE NOT a.hit AND NOT b.hit) AS BIGINT) AS both_wrong
      FROM h a JOIN h b USING (run_id, row_id) WHERE a.model < b.model GROUP BY ALL)
SELECT *, CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) ** 2 / (only_a + only_b) END AS statistic FROM c"""
