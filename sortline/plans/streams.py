"""Streaming jobs over a folder of tables.

A table is replayed in arrival order: it is cut into slices that land one after the other
in a folder, and a stream reads that folder. Each job runs its stream to the end and
returns the final table. Everything lies in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortline.plans.scoring_batch import ScoringState, fit_state
from sortline.session import materialize, work_folder
from sortline.sources.tables import read_table, scan_rows
from sortline.streaming import decisions, grading, results, scans, training

SLICES = 12


def replay(rows: DataFrame, order: list[str], slices: int = SLICES) -> DataFrame:
    """``rows`` as a stream that delivers them slice by slice in ``order``.

    A file stream takes files by their time, and each slice is written after the one
    before. A large slice has several files and arrives in as many micro-batches.
    """
    spark = rows.sparkSession
    cut = materialize(rows.repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    landing = work_folder(spark, "landing")
    for number in range(slices):
        cut.where(F.col("_slice") == number).drop("_slice").write.mode("append").parquet(landing)
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(landing)


def replayed_scans(spark: SparkSession, folder: str) -> DataFrame:
    return replay(read_table(spark, folder, "bean_scans"), ["ingested_at", "row_id"])


def scan_stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Scan rows repaired as they land, each row_id once."""
    out = work_folder(spark, "scan-clean")
    scans.clean_scan_stream(replayed_scans(spark, folder), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/table")


def lot_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Beans by lot, capture hour and variety, up to seven days late."""
    out = work_folder(spark, "lot-hourly")
    for query in scans.lot_hourly_stream(replayed_scans(spark, folder), f"{out}/counts", f"{out}/late", f"{out}/checkpoint"):
        query.awaitTermination()
    return scans.read_lot_hourly(spark, f"{out}/counts")


def lot_grading_stream(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Test beans graded as they land with saved state, counted by lot and variety.

    ``store`` names the state that an earlier session saved; without it, state is fitted
    on the folder's train rows and saved first.
    """
    if store is None:
        store = work_folder(spark, "scoring-state")
        fit_state(spark, folder).save(spark, store)
    state = ScoringState.load(spark, store)
    beans = replayed_scans(spark, folder).where(F.col("split") == "test")
    out = work_folder(spark, "lot-grading")
    grading.grade_lots(beans, state, f"{out}/graded", f"{out}/reinspect", f"{out}/checkpoint").awaitTermination()
    return grading.read_lot_counts(spark, f"{out}/graded")


def score_stream_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest decision for each run, model and row."""
    source = replay(read_table(spark, folder, "model_scores"), ["scored_at", "score_id"])
    out = work_folder(spark, "decisions")
    rows = scan_rows(spark, folder, ["split", "Class"])
    decisions.score_decision_stream(source, rows, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return decisions.read_decisions(spark, f"{out}/table")


def training_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The state of every network fit after its last logged epoch."""
    source = replay(read_table(spark, folder, "training_log"), ["logged_at", "log_id"])
    out = work_folder(spark, "monitor")
    training.training_monitor_stream(source, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return training.read_monitor(spark, f"{out}/table")


def results_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The current result documents; they arrive in the table's own row order."""
    documents = read_table(spark, folder, "run_results").withColumn("_arrival", F.monotonically_increasing_id())
    source = replay(documents, ["_arrival"], slices=4).drop("_arrival")
    out = work_folder(spark, "results")
    for query in results.results_stream_merge(source, f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint"):
        query.awaitTermination()
    return results.read_current_results(spark, f"{out}/table")
