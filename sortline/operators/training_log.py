"""Per-epoch training logs and grid-search trials.

A fit is (run_id, stage, trial). Its resolved history has one row per epoch:
the latest logged value wins, so a restarted fit keeps its resumed epochs. The
replays of early stopping and of the learning-rate schedule walk each fit's
epochs in order; a fit's history is bounded by its epoch limit, so the
per-fit windows and folds below never hold more than that many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIT = ["run_id", "stage", "trial"]


def resolve_history(log: DataFrame) -> DataFrame:
    """One row per fit and epoch: latest logged_at, then the larger log_id.

    Adds ``watched`` (val_loss, or train_loss where that is null),
    ``best_so_far`` and ``improved``.
    """
    latest = log.groupBy(*FIT, "epoch").agg(
        F.max_by(F.struct("train_loss", "val_loss", "lr"), F.struct("logged_at", "log_id")).alias("_v")
    ).select(*FIT, "epoch", "_v.train_loss", "_v.val_loss", "_v.lr")
    watched = F.coalesce("val_loss", "train_loss")
    w = Window.partitionBy(*FIT).orderBy("epoch")
    before = F.min(watched).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return latest.withColumns(
        {
            "watched": watched,
            "best_so_far": F.min(watched).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "improved": before.isNull() | (watched < before),
        }
    )


def patience_for(stage: F.Column) -> F.Column:
    """Early-stopping patience by stage: 12 for the final fit, else 5."""
    return F.when(stage == "final", F.lit(12)).otherwise(F.lit(5))


def early_stop_replay(history: DataFrame) -> DataFrame:
    """Best epoch, the epoch where patience runs out, and whether logging ended there."""
    w = Window.partitionBy(*FIT).orderBy("epoch")
    idx = F.row_number().over(w)
    walked = history.withColumn("_i", idx).withColumn(
        "_last_imp", F.max(F.when(F.col("improved"), F.col("_i"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    walked = walked.withColumn("_count", F.col("_i") - F.col("_last_imp"))
    agg = walked.groupBy(*FIT).agg(
        F.count("*").alias("epochs"),
        F.max("epoch").alias("last_epoch"),
        F.min_by("epoch", F.struct("watched", "epoch")).alias("best_epoch"),
        F.min("watched").alias("best_loss"),
        F.min(F.when(F.col("_count") >= patience_for(F.col("stage")), F.col("epoch"))).alias("stop_epoch"),
    )
    return agg.withColumn(
        "consistent", F.col("stop_epoch").isNull() | (F.col("stop_epoch") == F.col("last_epoch"))
    ).select(*FIT, "epochs", "last_epoch", "best_epoch", "best_loss", "stop_epoch", "consistent")


def lr_schedule_check(history: DataFrame, factor: float = 0.5, patience: int = 5, threshold: float = 1e-4) -> DataFrame:
    """Replay plateau halving of the learning rate on each fit's watched loss.

    The replay is a fold over the fit's epochs in order (``aggregate`` over the
    sorted epoch list), evaluated by Catalyst on the executors.
    """
    per_fit = history.groupBy(*FIT).agg(
        F.array_sort(F.collect_list(F.struct("epoch", "watched", "lr"))).alias("_h")
    )
    init = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(0).alias("bad"),
        F.lit(None).cast("double").alias("cur"),
        F.array().cast("array<struct<epoch:int,lr:double,expected_lr:double>>").alias("out"),
    )

    def step(acc, x):
        cur = F.coalesce(acc["cur"], x["lr"])
        improved = x["watched"] < acc["best"] * F.lit(1.0 - threshold)
        best = F.when(improved, x["watched"]).otherwise(acc["best"])
        bad = F.when(improved, F.lit(0)).otherwise(acc["bad"] + 1)
        reduce = bad > F.lit(patience)
        return F.struct(
            best.alias("best"),
            F.when(reduce, F.lit(0)).otherwise(bad).alias("bad"),
            F.when(reduce, cur * F.lit(factor)).otherwise(cur).alias("cur"),
            F.array_append(
                acc["out"], F.struct(x["epoch"].alias("epoch"), x["lr"].alias("lr"), cur.alias("expected_lr"))
            ).alias("out"),
        )

    replay = per_fit.select(*FIT, F.inline(F.aggregate("_h", init, step)["out"]))
    return replay.withColumn(
        "matches", F.abs(F.col("lr") - F.col("expected_lr")) <= F.lit(1e-12) * F.abs(F.col("expected_lr"))
    )


def select_trials(trials: DataFrame) -> DataFrame:
    """Winning grid position per run and model from logged trials.

    Each (run, model, position) keeps its latest trial; the winner has the
    highest val_accuracy and the smallest position on ties.
    """
    key = ["run_id", "model", "position"]
    latest = trials.groupBy(*key).agg(
        F.max_by(F.struct("params", "val_accuracy"), F.struct("finished_at", "trial_id")).alias("_t")
    ).select(*key, "_t.params", "_t.val_accuracy")
    text = F.array_join(
        F.transform("params", lambda p: F.concat(p["name"], F.lit("="), F.coalesce(p["value"], F.lit("None")))), ", "
    )
    scored = latest.withColumn("params", text)
    order = F.struct(F.col("val_accuracy"), -F.col("position"))
    agg = scored.groupBy("run_id", "model").agg(
        F.max_by(F.struct("position", "params", "val_accuracy"), F.when(F.col("val_accuracy").isNotNull(), order)).alias("_w"),
        F.count_distinct("position").alias("trials"),
        F.count_if(F.col("val_accuracy").isNull()).cast("long").alias("failed"),
        F.count("val_accuracy").alias("_scored"),
    )
    return agg.where(F.col("_scored") > 0).select(
        "run_id", "model", "_w.position", "_w.params", "_w.val_accuracy", "trials", "failed"
    )
