"""Jobs over training logs and tuning trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortline.operators import training_log as TL
from sortline.sources.tables import read_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    # Identical redelivered copies cannot change the latest row per epoch, so
    # the resolution itself removes them.
    return TL.resolve_history(read_table(spark, folder, "training_log"))


def mlp_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved per-epoch losses of every network fit with the running best."""
    return _history(spark, folder).select(
        *TL.FIT, "epoch", "train_loss", "val_loss", "lr", "best_so_far", "improved"
    )


HISTORY_CTE = """log AS (SELECT DISTINCT * FROM training_log),
h AS (SELECT run_id, stage, trial, epoch, train_loss, val_loss, lr, coalesce(val_loss, train_loss) AS watched
      FROM log QUALIFY row_number() OVER (PARTITION BY run_id, stage, trial, epoch ORDER BY logged_at DESC, log_id DESC) = 1),
hw AS (SELECT *, min(watched) OVER (PARTITION BY run_id, stage, trial ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
              min(watched) OVER (PARTITION BY run_id, stage, trial ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
              row_number() OVER (PARTITION BY run_id, stage, trial ORDER BY epoch) AS rn
       FROM h)"""

MLP_LOSS_HISTORY_SQL = f"""WITH {HISTORY_CTE}
SELECT run_id, stage, trial, epoch, train_loss, val_loss, lr, best_so_far, (before IS NULL OR watched < before) AS improved FROM hw"""


def early_stop_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Best epoch, patience-exhausted epoch and consistency per fit."""
    return TL.early_stop_replay(_history(spark, folder))


EARLY_STOP_REPLAY_SQL = f"""WITH {HISTORY_CTE},
imp AS (SELECT *, max(CASE WHEN before IS NULL OR watched < before THEN rn END)
                  OVER (PARTITION BY run_id, stage, trial ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp FROM hw),
agg AS (SELECT run_id, stage, trial, CAST(count(*) AS BIGINT) AS epochs, max(epoch) AS last_epoch,
               arg_min(epoch, (watched, epoch)) AS best_epoch, min(watched) AS best_loss,
               min(epoch) FILTER (WHERE rn - last_imp >= CASE WHEN stage = 'final' THEN 12 ELSE 5 END) AS stop_epoch
        FROM imp GROUP BY run_id, stage, trial)
SELECT *, (stop_epoch IS NULL OR stop_epoch = last_epoch) AS consistent FROM agg"""


def lr_schedule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Logged learning rates against the plateau-halving rule, per fit and epoch."""
    return TL.lr_schedule_check(_history(spark, folder)).select(
        *TL.FIT, "epoch", "lr", "expected_lr", "matches"
    )


LR_SCHEDULE_CHECK_SQL = f"""WITH RECURSIVE {HISTORY_CTE},
walk(run_id, stage, trial, rn, epoch, lr, expected_lr, best, bad, next_lr) AS (
  SELECT run_id, stage, trial, rn, epoch, lr, lr, watched, 0, lr FROM hw WHERE rn = 1
  UNION ALL
  SELECT h.run_id, h.stage, h.trial, h.rn, h.epoch, h.lr, w.next_lr,
         CASE WHEN h.watched < w.best * (1 - 1e-4) THEN h.watched ELSE w.best END,
         CASE WHEN h.watched < w.best * (1 - 1e-4) THEN 0 WHEN w.bad + 1 > 5 THEN 0 ELSE w.bad + 1 END,
         CASE WHEN NOT (h.watched < w.best * (1 - 1e-4)) AND w.bad + 1 > 5 THEN w.next_lr * 0.5 ELSE w.next_lr END
  FROM walk w JOIN hw h ON h.run_id = w.run_id AND h.stage = w.stage AND h.trial = w.trial AND h.rn = w.rn + 1)
SELECT run_id, stage, trial, epoch, lr, expected_lr, abs(lr - expected_lr) <= 1e-12 * abs(expected_lr) AS matches FROM walk"""


def grid_select(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's winning grid position per model from the logged trials."""
    return TL.select_trials(read_table(spark, folder, "tuning_trials"))


GRID_SELECT_SQL = """WITH t AS (SELECT DISTINCT * FROM tuning_trials),
latest AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY run_id, model, position ORDER BY finished_at DESC, trial_id DESC) = 1),
txt AS (SELECT *, array_to_string(list_transform(params, lambda p: p.name || '=' || coalesce(p.value, 'None')), ', ') AS ptxt FROM latest),
stats AS (SELECT run_id, model, CAST(count(DISTINCT position) AS BIGINT) AS trials,
                 CAST(count(*) FILTER (WHERE val_accuracy IS NULL) AS BIGINT) AS failed FROM txt GROUP BY run_id, model),
win AS (SELECT run_id, model, position, ptxt AS params, val_accuracy FROM txt WHERE val_accuracy IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY val_accuracy DESC, position) = 1)
SELECT win.run_id, win.model, win.position, win.params, win.val_accuracy, stats.trials, stats.failed
FROM win JOIN stats USING (run_id, model)"""
