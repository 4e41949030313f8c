"""Queries over the logs of past network training runs and hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.boosting import LEAF_WISE_START
from riskframe.operators import trial_logs
from riskframe.sources.tables import read_table


def early_stop_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each logged network run would have stopped early and its best epoch until then."""
    return trial_logs.summarize_early_stopping(read_table(spark, data_dir, "epoch_log"))


def cv_mean_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's mean AUC curve, stopping after 50 rounds without improvement."""
    return trial_logs.compute_mean_curves(read_table(spark, data_dir, "cv_log"))


def best_round_per_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's highest mean AUC and the first boosting round that reaches it."""
    return trial_logs.select_best_rounds(read_table(spark, data_dir, "cv_log"))


def best_trial_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial per search and stage, and whether it improved on earlier stages."""
    return _load_best_trials(spark, data_dir).drop(*LEAF_WISE_START)


def tuned_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's final hyperparameters and number of trees for refitting."""
    return trial_logs.resolve_final_parameters(
        _load_best_trials(spark, data_dir), LEAF_WISE_START
    )


def _load_best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    trials = read_table(spark, data_dir, "search_trials")
    return trial_logs.select_best_trials(trials, best_round_per_trial(spark, data_dir))


# SQL equivalents of the queries above.


def _early_stopping_sql(
    subquery: str,
    run_key: str,
    step: str,
    metric: str,
    monitor_condition: str,
    patience: int,
) -> str:
    """Build SQL that selects each run's steps up to its early stopping point.

    Only steps matching ``monitor_condition`` count towards ``patience``, and the counter resets
    whenever the metric improves.
    """
    preceding_window = f"PARTITION BY {run_key} ORDER BY {step} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"""
        WITH flagged AS (
            SELECT *, coalesce({monitor_condition} AND {metric} <= max({metric}) OVER ({preceding_window}), false)
                AS stalls
            FROM ({subquery})),
        stretches AS (
            SELECT *, count(*) FILTER (NOT stalls)
                OVER (PARTITION BY {run_key} ORDER BY {step}) AS stretch
            FROM flagged),
        counted AS (
            SELECT *, count(*) FILTER (stalls)
                OVER (PARTITION BY {run_key}, stretch ORDER BY {step})::INT AS n_stalled
            FROM stretches)
        SELECT {run_key}, {step}, {metric}, n_stalled FROM counted
        QUALIFY coalesce(max(n_stalled) OVER ({preceding_window}), 0) < {patience}
    """


_EPOCHS_SQL = "SELECT DISTINCT run_id, epoch, valid_auc FROM epoch_log WHERE valid_auc IS NOT NULL"

EARLY_STOP_EPOCHS_SQL = f"""
    SELECT run_id, max(n_stalled) = 3 AS stopped, max(epoch) AS last_epoch,
           arg_max(valid_auc, epoch) AS last_auc,
           first(epoch ORDER BY valid_auc DESC, epoch) AS best_epoch, max(valid_auc) AS best_auc
    FROM ({_early_stopping_sql(_EPOCHS_SQL, "run_id", "epoch", "valid_auc", "epoch >= 2", 3)}) GROUP BY run_id
"""

_MEANS_SQL = """
    SELECT trial_id, boost_round, round(avg(fold_auc), 9) AS mean_auc
    FROM (SELECT DISTINCT * FROM cv_log) GROUP BY trial_id, boost_round HAVING count(fold_auc) = 5
"""

CV_MEAN_CURVES_SQL = _early_stopping_sql(
    _MEANS_SQL, "trial_id", "boost_round", "mean_auc", "true", 50
)

BEST_ROUND_PER_TRIAL_SQL = f"""
    SELECT trial_id, first(boost_round ORDER BY mean_auc DESC, boost_round) AS best_round,
           max(mean_auc) AS best_auc, count(*)::INT AS n_rounds
    FROM ({CV_MEAN_CURVES_SQL}) GROUP BY trial_id
"""

BEST_TRIAL_PER_STAGE_SQL = f"""
    SELECT *, max(best_auc) OVER (
               PARTITION BY search_id ORDER BY stage
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS incumbent_auc,
           incumbent_auc IS NULL OR best_auc > incumbent_auc AS improved
    FROM (
        SELECT search_id, stage, trial_id, best_auc, best_round,
               count(*) OVER (PARTITION BY search_id, stage) AS n_trials
        FROM search_trials JOIN ({BEST_ROUND_PER_TRIAL_SQL}) USING (trial_id)
        QUALIFY rank() OVER (PARTITION BY search_id, stage ORDER BY best_auc DESC, trial_id) = 1)
"""

_LAST_SET_VALUES = [
    f"coalesce(arg_max({name}, stage), {initial_value}) AS {name}"
    for name, initial_value in LEAF_WISE_START.items()
]

TUNED_PARAMETERS_SQL = f"""
    SELECT search_id, arg_max(trial_id, stage) AS trial_id, max(best_auc) AS best_auc,
        arg_max(best_round, stage) AS best_round,
        {", ".join(_LAST_SET_VALUES)}
    FROM ({BEST_TRIAL_PER_STAGE_SQL}) JOIN search_trials USING (search_id, stage, trial_id)
    WHERE improved GROUP BY search_id
"""
