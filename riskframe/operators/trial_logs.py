"""Training log analysis: early stopping, validation curves and best hyperparameter trials."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from riskframe.operators import ordering
from riskframe.operators.early_stopping import BOOSTING_RULE, EPOCH_RULE, StoppingRule
from riskframe.operators.sampling import N_FOLDS

# Round means so that equal curves tie regardless of floating-point summation order.
MEAN_DECIMALS = 9
MAX_FOLD_SLOTS = 20


def summarize_early_stopping(
    epoch_log: DataFrame, rule: StoppingRule = EPOCH_RULE
) -> DataFrame:
    """Return each run's early stopping point and best epoch from ``(run_id, epoch, valid_auc)``."""
    columns = ("run_id", "epoch", "valid_auc")
    epochs = epoch_log.filter("valid_auc IS NOT NULL").select(*columns).distinct()
    truncated = rule.cut(epochs, *columns, span=ordering.step_span(epoch_log, "epoch"))
    return rule.outcomes(truncated, *columns).selectExpr(
        "run_id",
        "stopped",
        "last_step AS last_epoch",
        "last_metric AS last_auc",
        "best_step AS best_epoch",
        "best_metric AS best_auc",
    )


def compute_mean_curves(
    cv_log: DataFrame, n_folds: int = N_FOLDS, rule: StoppingRule = BOOSTING_RULE
) -> DataFrame:
    """Compute the mean AUC per trial and round from ``(trial_id, fold, boost_round, fold_auc)``.

    Rows are deduplicated and boosting rounds with a missing fold are dropped. Each curve is then
    truncated by the early stopping rule.
    """
    folds, boost_rounds = ordering.value_ranges(cv_log, "fold", "boost_round")
    complete_rounds = _aggregate_folds(cv_log, folds).filter(f"n_results = {n_folds}")
    mean_expr = f"round(total / {n_folds}, {MEAN_DECIMALS}) AS mean_auc"
    curves = complete_rounds.selectExpr("trial_id", "boost_round", mean_expr)
    return rule.cut(
        curves, "trial_id", "boost_round", "mean_auc", span=len(boost_rounds)
    )


def select_best_rounds(
    cv_log: DataFrame, n_folds: int = N_FOLDS, rule: StoppingRule = BOOSTING_RULE
) -> DataFrame:
    """Return each trial's highest mean AUC and the earliest boosting round that reaches it."""
    curves = compute_mean_curves(cv_log, n_folds, rule)
    return rule.outcomes(curves, "trial_id", "boost_round", "mean_auc").selectExpr(
        "trial_id",
        "best_step AS best_round",
        "best_metric AS best_auc",
        "n_steps AS n_rounds",
    )


def select_best_trials(trials: DataFrame, results: DataFrame) -> DataFrame:
    """Return the best trial per ``(search_id, stage)``, with all of its columns.

    Ties go to the lowest ``trial_id``. ``improved`` is true if the AUC exceeds all earlier stages.
    """
    scored = trials.join(
        results.select("trial_id", "best_auc", "best_round"), "trial_id"
    )
    details = struct(
        *(name for name in scored.columns if name not in ("search_id", "stage"))
    )
    sort_key = F.expr("struct(best_auc, ~trial_id)")
    best_trials = (
        scored.groupBy("search_id", "stage")
        .agg(max_by(details, sort_key).alias("winner"), F.expr("count(1) AS n_trials"))
        .select("search_id", "stage", "winner.*", "n_trials")
    )
    stages = ordering.order_by_step(
        best_trials, ["search_id"], "stage", ordering.step_span(trials, "stage")
    )
    return stages.earlier_max("incumbent_auc", "best_auc").rows.selectExpr(
        "*", "coalesce(best_auc > incumbent_auc, true) AS improved"
    )


def resolve_final_parameters(
    best_trials: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Return each search's final parameters: ``defaults`` overridden by each improving stage."""
    final_trial_columns = (
        max_by(name, "stage").alias(name)
        for name in ("trial_id", "best_auc", "best_round")
    )
    parameters = (
        coalesce(
            max_by(name, when(col(name).isNotNull(), col("stage"))), lit(value)
        ).alias(name)
        for name, value in defaults.items()
    )
    return (
        best_trials.filter("improved")
        .groupBy("search_id")
        .agg(*final_trial_columns, *parameters)
    )


def _aggregate_folds(cv_log: DataFrame, folds: range) -> DataFrame:
    """Count and sum the deduplicated fold results per trial and boosting round.

    With few folds, one conditional aggregate per fold deduplicates without a second shuffle.
    """
    group_keys = ("trial_id", "boost_round")
    if not 0 < len(folds) <= MAX_FOLD_SLOTS:
        grouped = (
            cv_log.select(*group_keys, "fold", "fold_auc")
            .distinct()
            .groupBy(*group_keys)
        )
        return grouped.agg(
            count("fold_auc").alias("n_results"), F.sum("fold_auc").alias("total")
        )
    fold_exprs = [f"max(IF(fold = {fold}, fold_auc, NULL))" for fold in folds]
    count_expr = " + ".join(f"CAST({expr} IS NOT NULL AS INT)" for expr in fold_exprs)
    sum_expr = " + ".join(f"coalesce({expr}, 0D)" for expr in fold_exprs)
    per_round = cv_log.groupBy(*group_keys)
    return per_round.agg(
        F.expr(count_expr).alias("n_results"), F.expr(sum_expr).alias("total")
    )
