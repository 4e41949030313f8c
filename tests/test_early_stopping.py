import random

import pytest

from riskframe.operators import ordering, trial_logs
from riskframe.operators.early_stopping import EPOCH_RULE, StoppingRule
from tests.support import assert_rows, table

CURVE_WITH_TIED_BEST = [0.60, 0.70, 0.69, 0.70, 0.68, 0.90]
CURVE_WITH_SECOND_EPOCH_DROP = [0.70, 0.60, 0.60, 0.60, 0.60]
CURVE_WITH_PATIENCE_RESET = [0.60, 0.70, 0.69, 0.71, 0.70, 0.70]


@pytest.mark.parametrize(
    ("aucs", "stalls"),
    [
        (CURVE_WITH_TIED_BEST, [0, 0, 1, 2, 3]),
        (CURVE_WITH_SECOND_EPOCH_DROP, [0, 0, 1, 2, 3]),
        (CURVE_WITH_PATIENCE_RESET, [0, 0, 1, 0, 1, 2]),
        ([None] * 9, [0, 0, 1, 2, 3]),
    ],
)
def test_online_rule_counts_epochs_without_improvement(aucs, stalls):
    assert EPOCH_RULE.stalls(enumerate(aucs)) == stalls


def test_certain_steps_returns_steps_guaranteed_to_run():
    assert EPOCH_RULE.certain_steps([], limit=30) == range(5)
    assert EPOCH_RULE.certain_steps([], limit=2) == range(2)
    assert EPOCH_RULE.certain_steps(CURVE_WITH_PATIENCE_RESET[:5], limit=30) == range(
        5, 7
    )
    assert not EPOCH_RULE.certain_steps(CURVE_WITH_SECOND_EPOCH_DROP, limit=30)


def test_early_stopping_summary_ignores_duplicates_and_null_metrics(spark):
    runs = [
        CURVE_WITH_TIED_BEST,
        CURVE_WITH_SECOND_EPOCH_DROP,
        CURVE_WITH_PATIENCE_RESET,
        [None],
        [None, None, 0.5],
    ]
    rows = [
        (run, epoch, auc)
        for run, aucs in enumerate(runs)
        for epoch, auc in enumerate(aucs)
    ]
    log = table(spark, "run_id bigint, epoch int, valid_auc double", rows + rows[:8])
    expected = [
        (0, True, 4, 0.68, 1, 0.70),
        (1, True, 4, 0.60, 0, 0.70),
        (2, False, 5, 0.70, 3, 0.71),
        (4, False, 2, 0.50, 2, 0.50),
    ]
    assert_rows(trial_logs.summarize_early_stopping(log), expected)


@pytest.mark.parametrize("steps_per_block", [ordering.STEPS_PER_BLOCK, 4])
@pytest.mark.parametrize("rule", [EPOCH_RULE, StoppingRule(patience=9)])
def test_log_replay_matches_online_rule_across_blocks(
    spark, monkeypatch, rule, steps_per_block
):
    monkeypatch.setattr(ordering, "STEPS_PER_BLOCK", steps_per_block)
    rng = random.Random(5)
    rows, expected = [], []
    for run in range(30):
        steps = sorted(rng.sample(range(60), 40))
        curve = [(step, float(round(step / 8 + rng.gauss(0, 1)))) for step in steps]
        rows += [(run, *point) for point in curve]
        expected += [(run, *point, n) for point, n in zip(curve, rule.stalls(curve))]
    log = table(spark, "run int, step int, auc double", rows)
    assert_rows(rule.cut(log, "run", "step", "auc", span=60), expected)


@pytest.mark.parametrize("slots", [trial_logs.MAX_FOLD_SLOTS, 1])
def test_early_stopping_skips_incomplete_boosting_rounds(spark, monkeypatch, slots):
    monkeypatch.setattr(trial_logs, "MAX_FOLD_SLOTS", slots)
    curve = [(0.5, 0.7), (0.6, 0.6), (0.9, None), (0.1, 0.1), (0.9, 0.9)]
    rows = [
        (7, f, n, auc)
        for n, aucs in enumerate(curve, start=1)
        for f, auc in enumerate(aucs)
    ]
    log = table(
        spark, "trial_id bigint, fold int, boost_round int, fold_auc double", rows * 2
    )
    rule = StoppingRule(patience=2)
    expected = [(7, 1, 0.6, 0), (7, 2, 0.6, 1), (7, 4, 0.1, 2)]
    assert_rows(trial_logs.compute_mean_curves(log, 2, rule), expected)
    assert_rows(trial_logs.select_best_rounds(log, 2, rule), [(7, 1, 0.6, 3)])


def test_stage_updates_parameters_only_on_strict_improvement(spark):
    rows = [
        (1, 1, 3, None, 0.7),
        (2, 1, 4, None, 0.7),
        (3, 2, 9, 9, 0.7),
        (4, 4, None, 16, 0.8),
    ]
    df = table(
        spark, "trial_id bigint, stage int, depth int, bins int, best_auc double", rows
    )
    trials = df.selectExpr(
        "1L AS search_id", "* EXCEPT (best_auc)", "int(NULL) AS untouched"
    )
    results = df.selectExpr("trial_id", "best_auc", "int(trial_id * 10) AS best_round")
    best_trials = trial_logs.select_best_trials(trials, results)
    assert_rows(
        best_trials.select(
            "stage", "trial_id", "n_trials", "incumbent_auc", "improved"
        ),
        [(1, 1, 2, None, True), (2, 3, 1, 0.7, False), (4, 4, 1, 0.7, True)],
    )
    final_params = trial_logs.resolve_final_parameters(
        best_trials, {"depth": -1, "bins": 255, "untouched": 30}
    )
    assert_rows(final_params, [(1, 4, 0.8, 40, 3, 16, 30)])
