import math
import random

import numpy as np
import pytest

from riskframe.operators import approx_metrics, metrics
from tests.support import assert_rows, pairwise_auc, collect_rows, table

SCHEMA = "y int, score double"
EXAMPLE_SCORES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.1), (1, None)]
SCORE_DISTRIBUTIONS = {
    "smooth": lambda rng, y: rng.gauss(y, 1),
    "tied": lambda rng, y: float(round(rng.gauss(y, 1))),
    "one hot value": lambda rng, y: rng.choice([0.5, rng.gauss(y, 1), None]),
    "crowded": lambda rng, y: 0.5 + 1e-12 * rng.gauss(y, 1),
    "extreme": lambda rng, y: rng.choice([math.inf, -math.inf, -0.0, 0.0, y * 1e300]),
}


def make_random_scores(distribution, n_rows):
    rng = random.Random(n_rows)
    labels = [int(rng.random() < 0.1) for _ in range(n_rows)]
    return [(y, SCORE_DISTRIBUTIONS[distribution](rng, y)) for y in labels]


def test_auc_and_confusion_matrix_match_expected_values(spark):
    df = table(spark, SCHEMA, EXAMPLE_SCORES)
    assert_rows(metrics.roc_auc(df, "y", "score"), [(3, 3, 5 / 6)])
    cells = [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 2)]
    assert_rows(metrics.confusion_matrix(df, "y", "score"), cells)


def test_roc_and_precision_recall_curves_match_expected_points(spark):
    df = table(spark, SCHEMA, EXAMPLE_SCORES)
    points = [
        (None, 0, 0),
        (0.9, 1, 0),
        (0.8, 2, 1),
        (0.5, 3, 1),
        (0.3, 3, 2),
        (0.1, 3, 3),
    ]

    def to_roc_rows(curve_points):
        return [
            (i, t, tp, fp, tp / 3, fp / 3) for i, (t, tp, fp) in enumerate(curve_points)
        ]

    assert_rows(
        metrics.roc_curve(df, "y", "score", drop_intermediate=False),
        to_roc_rows(points),
    )
    assert_rows(
        metrics.roc_curve(df, "y", "score"), to_roc_rows(points[:4] + points[5:])
    )
    assert_rows(
        metrics.precision_recall_curve(df, "y", "score"),
        [
            (i, threshold, tp, fp, tp / (tp + fp) if i else 1, tp / 3)
            for i, (threshold, tp, fp) in enumerate(points)
        ],
    )


@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_auc_matches_pairwise_auc_and_trapezoidal_roc_area(spark, shape):
    rows = make_random_scores(shape, 3_000)
    df = table(spark, SCHEMA, rows)
    expected = pytest.approx(pairwise_auc(rows), abs=1e-12)
    assert metrics.roc_auc(df, "y", "score").first().auc == expected
    *_, tpr, fpr = zip(*sorted(collect_rows(metrics.roc_curve(df, "y", "score"))))
    assert np.trapezoid(tpr, fpr) == expected


def test_auc_is_null_for_unscored_or_single_class_groups(spark):
    rows = [("both", 1, 2.0), ("both", 0, 1.0), ("one", 0, 1.0), ("none", 1, None)]
    result = metrics.roc_auc(
        table(spark, f"g string, {SCHEMA}", rows), "y", "score", by=["g"]
    )
    assert_rows(result, [("both", 1, 1, 1), ("one", 0, 1, None), ("none", 0, 0, None)])


def test_metrics_handle_all_null_scores(spark):
    df = table(spark, SCHEMA, [(1, None)])
    assert_rows(metrics.roc_curve(df, "y", "score"), [(0, None, 0, 0, None, None)])
    assert_rows(
        metrics.precision_recall_curve(df, "y", "score"), [(0, None, 0, 0, 1, 0)]
    )
    assert [
        row[2] for row in collect_rows(metrics.confusion_matrix(df, "y", "score"))
    ] == [0] * 4
    assert_rows(approx_metrics.curve_points(df, "y", "score"), [])
    assert_rows(
        approx_metrics.score_quality(df, "y", ["score"]), [("score", 0, 0, 0, 0, None)]
    )


@pytest.mark.parametrize("n_rows", [30, 40_000])
@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_approx_auc_is_within_error_bound_for_any_distribution(spark, shape, n_rows):
    rows = make_random_scores(shape, n_rows)
    quality = approx_metrics.score_quality(
        table(spark, SCHEMA, rows, 8), "y", ["score"]
    ).first()
    assert quality.approx_auc == pytest.approx(pairwise_auc(rows), abs=0.0014)
    assert quality.tp == sum(
        y == 1 and score is not None and score > 0.5 for y, score in rows
    )


@pytest.mark.parametrize(
    ("shape", "n_rows"), [("smooth", 7), ("one hot value", 30_000)]
)
def test_curve_points_have_bounded_rank_error_and_exact_counts(spark, shape, n_rows):
    rows = make_random_scores(shape, n_rows)
    y, scores = np.array([row for row in rows if row[1] is not None]).T
    points = sorted(
        collect_rows(
            approx_metrics.curve_points(table(spark, SCHEMA, rows), "y", "score")
        )
    )
    assert [point[0] for point in points] == list(range(1, 101))
    assert points[-1][1] == scores.min()
    for percent, threshold, tp, fp, *_ in points:
        target_rank = len(scores) * percent / 100
        tolerance = 0.001 * len(scores) + 1
        y_pred = scores >= threshold
        assert threshold in scores
        assert (
            (scores > threshold).sum() - tolerance
            <= target_rank
            <= y_pred.sum() + tolerance
        )
        assert (tp, tp + fp) == (y[y_pred].sum(), y_pred.sum())
