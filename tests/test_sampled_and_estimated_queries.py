"""Validate random sampling and approximate queries against exact results."""

import pandas as pd
import pytest

from riskframe.queries import audits, evaluation, preparation, splits
from tests.support import collect_rows


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "share", "slack"),
    [
        (splits.holdout_split, {"train": 0.8, "valid": 0.2}, 0),
        (splits.stable_holdout_split, {"train": 0.8, "valid": 0.2}, 0.04),
        (splits.stratified_folds, dict.fromkeys(range(5), 0.2), 0.002),
    ],
)
def test_each_applicant_is_assigned_to_exactly_one_split(
    spark, awkward_dir, query, share, slack
):
    assignments = query(spark, awkward_dir).toPandas().set_index("sk_id_curr")
    labels = read(awkward_dir, "application_train").set_index("sk_id_curr").target
    assert assignments.target.sort_index().equals(labels.sort_index())
    split_fractions = assignments.iloc[:, -1].value_counts(normalize=True).to_dict()
    assert split_fractions == pytest.approx(share, abs=slack)


def test_epoch_samples_classes_equally_and_covers_all_applicants(spark, awkward_dir):
    samples = splits.balanced_batches(spark, awkward_dir).toArrow().to_pandas()
    labels = read(awkward_dir, "application_train")
    assert samples.target.value_counts().to_dict() == {0: 125_000, 1: 125_000}
    assert set(zip(samples.sk_id_curr, samples.target)) == set(
        zip(labels.sk_id_curr, labels.target)
    )


def test_approx_cardinality_is_within_tolerance(spark, awkward_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_rows(audits.cardinality_profile(spark, awkward_dir))
    }
    estimates = collect_rows(audits.approx_cardinality_profile(spark, awkward_dir))
    assert {row[:2]: row[3] for row in estimates} == pytest.approx(exact, rel=0.05)


def test_approx_auc_is_within_tolerance(spark, awkward_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_rows(evaluation.roc_auc_per_score(spark, awkward_dir))
    }
    estimates = collect_rows(evaluation.approx_roc_auc(spark, awkward_dir))
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(exact, abs=0.002)


def test_approx_curve_points_lie_on_exact_curve(spark, awkward_dir):
    columns = ["threshold", "tp", "fp", "ppv"]
    points = collect_rows(
        evaluation.approx_curve_points(spark, awkward_dir).select(columns)
    )
    curve = collect_rows(
        evaluation.precision_recall_curve(spark, awkward_dir).select(columns)
    )
    assert len(points) == 100 and set(points) < set(curve)


def test_approx_median_fill_imputes_nulls_and_preserves_other_values(
    spark, awkward_dir, tmp_path
):
    report = preparation.approx_median_fill(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    assert report.table_name.nunique() == 5
    for name, column_stats in report.groupby("table_name"):
        source = read(awkward_dir, name)
        for _, column, n_non_null, n_filled, median in column_stats.itertuples(
            index=False
        ):
            values = source[column].dropna()
            assert (n_non_null, n_filled) == (len(values), len(source) - len(values))
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.501 * len(values) + 1
            )
        expected = source.fillna(
            dict(zip(column_stats.column_name, column_stats.fill_value))
        )
        pd.testing.assert_frame_equal(read(tmp_path, name), expected)
