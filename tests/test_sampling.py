import math
from collections import Counter
from itertools import pairwise

import pytest

from riskframe.operators import sampling
from riskframe.operators.sampling import BalancedSampler, EpochShape
from tests.support import assert_rows, physical_plan, collect_rows, table


def labelled(spark, n_rows, partitions=3):
    """Build a labelled DataFrame in which every fifth row is positive."""
    rows = [(i, int(i % 5 == 0)) for i in range(n_rows)]
    return table(spark, "id bigint, y int", rows, partitions)


@pytest.mark.parametrize(
    ("n_rows", "n_valid"), [(0, 0), (1, 1), (11, 3), (15, 3), (5_001, 1_001)]
)
def test_holdout_size_is_one_fifth_rounded_up(spark, n_rows, n_valid):
    split_df = sampling.holdout_split(labelled(spark, n_rows), "id")
    split_counts = Counter(split_name for _, _, split_name in collect_rows(split_df))
    assert split_counts == Counter(valid=n_valid, train=n_rows - n_valid)


@pytest.mark.parametrize(
    "split", [sampling.holdout_split, sampling.stable_holdout_split]
)
def test_splits_are_random_reproducible_and_shuffle_free(spark, split):
    rows = sorted(collect_rows(split(labelled(spark, 4_000), "id")))
    assert_rows(split(labelled(spark, 4_000, partitions=11), "id"), rows)
    assert sorted(collect_rows(split(labelled(spark, 4_000), "id", seed=1))) != rows
    for subset in [
        rows[::5],
        *(rows[start : start + 1_000] for start in range(0, 4_000, 1_000)),
    ]:
        n_valid = sum(row[2] == "valid" for row in subset)
        assert abs(n_valid - len(subset) / 5) <= 2 * math.sqrt(len(subset))
    assert "Exchange" not in physical_plan(split(spark.range(100), "id"))


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    initial_rows = collect_rows(
        sampling.stable_holdout_split(labelled(spark, 50), "id")
    )
    extended_rows = collect_rows(
        sampling.stable_holdout_split(labelled(spark, 500), "id")
    )
    assert set(initial_rows) < set(extended_rows)


@pytest.mark.parametrize("fraction", [0, 1, -0.2])
def test_holdout_rejects_out_of_range_fraction(spark, fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.stable_holdout_split(spark.range(1), "id", fraction)


def test_folds_are_stratified_and_independent_of_id_order(spark):
    rows = sorted(
        collect_rows(
            sampling.assign_stratified_folds(labelled(spark, 2_013), "id", "y")
        )
    )
    assert_rows(
        sampling.assign_stratified_folds(
            labelled(spark, 2_013, partitions=1), "id", "y"
        ),
        rows,
    )
    for label in (0, 1):
        folds = [fold for _, y, fold in rows if y == label]
        sizes = [folds.count(fold) for fold in range(5)]
        assert sum(sizes) == len(folds) and max(sizes) - min(sizes) <= 1
        n_adjacent_matches = sum(a == b for a, b in pairwise(folds))
        assert abs(n_adjacent_matches - len(folds) / 5) <= 2 * math.sqrt(len(folds))


def collect_draws(sampler, shape, seed=0):
    return sorted(
        collect_rows(
            sampler.batches(shape, seed).select("batch_no", "draw_no", "id", "y")
        )
    )


def test_batches_are_balanced_and_uniform_within_each_class(spark):
    draws = collect_draws(
        BalancedSampler.over(labelled(spark, 50), "id", "y"), EpochShape(200, 100)
    )
    assert [row[:2] for row in draws] == [
        (b, d) for b in range(200) for d in range(100)
    ]
    assert all(y == (draw_no < 50) == (key % 5 == 0) for _, draw_no, key, y in draws)
    draw_counts = Counter(row[2] for row in draws)
    for key in range(50):
        expected = 10_000 / (10 if key % 5 == 0 else 40)
        assert abs(draw_counts[key] - expected) < 5 * math.sqrt(expected)


def test_draws_depend_on_seed_but_not_on_partitioning(spark):
    shape = EpochShape(5, 10)
    sampler_a, sampler_b = (
        BalancedSampler.over(labelled(spark, 50, n), "id", "y") for n in (1, 6)
    )
    assert (
        collect_draws(sampler_a, shape)
        == collect_draws(sampler_b, shape)
        != collect_draws(sampler_a, shape, seed=1)
    )


def test_epoch_rows_match_batch_rows(spark):
    sampler = BalancedSampler.over(labelled(spark, 50), "id", "y")
    shape = EpochShape(20, 10)
    with sampler.checkpointed().epochs(shape, seeds=[4, 5], n_partitions=3) as epochs:
        for seed, epoch_df in zip([4, 5], epochs, strict=True):
            assert_rows(
                epoch_df.select("id", "y"),
                [row[2:] for row in collect_draws(sampler, shape, seed)],
            )


def test_missing_class_yields_no_draws(spark):
    sampler = BalancedSampler.over(labelled(spark, 20).filter("y = 0"), "id", "y")
    assert [row[1] for row in collect_draws(sampler, EpochShape(1, 4))] == [2, 3]


def test_histogram_refinement_preserves_holdout_threshold(spark, monkeypatch):
    expected = sampling.build_holdout_condition(spark.range(20_000), "id")
    monkeypatch.setattr(sampling, "MAX_SORTED_DRAWS", 1)
    assert sampling.build_holdout_condition(spark.range(20_000), "id") == expected
