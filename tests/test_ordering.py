import math
import random
from bisect import bisect_right

import pytest

from riskframe.operators import ordering
from tests.support import assert_rows, collect_rows, table

SCHEMA = "team string, x double, n bigint"


def sample_rows():
    rng = random.Random(1)
    values = [-math.inf, math.inf, 0.0, *(rng.uniform(-5, 5) for _ in range(60))]
    return [(team, x, rng.randrange(9)) for team in "ab" for x in values] + [
        ("alone", 1.0, 7)
    ]


@pytest.mark.parametrize(
    "cuts", [[], [0.0], [-9.0, -1.0, -0.5, 0.0, 2.0, 2.001, math.inf]]
)
@pytest.mark.parametrize("descending", [False, True])
def test_window_results_are_independent_of_cut_points(spark, cuts, descending):
    rows = sample_rows()
    result = (
        ordering.order_by_value(
            table(spark, SCHEMA, rows), ["team"], "x", cuts, descending
        )
        .running_sums({"so_far": "n"}, totals={"total": "n"})
        .earlier_max("record", "n")
        .following("next_n", "n", rising="-x" if descending else "x")
    )
    expected = []
    for team in ("a", "b", "alone"):
        team_rows = sorted((row for row in rows if row[0] == team), reverse=descending)
        n = [row[2] for row in team_rows]
        for i, row in enumerate(team_rows):
            next_n = n[i + 1] if i + 1 < len(n) else None
            expected.append(
                (*row, sum(n[: i + 1]), sum(n), max(n[:i], default=None), next_n)
            )
    assert_rows(result.rows, expected)


@pytest.mark.parametrize("n_cuts", [1, 2, 3, 4, 7, 8, 9])
def test_block_index_counts_cut_points_at_or_below_value(spark, n_cuts):
    cuts = [float(i) for i in range(n_cuts)]
    values = [i / 2 for i in range(-1, 20)]
    result = ordering.with_block(table(spark, "x double", zip(values)), "x", cuts)
    assert_rows(result, [(x, bisect_right(cuts, x)) for x in values])


def largest_partition_fraction(ordered):
    sizes = [
        size
        for _, size in collect_rows(ordered.blocked.groupBy(ordering.BLOCK).count())
    ]
    return max(sizes) / sum(sizes)


def test_blocks_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "IF(id < 5, id * 1e9D, 0.5D + id * 1e-13D) AS x"
    )
    cuts = ordering.estimate_cut_points(skewed_df, "x")
    assert (
        largest_partition_fraction(ordering.order_by_value(skewed_df, [], "x", cuts))
        < 0.06
    )


def test_blocks_are_balanced_for_strings_with_long_common_prefix(spark):
    df = spark.range(50_000).selectExpr("concat(repeat('x', 200), id) AS text")
    cuts = ordering.estimate_cut_points(df, "text")
    assert (
        largest_partition_fraction(ordering.order_by_value(df, [], "text", cuts)) < 0.06
    )


def test_long_strings_are_sampled_within_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SAMPLE_BYTES", 100_000)
    df = spark.range(5_000).selectExpr("concat(id, repeat('x', 1000)) AS text")
    assert 2 < len(ordering.estimate_cut_points(df, "text")) < 10


def test_hash_blocks_are_balanced(spark):
    assert (
        largest_partition_fraction(
            ordering.order_by_hash(spark.range(50_000), [], "id", seed=3)
        )
        < 0.03
    )


def test_only_long_step_ranges_are_split_into_blocks(spark):
    log = table(spark, "run int, step int", [(1, -(2**31)), (1, 0), (1, 2**31 - 1)])
    assert ordering.step_span(log, "step") == 2**32
    assert ordering.step_span(log.filter("false"), "step") == 0
    assert ordering.order_by_step(log, ["run"], "step", span=30).single_block
    assert (
        largest_partition_fraction(
            ordering.order_by_step(log, ["run"], "step", span=2**32)
        )
        == 1 / 3
    )
