import math
import random
import statistics

import numpy as np
import pytest

from riskframe.operators import imputation
from riskframe.operators.one_hot import OneHot
from riskframe.operators.preparation import Preprocessor
from riskframe.operators.reshape import split_by_origin, union_train_test
from tests.support import assert_rows, collect_rows, table

SCHEMA = "id int, income double, rare double, kind string, same string, remark string"
ROWS = [
    (
        i,
        i * 1.5 if i % 5 else None,
        None if i else 1.0,
        ["b", None, "A"][i % 3],
        "x",
        str(i),
    )
    for i in range(10)
]


def test_train_test_union_matches_columns_by_name_and_is_reversible(spark):
    train_df = table(
        spark, "id int, y int, a string, b int", [(1, 1, "p", 2), (2, 0, None, 3)]
    )
    test_df = table(spark, "b int, a string, id int", [(4, "q", 1)])
    union_df = union_train_test(train_df, test_df, "id")
    assert_rows(
        union_df,
        [(1, True, 1, "p", 2), (2, True, 0, None, 3), (1, False, None, "q", 4)],
    )
    train_split, test_split = split_by_origin(union_df, "y")
    assert_rows(train_split, collect_rows(train_df))
    assert_rows(test_split, [(1, "q", 4)])


def test_one_hot_sets_one_indicator_per_column_and_none_for_unseen_levels(spark):
    encoder = OneHot.fit(
        table(spark, SCHEMA, ROWS), ["remark", "kind", "same"], max_levels=3
    )
    assert encoder.names == ["kind_0", "kind_1", "kind_2", "same_0"]
    assert encoder.dropped == ["remark"]
    rows = [(1, "A", "x"), (2, "b", "?"), (3, None, "x")]
    new_df = table(spark, "id int, kind string, same string", rows)
    expected = [(1, [1, 0, 0, 1]), (2, [0, 0, 1, 0]), (3, [0, 1, 0, 1])]
    assert_rows(new_df.selectExpr("id", encoder.indicators()), expected)


def test_column_at_null_threshold_is_not_sparse(spark):
    df = spark.range(10).selectExpr(
        "IF(id < 8, NULL, id) AS at", "IF(id < 9, NULL, id) AS above"
    )
    assert imputation.find_sparse_columns(df, df.columns) == ["above"]


def test_median_of_even_count_averages_middle_values(spark):
    df = table(spark, "x int, empty double", [(x, None) for x in (1, 2, 3, 10, None)])
    filled = imputation.fill_nulls(df, imputation.exact_medians(df, df.columns))
    assert_rows(filled, [(x, None) for x in (1, 2, 3, 10, 2.5)])


@pytest.mark.parametrize("n_rows", [1, 2, 3, 501, 30_000])
def test_medians_are_exact_for_any_distribution(spark, n_rows):
    rng = random.Random(n_rows)
    columns = {
        "smooth": [rng.gauss(0, 1) for _ in range(n_rows)],
        "tied": [rng.choice([0.5, rng.random(), math.inf]) for _ in range(n_rows)],
        "gap": [float(i % 2) * 1e9 + i for i in range(n_rows)],
    }
    df = table(
        spark, "smooth double, tied double, gap double", zip(*columns.values()), 7
    )
    expected = {name: statistics.median(values) for name, values in columns.items()}
    assert imputation.exact_medians(df, df.columns) == expected


def test_approx_median_has_bounded_rank_error(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 4 = 0, NULL, id) AS x", "double(NULL) AS empty"
    )
    medians = imputation.approx_medians(df, df.columns)
    assert medians["empty"] == (0, 200_000, None)
    assert medians["x"] == (150_000, 50_000, pytest.approx(100_000, abs=200))


def test_preprocessor_matches_numpy_reference(spark):
    df = table(spark, SCHEMA, ROWS)
    preprocessor = Preprocessor.fit(df, exclude=["id"], max_levels=5)
    assert preprocessor.feature_names == [
        "income",
        "kind_0",
        "kind_1",
        "kind_2",
        "same_0",
    ]
    assert set(preprocessor.findings()) == {"rare", "remark"}
    dense = np.array(
        [[r[1] or 0, r[3] == "A", r[3] is None, r[3] == "b", 1] for r in ROWS], float
    )
    scaled = (dense - dense.mean(0)) / np.where(dense.std(0) == 0, 1, dense.std(0))
    assert_rows(preprocessor.transform(df, ["id"]), enumerate(scaled.tolist()))


def test_preprocessor_save_load_round_trip(spark, tmp_path):
    preprocessor = Preprocessor.fit(table(spark, SCHEMA, ROWS), exclude=["id"])
    path = str(tmp_path / "state.json")
    preprocessor.save(spark, path)
    reloaded = Preprocessor.load(spark, path)
    assert (reloaded, reloaded.feature_names) == (
        preprocessor,
        preprocessor.feature_names,
    )


@pytest.mark.parametrize(("column", "width"), [("income", 1), ("kind", 3)])
def test_preprocessor_handles_numeric_only_or_categorical_only_input(
    spark, column, width
):
    df = table(spark, SCHEMA, ROWS).select("id", column)
    assert len(Preprocessor.fit(df, ["id"]).transform(df, []).first()[0]) == width


@pytest.mark.parametrize(
    "left_out", [[], ["income", "rare"], ["kind", "same", "remark"]]
)
def test_expanding_compact_and_packed_rows_matches_transform(spark, left_out):
    preprocessor = Preprocessor.fit(
        table(spark, SCHEMA, ROWS), exclude=["id", *left_out]
    )
    edge_case_rows = [(10, -1e300, None, "unseen", "", None), (11, *[None] * 5)]
    df = table(spark, SCHEMA, ROWS + edge_case_rows)
    expected = sorted(preprocessor.transform(df, ["id"]).collect())
    for encode in (preprocessor.compact, preprocessor.packed):
        assert (
            sorted(preprocessor.expand(encode(df, ["id"]), ["id"]).collect())
            == expected
        )
