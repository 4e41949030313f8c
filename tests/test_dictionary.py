import pytest

from riskframe.operators import joins
from riskframe.operators.dictionary import (
    Dictionary,
    count_low_cardinality_levels,
    index_levels,
)
from riskframe.operators.reshape import melt_levels
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import assert_rows, table

SCHEMA = "id int, kind string, employer string"
KINDS = ["b", None, "A", "NULL"]
EMPLOYERS = [*EDGE_CASE_STRINGS, *(f"firm {number}" for number in range(400))]
ROWS = [
    (i, KINDS[i % 4], employer)
    for i, employer in enumerate([*EMPLOYERS, None, "firm 1"])
]


@pytest.fixture(scope="module")
def fitted(spark):
    return Dictionary.fit(table(spark, SCHEMA, ROWS), ["kind", "employer"])


def test_only_low_cardinality_levels_are_collected_to_driver(fitted):
    assert fitted.inline == {"kind": ["A", "NULL", "b"]}
    assert fitted.sizes == {"kind": 3, "employer": len(EMPLOYERS)}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_codes_follow_code_point_order(spark, fitted, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    sorted_employers = sorted(EMPLOYERS)
    expected = [
        (
            i,
            [2, 1, 0, 1][i % 4],
            sorted_employers.index("NULL" if employer is None else employer),
        )
        for i, _, employer in ROWS
    ]
    assert_rows(fitted.encode(table(spark, SCHEMA, ROWS)), expected)


def test_reloaded_dictionary_assigns_next_code_to_unseen_levels(spark, fitted):
    reloaded = Dictionary.from_entries(fitted.entries(spark), fitted.columns)
    new_df = table(spark, SCHEMA, [(1, "a", "Firm 1"), (2, "b", "")])
    assert_rows(reloaded.encode(new_df), [(1, 3, len(EMPLOYERS)), (2, 2, 0)])


def test_null_is_encoded_as_unseen_when_absent_from_training_data(spark):
    dictionary = Dictionary.fit(table(spark, "kind string", [("x",)]), ["kind"])
    assert_rows(dictionary.encode(table(spark, "kind string", [(None,)])), [(1,)])


def test_dictionary_fitted_on_empty_input_has_no_levels(spark):
    empty_df = table(spark, SCHEMA, [])
    assert_rows(index_levels(melt_levels(empty_df, ["kind"])), [])
    encoded = Dictionary.fit(empty_df, ["kind"]).encode(
        table(spark, SCHEMA, [(1, "x", "y")])
    )
    assert_rows(encoded, [(1, 0, "y")])


def test_cardinality_limit_is_inclusive(spark):
    df = spark.range(12).selectExpr("string(id % 4) AS above", "string(id % 3) AS at")
    counts = count_low_cardinality_levels(
        melt_levels(df, df.columns), df.columns, limit=3
    )
    assert counts == {"at": {"0": 4, "1": 4, "2": 4}}


def test_index_levels_deduplicates_levels(spark):
    levels = melt_levels(table(spark, "kind string", zip("baba")), ["kind"])
    assert_rows(index_levels(levels), [("kind", "a", 0), ("kind", "b", 1)])
