import math

from riskframe.functions.columns import nan_to_null, project, with_expressions
from riskframe.functions.sql_text import (
    array_literal,
    array_of,
    double_literal,
    quoted,
    text_literal,
)
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import assert_rows, table


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_string_literals_round_trip(spark):
    strings = [*EDGE_CASE_STRINGS, "\0", "%_", "\\%"]
    assert evaluate(spark, *map(text_literal, strings)) == strings
    assert evaluate(spark, array_literal(strings, "string")) == [strings]


def test_double_literals_round_trip_without_precision_loss(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, -math.inf, None]
    assert evaluate(spark, *map(double_literal, values)) == values
    assert evaluate(spark, array_literal(values, "double")) == [values]


def test_empty_arrays_are_typed(spark):
    df = spark.range(1).selectExpr(array_of([], "int"), array_literal([], "string"))
    assert [dtype for _, dtype in df.dtypes] == ["array<int>", "array<string>"]


def test_column_names_support_spaces_dots_and_backticks(spark):
    name = "PREV APP.`COUNT`"
    projected_df = project(spark.range(1), ["id"], {name: "id + 1"})
    doubled_df = with_expressions(projected_df, {name: f"2 * {quoted(name)}"})
    assert doubled_df.columns == ["id", name]
    assert_rows(doubled_df, [(0, 2)])


def test_nan_is_converted_to_null(spark):
    df = table(spark, "x double, text string", [(math.nan, "NaN"), (math.inf, None)])
    assert_rows(nan_to_null(df), [(None, "NaN"), (math.inf, None)])
