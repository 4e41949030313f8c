"""Select and transform columns by type. Strings are categorical; all numerics are measures."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from riskframe.functions.sql_text import array_literal, array_of, quoted, text_literal

MISSING_LEVEL = "NULL"


def columns_of_type(
    df: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...],
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns with the given types, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]


def categorical_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the categorical column names, in schema order."""
    return columns_of_type(df, StringType, exclude)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names, in schema order."""
    return columns_of_type(df, NumericType, exclude)


def level_of(column: str) -> str:
    """Return SQL for a categorical column's level: its raw value, or ``"NULL"`` if it is null."""
    return f"coalesce({quoted(column)}, {text_literal(MISSING_LEVEL)})"


def as_double(column: str) -> str:
    """Return SQL that casts a numeric column to double, to avoid overflow in sums."""
    return f"CAST({quoted(column)} AS DOUBLE)"


def numeric_array(columns: Iterable[str]) -> str:
    """Return SQL that combines numeric columns into an ``array<double>``, preserving nulls."""
    return array_of(map(quoted, columns), "double")


def category_code_array(levels: Mapping[str, Iterable[str]]) -> str:
    """Return SQL for an array of zero-based level indices, one per categorical column.

    An unseen value is encoded as the column's number of levels. All columns share one lambda:
    with an expression per column, codegen would emit a single method too large for the JVM to
    compile, which runs several times slower.
    """
    values = array_of(map(level_of, levels), "string")
    known_levels = array_literal(map(list, levels.values()), "array<string>")
    code_expr = (
        "CAST(pmod(array_position(_known, _level) - 1, size(_known) + 1) AS INT)"
    )
    return f"zip_with({values}, {known_levels}, (_level, _known) -> {code_expr})"


def seeded_hash(column: str, seed: int) -> str:
    """Return SQL for a 64-bit hash of the value and seed, independent of partitioning."""
    return f"xxhash64({seed}L, {quoted(column)})"


def project(
    df: DataFrame, keep_columns: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_columns``, followed by one aliased column per expression."""
    aliased = (
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    )
    return df.selectExpr(*map(quoted, keep_columns), *aliased)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place, and append new ones, in a single projection."""
    return project(
        df, (), {**{name: quoted(name) for name in df.columns}, **expressions}
    )


def with_array_elements(
    df: DataFrame, array_expr: str, columns: Iterable[str]
) -> DataFrame:
    """Replace each column with the corresponding element of ``array_expr``, evaluated once."""
    elements = {name: f"get(_elements, {index})" for index, name in enumerate(columns)}
    return with_expressions(
        df.selectExpr("*", f"{array_expr} AS _elements"), elements
    ).drop("_elements")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so it does not propagate through sums or count as a value."""
    float_columns = columns_of_type(df, (DoubleType, FloatType))
    return with_expressions(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_columns}
    )
