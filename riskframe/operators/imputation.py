"""Impute missing numeric values and find columns that are too sparse to impute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_double, with_expressions
from riskframe.functions.sql_text import double_literal, quoted
from riskframe.operators.profiling import MAX_NULL_RATIO, null_counts
from riskframe.operators.quantiles import ranked_near, sketched_quantiles


class ApproxMedian(NamedTuple):
    """A column's approximate median, with exact non-null and null counts."""

    n_present: int
    n_missing: int
    value: float | None


def find_sparse_columns(
    df: DataFrame, columns: Sequence[str], max_ratio: float = MAX_NULL_RATIO
) -> list[str]:
    """Return the columns whose null ratio exceeds ``max_ratio``."""
    profile_df = null_counts(df, columns, max_ratio)
    return [row.column_name for row in profile_df.filter("too_sparse").collect()]


def fill_nulls(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Cast each column in ``values`` to double and replace its nulls with the mapped value."""
    fill_exprs = {
        c: f"coalesce({as_double(c)}, {double_literal(v)})" for c, v in values.items()
    }
    return with_expressions(df, fill_exprs)


def approx_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, ApproxMedian]:
    """Compute each column's approximate median. Scan tasks emit only counts and sketches."""
    n_rows, *non_null_counts = df.selectExpr(
        "count(1)", *(f"count({quoted(c)})" for c in columns)
    ).first()
    medians = sketched_quantiles(df, columns, [0.5])
    return {
        name: ApproxMedian(
            n_present, n_rows - n_present, next(iter(medians[name]), None)
        )
        for name, n_present in zip(columns, non_null_counts, strict=True)
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute exact medians, ignoring nulls and averaging the two middle values for even counts."""
    with ranked_near(df, columns, [0.5]) as ranked_df:
        middle_df = ranked_df.filter("2 * upto >= size AND 2 * (upto - n) <= size")
        bounds = (
            middle_df.groupBy("column_name")
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
    medians = {
        name: low if low == high else low / 2 + high / 2 for name, low, high in bounds
    }
    return {name: medians.get(name) for name in columns}
