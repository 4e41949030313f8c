"""Union and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.functions.columns import level_of, numeric_array, project
from riskframe.functions.sql_text import array_literal, array_of, quoted, text_literal

ORIGIN_COLUMN = "is_train"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{text_literal(name)} AS {quoted(source_col)}", "*")
        for name, df in dfs.items()
    )


def union_train_test(train_df: DataFrame, test_df: DataFrame, key: str) -> DataFrame:
    """Union the train and test sets by column name, adding an ``is_train`` flag.

    Columns missing from one side, such as the label, are null-filled. Rows are not deduplicated.
    """
    combined_df = train_df.selectExpr("*", f"true AS {ORIGIN_COLUMN}").unionByName(
        test_df.selectExpr("*", f"false AS {ORIGIN_COLUMN}"), allowMissingColumns=True
    )
    other_cols = [
        name for name in combined_df.columns if name not in (key, ORIGIN_COLUMN)
    ]
    return project(combined_df, [key, ORIGIN_COLUMN, *other_cols], {})


def split_by_origin(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split :func:`union_train_test` output into labelled train rows and unlabelled test rows."""
    is_train = col(ORIGIN_COLUMN)
    return df.filter(is_train).drop(ORIGIN_COLUMN), df.filter(~is_train).drop(
        ORIGIN_COLUMN, label
    )


def melt_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to ``(*keep, column_name, category)`` rows."""
    categories_expr = array_of(map(level_of, columns), "string")
    return melt_array(df, keep, categories_expr, columns, ("column_name", "category"))


def melt_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``(*keep, column_name, value)`` rows, including nulls."""
    return melt_array(
        df, keep, numeric_array(columns), columns, ("column_name", "value")
    )


def melt_array(
    df: DataFrame,
    keep: Sequence[str],
    array_expr: str,
    names: Sequence[str],
    output_cols: tuple[str, str],
) -> DataFrame:
    """Explode a SQL array to ``(*keep, *output_cols)`` rows, labelling elements with ``names``."""
    name_col, value_col = output_cols
    # An inner explode would make Catalyst add a size filter that builds each array a second time.
    exploded_df = df.selectExpr(
        *map(quoted, keep), f"posexplode_outer({array_expr}) AS (_slot, _value)"
    )
    output_exprs = {
        name_col: f"{array_literal(names, 'string')}[_slot]",
        value_col: "_value",
    }
    return project(exploded_df.filter("_slot IS NOT NULL"), keep, output_exprs)


def aggregate_rows(df: DataFrame, structs: Iterable[str]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single pass over ``df``."""
    return df.selectExpr(f"array({', '.join(structs)}) AS _rows").selectExpr(
        "inline_outer(_rows)"
    )
