"""Table profiling: shapes, class balance, null counts, cardinality and join key coverage.

Each profile scans a table once, regardless of its number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.columns import as_double, level_of, categorical_columns
from riskframe.functions.sql_text import array_of, quoted, text_literal
from riskframe.operators.ordering import limit_partitions
from riskframe.operators.reshape import (
    aggregate_rows,
    melt_array,
    melt_levels,
    union_all,
    union_with_source,
)

WARN_LEVELS = 10
MAX_LEVELS = 100
MAX_NULL_RATIO = 0.8

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
LEVEL_SKETCH_BITS = 14


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(table_name, n_rows, n_columns)`` row per table."""
    shapes = {
        name: df.selectExpr("count(1) AS n_rows", f"{len(df.columns)} AS n_columns")
        for name, df in tables.items()
    }
    return union_with_source(shapes, "table_name")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return a 0/1 label's class counts and proportions, number of classes and positive rate."""
    counts_df = df.selectExpr(
        f"count_if({quoted(label)} = 0) AS n_neg",
        f"count_if({quoted(label)} = 1) AS n_pos",
    )
    classes_df = counts_df.selectExpr(
        f"stack(2, 0, n_neg, 1, n_pos) AS ({quoted(label)}, n_rows)", "*"
    )
    return classes_df.filter("n_rows > 0").selectExpr(
        quoted(label),
        "n_rows",
        "n_rows / (n_neg + n_pos) AS share",
        "CAST(n_neg > 0 AS INT) + CAST(n_pos > 0 AS INT) AS n_classes",
        "n_pos / (n_neg + n_pos) AS positive_rate",
    )


def null_counts(
    df: DataFrame, columns: Sequence[str], max_null_ratio: float = MAX_NULL_RATIO
) -> DataFrame:
    """Count nulls per column, including columns with none. Supports streaming DataFrames."""
    non_null_counts = array_of((f"count({quoted(name)})" for name in columns), "bigint")
    counts_df = df.selectExpr("count(1) AS n_rows", f"{non_null_counts} AS present")
    return (
        melt_array(
            counts_df, ["n_rows"], "present", columns, ("column_name", "n_present")
        )
        .selectExpr("column_name", "n_rows - n_present AS n_null", "n_rows")
        .selectExpr("*", "try_divide(n_null, n_rows) AS null_ratio")
        .selectExpr(
            "*", f"coalesce(null_ratio > {max_null_ratio}D, false) AS too_sparse"
        )
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, null count and control ``total`` for load reconciliation.

    The total sums absolute values for numeric columns and lengths in code points for strings.
    """
    return aggregate_rows(
        df, (_control_total_sql(name, data_type) for name, data_type in df.dtypes)
    )


def level_counts(df: DataFrame) -> DataFrame:
    """Return each categorical column's exact cardinality and suitability for one-hot encoding."""
    columns = categorical_columns(df)
    categories_df = melt_levels(df, columns).distinct()
    cardinalities = array_of(
        (f"count_if(column_name = {text_literal(c)})" for c in columns), "bigint"
    )
    counts_df = categories_df.selectExpr(f"{cardinalities} AS sizes")
    profile_df = melt_array(
        counts_df, [], "sizes", columns, ("column_name", "n_levels")
    )
    return profile_df.selectExpr("*", f"{_cardinality_band_sql('n_levels')} AS band")


def approx_level_counts(df: DataFrame) -> DataFrame:
    """Approximate :func:`level_counts` with fixed-size HLL sketches, without shuffling values."""
    columns = categorical_columns(df)
    # Hash the values first: the sketch ignores empty strings, which count as a category here.
    sketches = (
        f"hll_sketch_agg(xxhash64({level_of(c)}), {LEVEL_SKETCH_BITS})" for c in columns
    )
    cardinalities = array_of(
        (f"hll_sketch_estimate({sketch})" for sketch in sketches), "bigint"
    )
    counts_df = limit_partitions(df).selectExpr(
        "count(1) AS n_rows", f"{cardinalities} AS sizes"
    )
    profile_df = melt_array(
        counts_df, ["n_rows"], "sizes", columns, ("column_name", "approx_levels")
    )
    return profile_df.selectExpr(
        "column_name",
        "n_rows",
        "approx_levels",
        f"{_cardinality_band_sql('approx_levels')} AS band",
    )


def screen_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Determine which columns a one-hot model can use and how many features each produces.

    Strings are screened by cardinality and numerics by null ratio; a null string is a category.
    """
    selected_df = df.select(*map(quoted, columns))
    profile_df = null_counts(selected_df, columns).join(
        level_counts(selected_df), "column_name", "left"
    )
    decision_expr = """
        CASE WHEN band = 'drop' THEN 'drop_cardinality'
             WHEN band = 'warn' THEN 'warn'
             WHEN band IS NULL AND too_sparse THEN 'drop_sparse'
             ELSE 'keep' END
    """
    n_features_expr = (
        "CAST(IF(decision IN ('keep', 'warn'), coalesce(n_levels, 1), 0) AS INT)"
    )
    return profile_df.selectExpr(
        "column_name",
        "IF(band IS NULL, 'numeric', 'text') AS kind",
        "null_ratio",
        "n_levels",
        f"{decision_expr} AS decision",
    ).selectExpr("*", f"{n_features_expr} AS n_features")


def audit_join_keys(
    entities: DataFrame, histories: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report null keys, orphan rows, unmatched entities and the top key for each history table.

    ``n_matched`` counts entity rows with history, and ``n_with_history`` their distinct keys. All
    key columns are counted in one shuffle, avoiding a join that a hot key could skew.
    """
    sources = [entities, *histories.values()]
    keys_df = union_all(
        df.selectExpr(f"{quoted(key)} AS id", f"{i} AS slot")
        for i, df in enumerate(sources)
    )
    count_cols = (expr(f"count_if(slot = {i}) AS n_{i}") for i in range(len(sources)))
    audit_exprs = (
        _key_audit_sql(name, f"n_{i}") for i, name in enumerate(histories, start=1)
    )
    counts_df = (
        keys_df.groupBy("id")
        .agg(*count_cols)
        .selectExpr("*", "id IS NOT NULL AS has_id")
    )
    return aggregate_rows(counts_df, audit_exprs)


def _control_total_sql(column: str, data_type: str) -> str:
    size_expr = (
        f"length({quoted(column)})"
        if data_type == "string"
        else f"abs({as_double(column)})"
    )
    return f"""struct(
        {text_literal(column)} AS column_name,
        {text_literal(data_type)} AS data_type,
        count(1) AS n_rows,
        count(1) - count({quoted(column)}) AS n_null,
        CAST(coalesce(sum({size_expr}), 0) AS DOUBLE) AS total
    )"""


def _key_audit_sql(table_name: str, count_col: str) -> str:
    top_key_expr = f"min(struct(-{count_col} AS lightness, id)) FILTER (WHERE has_id AND {count_col} > 0)"
    return f"""struct(
        {text_literal(table_name)} AS table_name,
        coalesce(sum({count_col}), 0) AS n_rows,
        coalesce(sum({count_col}) FILTER (WHERE NOT has_id), 0) AS n_null_key,
        coalesce(sum({count_col}) FILTER (WHERE has_id AND n_0 = 0), 0) AS n_orphan_rows,
        count_if(has_id AND n_0 > 0 AND {count_col} > 0) AS n_with_history,
        count_if(has_id AND n_0 > 0 AND {count_col} = 0) AS n_without_history,
        ({top_key_expr}).id AS top_key,
        -({top_key_expr}).lightness AS top_key_rows,
        coalesce(sum(n_0), 0) AS n_entity_rows,
        coalesce(sum(n_0) FILTER (WHERE has_id AND {count_col} > 0), 0) AS n_matched
    )"""


def _cardinality_band_sql(cardinality_col: str) -> str:
    return f"""
        CASE WHEN {cardinality_col} > {MAX_LEVELS} THEN 'drop'
             WHEN {cardinality_col} > {WARN_LEVELS} THEN 'warn'
             ELSE 'fine' END
    """
