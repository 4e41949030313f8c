"""Data quality checks to run on the source tables before building features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from riskframe.operators import profiling
from riskframe.operators.reshape import ORIGIN_COLUMN, union_all, union_with_source
from riskframe.plans.recipe import (
    HISTORY_TABLES,
    build_applicant_recipe,
    read_applications,
)
from riskframe.queries import sql_parts as sql
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    LABEL,
    SOURCE_SCHEMAS,
    declared_types,
)
from riskframe.sources.tables import read_table, read_tables

HISTORIES_WITH_TEXT = (
    "previous_application",
    "credit_card_balance",
    "pos_cash_balance",
    "bureau",
    "bureau_balance",
)


def feature_stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts of each input and of the feature table after each history join.

    Joining a rollup preserves the row count, so each stage's shape can be derived from the join
    keys and the recipe without building the feature table.
    """
    sources = read_tables(spark, data_dir, SOURCE_SCHEMAS)
    histories = {name: sources[name] for name in HISTORY_TABLES}
    applications = read_applications(spark, data_dir).drop(ORIGIN_COLUMN)
    widths = build_applicant_recipe(histories).widths(applications.columns)
    width_by_table = create_map(
        *(lit(part) for entry in widths.items() for part in entry)
    )
    join_stages = profiling.audit_join_keys(
        applications, histories, APPLICANT_KEY
    ).select(
        "table_name",
        col("n_entity_rows").alias("n_rows"),
        width_by_table[col("table_name")].alias("n_columns"),
        "n_matched",
    )
    null_bigint = lit(None).cast("bigint")
    inputs = profiling.table_shapes(sources).withColumn("n_matched", null_bigint)
    base_stage = profiling.table_shapes({"stacked": applications}).withColumn(
        "n_matched", null_bigint
    )
    shapes = union_with_source(
        {"input": inputs, "stage": union_all([base_stage, join_stages])}, "kind"
    )
    return shapes.withColumnRenamed("table_name", "item")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts and default rate of the training applications."""
    return profiling.class_balance(
        read_table(spark, data_dir, "application_train"), LABEL
    )


def history_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each history table's join key for nulls, orphans, applicant coverage and skew."""
    histories = read_tables(spark, data_dir, HISTORY_TABLES)
    audit = profiling.audit_join_keys(
        read_applications(spark, data_dir), histories, APPLICANT_KEY
    )
    return audit.drop("n_entity_rows", "n_matched")


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's exact cardinality, flagged if too high to one-hot encode."""
    tables = _read_tables_with_text(spark, data_dir)
    return union_with_source(
        {n: profiling.level_counts(df) for n, df in tables.items()}, "table_name"
    )


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality to spot free text cheaply before encoding."""
    tables = _read_tables_with_text(spark, data_dir)
    profiles = {name: profiling.approx_level_counts(df) for name, df in tables.items()}
    return union_with_source(profiles, "table_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and ratio of every source column that contains nulls."""
    sources = read_tables(spark, data_dir, SOURCE_SCHEMAS)
    profiles = {
        name: profiling.null_counts(df, df.columns) for name, df in sources.items()
    }
    return union_with_source(profiles, "table_name").filter("n_null > 0")


def _read_tables_with_text(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    histories = read_tables(spark, data_dir, HISTORIES_WITH_TEXT)
    return {"applications": read_applications(spark, data_dir), **histories}


# DuckDB reference SQL for the queries above.

_STAGE_WIDTHS = dict(zip(HISTORY_TABLES, (67, 79, 89, 94, 101), strict=True))

FEATURE_STAGE_SHAPES_SQL = " UNION ALL ".join(
    [
        f"""SELECT 'stage' AS kind, 'stacked' AS item, count(*) AS n_rows, 47 AS n_columns,
                   NULL::BIGINT AS n_matched FROM {sql.APPLICATIONS}""",
        *(
            f"SELECT 'input', '{table}', count(*), {len(declared_types(table))}, NULL FROM {table}"
            for table in SOURCE_SCHEMAS
        ),
        *(f"""SELECT 'stage', '{table}', count(*), {width},
                       count(*) FILTER (sk_id_curr IN (SELECT sk_id_curr FROM {table}))
                FROM {sql.APPLICATIONS}""" for table, width in _STAGE_WIDTHS.items()),
    ]
)

LABEL_BALANCE_SQL = """
    SELECT target, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share,
           count(*) OVER ()::INT AS n_classes,
           sum(target * n_rows) OVER () / sum(n_rows) OVER () AS positive_rate
    FROM application_train GROUP BY target
"""

_KEY_AUDIT_TEMPLATE = """
    WITH heaviest AS (
        SELECT sk_id_curr, count(*) AS n FROM @ WHERE sk_id_curr IS NOT NULL
        GROUP BY sk_id_curr ORDER BY n DESC, sk_id_curr LIMIT 1)
    SELECT '@' AS table_name, count(*) AS n_rows, count(*) - count(sk_id_curr) AS n_null_key,
        count(sk_id_curr) - count(id) AS n_orphan_rows, count(DISTINCT id) AS n_with_history,
        (SELECT count(*) FROM applicants) - n_with_history AS n_without_history,
        (SELECT sk_id_curr FROM heaviest) AS top_key, (SELECT n FROM heaviest) AS top_key_rows
    FROM @ LEFT JOIN applicants ON id = sk_id_curr
"""

HISTORY_KEY_AUDIT_SQL = f"""
    WITH applicants AS (SELECT DISTINCT sk_id_curr AS id FROM {sql.APPLICATIONS})
    {sql.union(_KEY_AUDIT_TEMPLATE, HISTORY_TABLES)}
"""


def _level_counts_sql(name: str, relation: str, columns: list[str]) -> str:
    return sql.union(
        f"SELECT '{name}', '@', count(DISTINCT {sql.CATEGORY}) FROM {relation}", columns
    )


CARDINALITY_PROFILE_SQL = f"""
    WITH counts (table_name, column_name, n_levels) AS (
        {_level_counts_sql("applications", sql.APPLICATIONS, sql.APPLICATION_TEXT_COLUMNS)} UNION ALL
        {" UNION ALL ".join(_level_counts_sql(t, t, sql.get_text_columns(t)) for t in HISTORIES_WITH_TEXT)})
    SELECT *, IF(n_levels > 100, 'drop', IF(n_levels > 10, 'warn', 'fine')) AS band FROM counts
"""


def _null_counts_sql(table: str) -> str:
    return f"""
        (UNPIVOT (SELECT '{table}' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
                  FROM {table})
         ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_present)
    """


NULL_PROFILE_SQL = f"""
    SELECT table_name, column_name, n_rows - n_present AS n_null, n_rows,
           n_null / n_rows AS null_ratio, 5 * n_null > 4 * n_rows AS too_sparse
    FROM ({" UNION ALL ".join(map(_null_counts_sql, SOURCE_SCHEMAS))}) WHERE n_null > 0
"""
