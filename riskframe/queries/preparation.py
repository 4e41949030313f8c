"""Imputation and scaling of numeric columns."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from riskframe.functions.columns import columns_of_type, numeric_columns, project
from riskframe.operators import imputation
from riskframe.operators.preparation import Preprocessor
from riskframe.operators.reshape import melt_numbers
from riskframe.operators.scaling import standardize
from riskframe.plans.recipe import (
    HISTORY_TABLES,
    METADATA_COLUMNS,
    ROW_KEY,
    read_applications,
)
from riskframe.queries import sql_parts as sql
from riskframe.session import run_concurrently
from riskframe.sources import files
from riskframe.sources.schemas import APPLICANT_KEY
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import create_local_dataframe, read_table, write_table

logger = logging.getLogger(__name__)


def drop_sparse_and_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot numeric application columns, dropping those over 80% null and zero-filling nulls."""
    applications, columns = _read_numeric_application_features(spark, data_dir)
    sparse_columns = imputation.find_sparse_columns(applications, columns)
    logger.warning("dropped for being mostly null: %s", sparse_columns)
    melted = melt_numbers(
        applications, [name for name in columns if name not in sparse_columns], ROW_KEY
    )
    fill_exprs = {"filled_value": "coalesce(value, 0D)", "was_null": "value IS NULL"}
    return project(melted, [*ROW_KEY, "column_name"], fill_exprs)


def median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each numeric application column with its exact median."""
    applications, columns = _read_numeric_application_features(spark, data_dir)
    return imputation.fill_nulls(
        applications, imputation.exact_medians(applications, columns)
    )


def approx_median_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history tables imputed with approximate medians and report the fill values."""
    output_dir = output_dir or create_scratch_folder(spark, "filled")

    def impute_table(table: str) -> list[tuple]:
        history = read_table(spark, data_dir, table)
        medians = imputation.approx_medians(
            history, columns_of_type(history, DoubleType)
        )
        fill_values = {name: median.value for name, median in medians.items()}
        write_table(imputation.fill_nulls(history, fill_values), output_dir, table)
        return [(table, name, *median) for name, median in medians.items()]

    reports = run_concurrently(
        spark, (partial(impute_table, table) for table in HISTORY_TABLES)
    )
    schema = """
        table_name string, column_name string, n_present bigint, n_filled bigint, fill_value double
    """
    return create_local_dataframe(
        spark, (row for report in reports for row in report), schema
    )


def standardize_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the numeric application columns and scale them to zero mean and unit variance."""
    return standardize(*_read_numeric_application_features(spark, data_dir))


def prepare_with_saved_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the training set, save and reload it, then transform the test set."""
    path = files.join_path(
        output_dir or create_scratch_folder(spark, "state"), "preparation.json"
    )
    Preprocessor.fit(
        read_table(spark, data_dir, "application_train"), METADATA_COLUMNS
    ).save(spark, path)
    preprocessor = Preprocessor.load(spark, path)
    matrix = preprocessor.transform(
        read_table(spark, data_dir, "application_test"), [APPLICANT_KEY]
    )
    return preprocessor.as_rows(matrix, [APPLICANT_KEY])


def _read_numeric_application_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    applications = read_applications(spark, data_dir)
    columns = numeric_columns(applications, exclude=METADATA_COLUMNS)
    return project(applications, [*ROW_KEY, *columns], {}), columns


# SQL equivalents of the queries above.

ZERO_FILLED_CELLS_SQL = f"""
    SELECT sk_id_curr, is_train, column_name, coalesce(value, 0) AS filled_value,
           value IS NULL AS was_null
    FROM (SELECT sk_id_curr, is_train, {sql.expand_template("@::DOUBLE AS @", sql.APPLICATION_NUMERIC_COLUMNS)}
          FROM {sql.APPLICATIONS})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({sql.expand_template("@", sql.APPLICATION_NUMERIC_COLUMNS)}))
    QUALIFY 5 * count(value) OVER (PARTITION BY column_name)
            >= count(*) OVER (PARTITION BY column_name)
"""

MEDIAN_FILLED_SQL = f"""
    SELECT sk_id_curr, is_train,
           {sql.expand_template("coalesce(@, median(@::DOUBLE) OVER ()) AS @", sql.APPLICATION_NUMERIC_COLUMNS)}
    FROM {sql.APPLICATIONS}
"""

_STANDARDIZE_TEMPLATE = (
    "coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS @"
)

STANDARDIZED_APPLICATIONS_SQL = f"""
    SELECT sk_id_curr, is_train, {sql.expand_template(_STANDARDIZE_TEMPLATE, sql.APPLICATION_NUMERIC_COLUMNS)}
    FROM (SELECT * REPLACE ({sql.expand_template("coalesce(@, 0) AS @", sql.APPLICATION_NUMERIC_COLUMNS)})
          FROM {sql.APPLICATIONS})
"""

PREPARED_WITH_SAVED_STATE_SQL = sql.standardized_cells(
    "application_train",
    "application_test",
    "sk_id_curr",
    sql.APPLICATION_NUMERIC_COLUMNS,
    sql.APPLICATION_TEXT_COLUMNS,
)
