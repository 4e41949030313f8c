"""Feature job that infers schemas from CSV deliveries and aggregates the columns it finds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import (
    numeric_columns,
    categorical_columns,
    with_expressions,
)
from riskframe.functions.sql_text import quoted
from riskframe.plans.csv_exchange import read_sources, source_totals
from riskframe.plans.feature_store import FeatureStore
from riskframe.plans.recipe import (
    APPLICATION_TABLES,
    FEATURE_SOURCES,
    REQUIRED_NUMERIC_COLUMNS,
)
from riskframe.sources import files
from riskframe.sources.csv_files import CsvOptions
from riskframe.sources.schemas import APPLICANT_KEY, LABEL
from riskframe.sources.tables import write_table, write_tables


def run_inferred_job(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Infer the schemas of the eight CSV sources, then build, save and return the feature table.

    Writes the typed tables, ``source_columns`` (each source's shape and types) and ``features`` to
    ``output_dir``. Nothing is overwritten unless every required column is present and numeric.
    """
    sources = read_sources(spark, csv_dir, options, infer=True)
    for name, required in REQUIRED_NUMERIC_COLUMNS.items():
        if missing := [
            column
            for column in required
            if column not in numeric_columns(sources[name])
        ]:
            raise ValueError(
                f"{files.join_path(csv_dir, name)} lacks the numeric columns {missing}"
            )
    stored = write_tables(sources, output_dir)
    write_table(source_totals(stored), output_dir, "source_columns")
    return FeatureStore(spark, files.join_path(output_dir, "features")).build(
        _align_column_types(stored)
    )


def _align_column_types(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Cast join keys and unioned columns to consistent types across tables.

    Keys with nulls are inferred as doubles, and a column may be a string in only one application
    table.
    """
    string_columns = {
        column
        for name in APPLICATION_TABLES
        for column in categorical_columns(sources[name])
    }
    shared_types = dict.fromkeys(string_columns, "string") | {LABEL: "int"}
    aligned = {}
    for name in FEATURE_SOURCES:
        types = (shared_types if name in APPLICATION_TABLES else {}) | {
            APPLICANT_KEY: "bigint"
        }
        casts = {
            c: f"CAST({quoted(c)} AS {types[c]})"
            for c in sources[name].columns
            if c in types
        }
        aligned[name] = with_expressions(sources[name], casts)
    return aligned
