"""Helpers for building test DataFrames and comparing results with plain Python or DuckDB."""

import math
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from numbers import Number

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskframe.sources.schemas import SCHEMAS, declared_types
from riskframe.sources.tables import create_local_dataframe


def table(spark, schema: str, rows: Iterable, partitions: int = 3) -> DataFrame:
    """Create a DataFrame with multiple partitions to exercise merging of partial results."""
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def make_source_df(spark, table_name: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling missing fields with null."""
    rows = [
        [record.get(column) for column in declared_types(table_name)]
        for record in records
    ]
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(df: DataFrame, expected: Iterable) -> None:
    """Assert that ``df`` has the expected rows in any order, with a float tolerance of 1e-9."""
    actual = sorted(collect_rows(df), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(actual, expected, strict=True):
        assert _values_match(found, wanted), f"{found} is not {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match DuckDB's result for ``sql`` on the same source tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(
                name,
                _replace_nan_with_null(pq.read_table(f"{data_dir}/{name}.parquet")),
            )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def pairwise_auc(pairs: Iterable) -> float | None:
    """Compute ROC AUC of ``(label, score)`` pairs by comparing each positive with each negative."""
    scored = [(label, score) for label, score in pairs if score is not None]
    positives, negatives = (
        np.array([s for y, s in scored if y == label]) for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    u_statistic = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return float(u_statistic) / len(positives) / len(negatives)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _replace_nan_with_null(arrow_table: pa.Table) -> pa.Table:
    columns = [
        pc.if_else(pc.is_null(c, nan_is_null=True), None, c)
        for c in arrow_table.columns
    ]
    return pa.table(columns, schema=arrow_table.schema)


def _order(values) -> tuple:
    """Return a sort key that puts nulls first and ignores floating-point rounding errors."""
    return tuple(
        () if value is None else (_normalize_value(value),) for value in values
    )


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 6)
    return _order(value) if isinstance(value, list) else value


def _values_match(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, Number):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return False


def capture_job_ids(spark, action, *args) -> list[int]:
    """Call ``action`` and return the IDs of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return sc.statusTracker().getJobIdsForGroup(job_group)
