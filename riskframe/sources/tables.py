"""Parquet table I/O. A data folder contains one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.columns import nan_to_null
from riskframe.session import run_concurrently
from riskframe.sources import files
from riskframe.sources.schemas import SCHEMAS, declared_types


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read a table with its declared schema, converting NaN to null."""
    return nan_to_null(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Lazily read several tables and return them keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_to_null(reader.parquet(folder))


def check_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Fail fast, before a long job, if a table is missing or lacks a declared column.

    With an explicit schema, the Parquet reader would silently fill a missing column with nulls.
    """

    def check_table(name: str) -> None:
        path = table_path(data_dir, name)
        if not files.exists(spark, path):
            raise FileNotFoundError(f"table {name} is missing: {path}")
        require_columns(path, declared_types(name), spark.read.parquet(path).columns)

    run_concurrently(spark, (partial(check_table, name) for name in names))


def require_columns(path: str, expected: Iterable[str], actual: Iterable[str]) -> None:
    """Raise if any expected column is missing from the actual columns at ``path``, ignoring case."""
    present = {name.lower() for name in actual}
    missing = [name for name in expected if name.lower() not in present]
    if missing:
        raise ValueError(f"{path} lacks the declared columns {missing}")


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name``, overwriting any previous output, and read it back."""
    path = table_path(data_dir, name)
    files.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], data_dir: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently and return the written tables keyed by name."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(write_table, df, data_dir, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted statistics, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
