"""Run this package's NumPy and Arrow code on executors in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskframe.sources.shipping import ship_library

BATCH_BYTES = 4 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_batch_udf(
    spark: SparkSession,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Iterable],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` as a scalar Arrow UDF to a non-null text or array column.

    ``batch_fn`` receives whole rows, up to ``batch_bytes`` plus one row per call. The session's
    Arrow batch limit is also set to that size if unset, because Arrow buffers are off-heap.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(batch, batch_bytes):
                yield pa.array(batch_fn(chunk), arrow_type)
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop Catalyst from duplicating this costly UDF in filters.
    return arrow_udf(evaluate, result_type).asNondeterministic()(input_col)


def apply_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.StringArray], Iterable],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Run :func:`apply_batch_udf` on the ``text`` column after :func:`sanitize_text`."""
    return apply_batch_udf(
        spark, sanitize_text("text"), batch_fn, result_type, batch_bytes
    )


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _split_batch(batch: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    if pa.types.is_list(batch.type):
        row_sizes = (
            pc.list_value_length(batch).to_numpy() * batch.type.value_type.byte_width
        )
    else:
        row_sizes = pc.binary_length(batch).to_numpy()
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // batch_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
