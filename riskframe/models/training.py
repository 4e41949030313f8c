"""Input partitioning, vector conversion and scoring helpers shared by both classifiers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql_text import quoted
from riskframe.operators.preparation import FEATURES
from riskframe.sources.scratch import checkpointed

SCORE = "score"
MIN_TASKS = 2
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
MAX_VALUES_PER_TASK = 16_000_000


class Scorer(Protocol):
    """A fitted model that includes its own preprocessing."""

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the probability of class 1 as ``score``."""


def compute_partition_count(
    spark: SparkSession, n_rows: int, n_features: int = 1
) -> int:
    """Return the number of partitions to use for iterative training.

    Every task returns a full gradient or histogram on each iteration, so a partition needs enough
    rows to amortize that cost while staying small enough to cache. Counts above the number of cores
    are rounded up to a multiple of it, so tasks run in full waves.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        max(n_rows / MAX_ROWS_PER_TASK, n_rows * n_features / MAX_VALUES_PER_TASK)
    )
    if min_partitions > cores:
        return cores * math.ceil(min_partitions / cores)
    return max(
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), cores), min_partitions, MIN_TASKS
    )


def build_training_matrix(
    df: DataFrame, key: str, n_rows: int, n_features: int = 1
) -> DataFrame:
    """Repartition and sort by ``key``, convert features to vectors, and checkpoint the result.

    MLlib samples rows by position, so reproducible fits need deterministic partitioning and order.
    """
    partitioned_df = df.repartition(
        compute_partition_count(df.sparkSession, n_rows, n_features), key
    )
    return checkpointed(with_vector(partitioned_df.sortWithinPartitions(key)))


def with_vector(df: DataFrame) -> DataFrame:
    """Convert the feature array to an MLlib vector, unless it already is one."""
    if isinstance(df.schema[FEATURES].dataType, VectorUDT):
        return df
    return df.withColumn(FEATURES, array_to_vector(FEATURES))


def with_score(
    model: Transformer, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Apply ``model`` and return ``keep_cols`` and the probability of class 1 as ``score``."""
    probability = vector_to_array("probability")[1].alias(SCORE)
    return model.transform(with_vector(df)).select(*map(quoted, keep_cols), probability)
