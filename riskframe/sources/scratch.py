"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import files

CHECKPOINT_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[..., DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, also setting it on the SparkContext for MLlib if unset.

    Only local mode, where all tasks run on one machine, may fall back to a temporary folder.
    That folder is created here and deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_FOLDER_SETTING} to a folder that all executors reach"
            )
        folder = tempfile.mkdtemp(prefix="riskframe-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and deleted on application exit."""
    folder = _generate_scratch_path(spark, purpose)
    files.create_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    This truncates the lineage like a checkpoint, but the copy is columnar: later scans benefit from
    column pruning, and the planner gets accurate size statistics.
    """
    return _stored(df, create_scratch_folder(df.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose output is deleted when the context exits.

    Column names passed after the DataFrame partition the output, enabling partition pruning.
    """
    with files.short_lived_folder(
        spark, _generate_scratch_path(spark, purpose)
    ) as folder:
        yield lambda df, *partition_by: _stored(df, folder, *partition_by)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitions and their row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lost partitions are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    return files.join_path(
        get_checkpoint_folder(spark), f"riskframe-{purpose}-{uuid.uuid4().hex}"
    )


def _stored(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    path = files.join_path(folder, uuid.uuid4().hex)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
