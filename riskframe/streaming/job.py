"""A restartable streaming job that stores its checkpoint and result table in one folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.sources import files
from riskframe.sources.keyed_table import KeyedTable

# If set, a running job deletes data it wrote once it has been superseded for this many commits.
RETENTION_SETTING = "spark.riskframe.retainedCommits"


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` function that returns its output so far.

    Recreating the same job with the same ``folder`` resumes from its checkpoint.
    """

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background, for example with ``processingTime="5 minutes"``."""
        writer = self.writer.option(
            "checkpointLocation", files.join_path(self.folder, "checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def table_folder(folder: str) -> str:
    """Return the path of a job's result table."""
    return files.join_path(folder, "table")


def open_result_table(stream: DataFrame, folder: str, key: Sequence[str]) -> KeyedTable:
    """Open the keyed result table in a job's folder."""
    spark = stream.sparkSession
    retention = spark.conf.get(RETENTION_SETTING, None)
    return KeyedTable(
        spark, table_folder(folder), key, None if retention is None else int(retention)
    )


def build_foreach_batch_writer(
    stream: DataFrame, mode: str, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` per batch. A restart may replay the last batch."""
    return stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
