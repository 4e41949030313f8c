"""Monitor data and score quality over an entire stream using fixed-size state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.operators.approx_metrics import score_quality
from riskframe.operators.profiling import null_counts
from riskframe.streaming.job import (
    StreamJob,
    build_foreach_batch_writer,
    open_result_table,
)


def monitor_nulls(stream: DataFrame, columns: Sequence[str], folder: str) -> StreamJob:
    """Track each column's null ratio and flag columns that are too sparse to use."""
    metric_columns = ("n_rows", "n_null", "null_ratio", "too_sparse")
    report = null_counts(stream, columns).select("column_name", *metric_columns)
    return _build_report_job(report, "column_name", folder)


def monitor_scores(
    stream: DataFrame, label: str, scores: Sequence[str], folder: str
) -> StreamJob:
    """Track each score's confusion matrix and approximate AUC as labeled rows arrive."""
    return _build_report_job(score_quality(stream, label, scores), "score_name", folder)


def _build_report_job(report: DataFrame, key: str, folder: str) -> StreamJob:
    table = open_result_table(report, folder, [key])
    return StreamJob(
        build_foreach_batch_writer(report, "complete", table.replace),
        folder,
        table.read,
    )
