"""Distribute this package to the cluster's Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from riskframe.sources import files
from riskframe.sources.scratch import create_scratch_folder

PACKAGE = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = "riskframe-workers.zip"

_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable by Python workers. No-op if it was loaded from an archive."""
    sc = spark.sparkContext
    with _lock:
        if not PACKAGE.is_dir() or any(
            path.endswith(ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(PACKAGE.parent))
        path = files.join_path(create_scratch_folder(spark, "code"), ARCHIVE_NAME)
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
