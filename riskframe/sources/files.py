"""Small-file utilities for any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path components onto ``folder``. Supports both URIs and plain paths."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List a folder's entry names, if it exists. Each name is fetched lazily through JVM calls."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return (entry.getPath().getName() for entry in entries)


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count a folder's entries without the per-entry JVM calls of :func:`list_names`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        len(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else 0
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than a previous run's complete or partial output."""
    has_marker = any(
        exists(spark, join_path(path, marker)) for marker in ("_SUCCESS", "_temporary")
    )
    if not has_marker and any(
        not name.startswith("part-") for name in list_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} is not the output of an earlier run and is left alone"
        )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. Creation is atomic because the file is empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the Spark application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def short_lived_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new folder and delete it, along with its contents, when the context exits."""
    create_temporary_folder(spark, path)
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named folder that the caller created during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"nothing is saved at {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as fitted parameters."""
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
