"""A WARC sink that deduplicates payloads, and a splittable source for gzipped WARC files.

The source splits each file into byte ranges. A task scans its range for the gzip magic bytes,
validates candidates by decoding their headers, and reads the records that start inside the range.
Files of any size are read in parallel without an index. Tasks access files through PyArrow, so the
directory may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.warc_records import (
    BLANK_LINE,
    ArchiveReader,
    Record,
    compress_record,
    parse_fields,
)
from riskframe.llm.workers import BATCH_BYTES
from riskframe.operators.joins import lookup_join
from riskframe.sources import files
from riskframe.sources.scratch import workspace
from riskframe.sources.shipping import ship_library

BUFFER_BYTES = 1024 * 1024
NO_URL = "about:blank"
UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, url string, "
    "captured_at string, page_id bigint, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


def write_warc(pages: DataFrame, output_dir: str, min_revisit_bytes: int = 0) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new directory and return the count.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a ``response`` and
    the others become ``revisit`` records that refer to it. Pages with a null id are always
    responses, and duplicate rows are preserved. A null URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Other columns are ignored. Empty input writes no
    archive.
    """
    spark = pages.sparkSession
    if files.count_entries(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty and is left alone")
    ship_library(spark)
    uri = files.qualify_path(spark, output_dir)
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"make_valid_utf8(coalesce(url, '{NO_URL}')) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    with workspace(spark, "warc") as store:
        originals = store(
            hashed_pages.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
            .where("first < original")
            .drop("first")
        )
        records = lookup_join(hashed_pages, originals, "content").selectExpr(
            "page_id",
            "url",
            "payload",
            "IF(page_id < original, original, NULL) AS refers_to",
        )
        counts = records.mapInArrow(
            lambda batches: _write_partition(batches, uri, now), "n bigint"
        )
        n_records = counts.agg(F.sum("n")).first()[0] or 0
    files.create_marker(spark, files.join_path(output_dir, "_SUCCESS"))
    return n_records


def read_warc(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one row per record; see ``RECORD_SCHEMA``.

    ``payload`` is the HTTP message body, or the whole block for non-HTTP records. Size and digest
    (base32 SHA-1) are computed from it. A revisit has a null payload and takes its size and digest
    from its headers. A corrupt or truncated file raises an error that includes the offset.
    ``range_bytes`` sets the split size and defaults to Spark's maximum file partition size.
    """
    ship_library(spark)
    step = range_bytes or spark._jconf.filesMaxPartitionBytes()
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    ranges = files_df.where("length > 0").selectExpr(
        "_metadata.file_path AS file",
        "length",
        f"explode(sequence(0L, length - 1, {step})) AS start",
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    return ranges.repartitionByRange(
        max(ranges.count(), 1), "file", "start"
    ).mapInArrow(lambda batches: _read_ranges(batches, step, schema), RECORD_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``(page_id, url, html)`` for each response and revisit record.

    A revisit takes its HTML from the original response, or null if that is not in ``records``.
    """
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", "payload_digest"
    )
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    columns = ["page_id", "url", "string(payload) AS html"]
    restored = lookup_join(revisits, payloads, "payload_digest")
    return responses.selectExpr(*columns).unionByName(restored.selectExpr(*columns))


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, now: str
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temporary file, then rename it so task retries leave one complete file."""
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    members = (_build_page_record(**page, now=now) for page in pages)
    if (first_member := next(members, None)) is None:
        return
    file_system, output_dir = _resolve_filesystem(uri)
    file_system.create_dir(output_dir)
    temp_path = f"{output_dir}/_attempt-{uuid.uuid4().hex}"
    n_records = 0
    with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        for member in chain([first_member], members):
            stream.write(member)
            n_records += 1
    file_system.move(
        temp_path, f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    yield pa.record_batch({"n": [n_records]})


def _build_page_record(
    page_id: int | None, url: str, payload: bytes, refers_to: int | None, now: str
) -> bytes:
    digest = _digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest, now),
        "WARC-Date": now,
        "WARC-Target-URI": UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    if refers_to is None:
        return compress_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        # The standard WARC profile for a revisit whose payload matches an earlier record.
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(refers_to, digest, now),
        "Refers-To-Page-ID": refers_to,
    }
    return compress_record(fields | revisit_fields, http_header)


def _record_id(page_id: int | None, digest: str, now: str) -> str:
    name = f"{now}/{page_id}/{digest}"
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, name)).urn}>"


def _read_ranges(
    batches: Iterator[pa.RecordBatch], step: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        for offset, record in _read_range(**byte_range, step=step):
            rows.append(
                {"file": byte_range["file"], "offset": offset, **_record_to_row(record)}
            )
            n_bytes += len(record.block)
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_range(
    file: str, length: int, start: int, step: int
) -> Iterator[tuple[int, Record]]:
    file_system, path = _resolve_filesystem(file)
    with io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES) as stream:
        yield from ArchiveReader(file, stream, length).records(
            start, min(start + step, length)
        )


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    payload = record.block
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(parse_fields(http_header).get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), _digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, mapping ``s3a`` to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="%/:@")))
