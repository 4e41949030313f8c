"""Serialize WARC 1.1 records as individual gzip members and locate them from any byte offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
SIGNATURE = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 16 * 1024

# Maximum number of bytes Deflate can store uncompressed before it must insert a block header.
LONGEST_STORED_BLOCK = 65_535


class CorruptArchiveError(ValueError):
    """The bytes at an offset are not a complete gzip member containing WARC records."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting fields whose value is None."""
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    lines = [f"{name}: {value}" for name, value in non_null_fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_WINDOW)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the first line and joining folded lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


class ArchiveReader:
    """Reads the records that start inside a byte range of one archive of ``size`` bytes."""

    def __init__(self, name: str, stream: BinaryIO, size: int):
        self._name = name
        self._stream = stream
        self._size = size

    def records(self, start: int, end: int) -> Iterator[tuple[int, Record]]:
        """Yield each record whose gzip member starts in ``[start, end)``, with the member's offset.

        The last member is read in full even if it extends past ``end``. The next member's offset is
        then validated, so corruption raises an error instead of being skipped by the next range.
        """
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < end:
            records, next_offset = self._member(offset)
            yield from ((offset, record) for record in records)
            offset = next_offset
        self._require_chain(offset)

    def _first_member(self, start: int, end: int) -> int | None:
        for candidate in self._magic_offsets(start, end):
            try:
                self._require_chain(candidate)
            except CorruptArchiveError:
                continue
            return candidate
        return None

    def _magic_offsets(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, READ_BYTES):
            self._stream.seek(chunk_start)
            chunk = self._stream.read(
                min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            position = chunk.find(GZIP_MAGIC)
            while position >= 0:
                yield chunk_start + position
                position = chunk.find(GZIP_MAGIC, position + 1)

    def _require_chain(self, offset: int) -> None:
        """Validate consecutive members from ``offset`` past the maximum stored block size or to EOF.

        A payload may itself be an archive, with its members stored verbatim in the outer member.
        These false matches fail validation at the next block header or the outer member's trailer.
        """
        validation_end = min(offset + LONGEST_STORED_BLOCK + 1, self._size)
        while offset < validation_end:
            _, offset = self._member(offset)

    def _member(self, offset: int) -> tuple[list[Record], int]:
        """Decompress the gzip member at ``offset`` and return its records and end offset."""
        self._stream.seek(offset)
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        content = bytearray()
        try:
            while not decompressor.eof:
                chunk = self._stream.read(READ_BYTES)
                content += decompressor.decompress(chunk)
                if not chunk or not SIGNATURE.startswith(content[: len(SIGNATURE)]):
                    raise ValueError("no complete WARC record")
            records = list(_parse_records(bytes(content)))
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"{self._name} at byte {offset}: {error}"
            ) from error
        return records, self._stream.tell() - len(decompressor.unused_data)


def _parse_records(content: bytes) -> Iterator[Record]:
    start = 0
    while start < len(content):
        header_end = content.index(BLANK_LINE, start)
        fields = parse_fields(content[start:header_end])
        length = fields.get("content-length", "")
        if not (content.startswith(SIGNATURE, start) and length.isdecimal()):
            raise ValueError("malformed WARC header")
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + int(length)
        if not content.startswith(BLANK_LINE, block_end):
            raise ValueError("the block does not have its declared length")
        yield Record(fields, content[block_start:block_end])
        start = block_end + len(BLANK_LINE)
