"""Executor-side helpers that stream a gzip-compressed WARC file (ISO 28500) record by record."""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, BinaryIO

from leafledger.sources.folders import resolve_filesystem

RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 16 << 20
_COPY_BYTES = 1 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a file does not consist of complete gzip-compressed WARC records."""


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields that follow the first line, lowercasing their names."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    fields = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def normalize_file(source: str, archive: str, index: str, level: int) -> dict[str, Any]:
    """Decompress a file in one pass, writing one gzip member and one index line per record."""
    filesystem, path = resolve_filesystem(source)
    n_records, error_message = 0, None
    with (
        filesystem.open_input_stream(path, compression=None) as source_stream,
        _atomic_write(index) as index_stream,
        _atomic_write(archive) as archive_stream,
    ):
        try:
            for fields, member in _compress_records(
                gzip.GzipFile(fileobj=source_stream, mode="rb"), level
            ):
                entry = {
                    "archive": archive,
                    "offset": archive_stream.tell(),
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive_stream.write(member)
                index_stream.write(json.dumps(entry).encode() + b"\n")
                n_records += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return {"n_records": n_records, "problem": error_message}


@contextmanager
def _atomic_write(location: str) -> Iterator[BinaryIO]:
    """Write to a unique hidden file, then rename it, so a failed task leaves no partial output."""
    filesystem, path = resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_COPY_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _compress_records(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Compress each record separately, delimiting by Content-Length regardless of block contents."""
    while header := _read_header(stream):
        fields = parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record does not state its length.")
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        remaining_bytes = int(fields["content-length"])
        compressed_chunks = [compressor.compress(header)]
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, _COPY_BYTES))
        ):
            compressed_chunks.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise CorruptArchiveError("A record does not end where its length says.")
        yield fields, b"".join(
            [*compressed_chunks, compressor.compress(RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read a record header through its terminating blank line. Return empty bytes at EOF."""
    lines = []
    while line := stream.readline(_MAX_LINE_BYTES):
        is_empty = not line.strip(b"\r\n")
        if not lines and not is_empty and not line.startswith(b"WARC/"):
            raise CorruptArchiveError("A record does not begin with a WARC version.")
        if lines or not is_empty:
            lines.append(line)
        if lines and is_empty:
            return b"".join(lines)
    if lines:
        raise CorruptArchiveError("The file ends within the fields of a record.")
    return b""


def parse_member(member: bytes) -> dict[str, Any]:
    """Decompress one gzip member into its fields and payload, stripping any HTTP headers."""
    stream = io.BytesIO(zlib.decompress(member, _GZIP_FORMAT))
    fields = parse_fields(_read_header(stream))
    payload = stream.read(int(fields["content-length"]))
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(RECORD_END)[2]
    return {"fields": fields, "payload": payload}
