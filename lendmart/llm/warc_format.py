"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

WARC_VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Separates consecutive records, but can also appear inside a record.
RECORD_BOUNDARY = b"\r\n\r\nWARC/"

UNSAFE_URI_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def escape_header_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return (
        UNSAFE_URI_PATTERN.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def build_http_header(content_type: str, content_length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {content_length}\r\n\r\n".encode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding the block's digest, type and length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join(
        [WARC_VERSION, b"\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def compress_gzip_member(data: bytes, compression_level: int) -> bytes:
    """Compress the data as a standalone gzip member, so readers can seek to any record.

    The output always ends in a zero byte. A member ends with the most significant byte of its
    uncompressed size, which is nonzero from 16 MB up, so an empty member is appended in that case.
    """
    member = zlib.compress(data, compression_level, GZIP_WBITS)
    return (
        member
        if member[-1] == 0
        else member + zlib.compress(b"", compression_level, GZIP_WBITS)
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each record in a plain or gzipped archive.

    A corrupt or truncated archive raises ValueError, so records are never silently dropped.
    """
    return parse_record_chunks([archive])


def parse_record_chunks(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Like `parse_records`, for an archive split on `RECORD_BOUNDARY`. Buffers one chunk and one record at a time."""
    stream = io.BufferedReader(_ChunkStream(chunks))
    if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(line, stream)
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError(f"broken compression: {error}") from error


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body, or the whole block if it is not an HTTP message."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    separator = re.search(rb"\r?\n\r?\n", block)
    return block[separator.end() :] if separator else b""


class _ChunkStream(io.RawIOBase):
    """A readable stream that joins chunks with `RECORD_BOUNDARY`."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._current = io.BytesIO(next(self._pieces, b""))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._current.readinto(buffer)
        if not bytes_read and (chunk := next(self._pieces, None)) is not None:
            self._current = io.BytesIO(RECORD_BOUNDARY + chunk)
            bytes_read = self._current.readinto(buffer)
        return bytes_read


def _read_record(
    first_line: bytes, stream: io.BufferedIOBase
) -> tuple[dict[str, str], bytes]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"expected a record, found {first_line[:40]!r}")
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    content_length = fields.get("content-length", "")
    block = stream.read(int(content_length)) if content_length.isdigit() else None
    if block is None or len(block) < int(content_length):
        raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
    return fields, block
