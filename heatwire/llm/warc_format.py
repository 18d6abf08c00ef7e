"""Serialize WARC 1.1 records, and parse their headers without reading their content blocks.

A compressed file holds one gzip member per record. Members written by this module store their size in
the gzip extra field ``sl``, so a reader can skip a record without decompressing it.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
# A gzip header with one extra field, ``sl``. It is followed by the member size and the uncompressed size.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR_FORMAT = "<II"
_READ_AHEAD_BYTES = 512

# A record's headers, keyed by lowercase name, and a function that lazily reads its content block.
Record = tuple[dict[str, str], Callable[[], bytes]]


class WarcError(ValueError):
    """Raised when a file is corrupt or not in WARC format."""


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one record, percent-encoding line breaks in header values to prevent header injection."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its size in the header."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    sizes = struct.pack(
        _UINT32_PAIR_FORMAT,
        len(_SIZED_GZIP_HEADER) + len(compressed) + 2 * len(trailer),
        len(record),
    )
    return _SIZED_GZIP_HEADER + sizes + compressed + trailer


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file. A block is readable only until the iterator advances."""
    offset = 0
    sizes_length = struct.calcsize(_UINT32_PAIR_FORMAT)
    while (prefix := file.read(len(_SIZED_GZIP_HEADER) + sizes_length))[
        :-sizes_length
    ] == _SIZED_GZIP_HEADER:
        size = struct.unpack(_UINT32_PAIR_FORMAT, prefix[-sizes_length:])[0]
        file.seek(offset)
        member = io.BufferedReader(_GzipMemberReader(file, size), _READ_AHEAD_BYTES)
        headers = _read_headers(member)
        if headers is None:
            raise WarcError("a gzip member holds no record")
        yield headers, lambda: _extract_content_block(member.read(), headers)
        offset += size
        _skip_to(file, offset)
    file.seek(offset)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_SIZED_GZIP_HEADER[:2])
        else file
    )
    while headers := _read_headers(stream):
        end = stream.tell() + int(headers["content-length"])
        yield headers, lambda: _extract_content_block(
            stream.read(int(headers["content-length"])), headers
        )
        _skip_to(stream, end)


def parse_http_payload(block: bytes) -> tuple[int | None, bytes]:
    """Return the HTTP status and body, decoding chunked and gzip encodings. A corrupt body is returned as is."""
    header, _, body = block.partition(_BLANK_LINE)
    status_match = re.match(rb"HTTP/\S+ +(\d{3})", header)
    with suppress(ValueError, OSError, EOFError, OverflowError, zlib.error):
        decoded = (
            _decode_chunked_body(body)
            if re.search(rb"(?im)^transfer-encoding:.*chunked", header)
            else body
        )
        body = (
            gzip.decompress(decoded)
            if re.search(rb"(?im)^content-encoding: *gzip", header)
            else decoded
        )
    return status_match and int(status_match[1]), body


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self._unread = size
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflater.decompress(self._inflater.unconsumed_tail, len(buffer))
        while not data and (compressed := self._take(_READ_AHEAD_BYTES)):
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def readall(self) -> bytes:
        return self._inflater.decompress(
            self._inflater.unconsumed_tail + self._take(self._unread)
        )

    def _take(self, size: int) -> bytes:
        compressed = self._file.read(min(size, self._unread))
        self._unread -= len(compressed)
        return compressed


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    while (line := stream.readline()).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {line[:20]!r}")
    headers: dict[str, str] = {}
    name = None
    while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and header_line[0] in " \t":
            headers[name] += " " + header_line.strip(" \t")
        else:
            raw_name, _, value = header_line.partition(":")
            headers[name := raw_name.strip().lower()] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("a record has no valid Content-Length")
    return headers


def _extract_content_block(data: bytes, headers: Mapping[str, str]) -> bytes:
    size = int(headers["content-length"])
    if len(data) < size:
        raise WarcError("a record is cut short")
    return data[:size]


def _skip_to(stream: BinaryIO, offset: int) -> None:
    """Advance to ``offset``, reading the preceding byte to detect truncation, since seeking past EOF succeeds."""
    if stream.tell() < offset:
        stream.seek(offset - 1)
        if not stream.read(1):
            raise WarcError("a record is cut short")


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)
