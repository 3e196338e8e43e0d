"""Parse and serialize WARC files (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Prefix of a gzip header whose only extra field is WARC's "sl" (skip lengths). It is followed by
# that field's two values: the member's compressed and uncompressed sizes.
_SIZED_MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_SIZES_FORMAT = "<II"
_SIZED_HEADER_BYTES = len(_SIZED_MEMBER_START) + struct.calcsize(_MEMBER_SIZES_FORMAT)
_CHUNK_BYTES = 1 << 16
_MAX_LINE_BYTES = 1 << 26
_RECORD_START_PATTERN = re.compile(rb"(?<=\r\n\r\n)WARC/\d\.\d+\r\n")
_MEMBER_START_PATTERN = re.compile(_GZIP_MAGIC + b"\x08")
# Enough context on either side of an offset to detect a candidate record start.
_CONTEXT_BYTES = 1 << 10


class CorruptArchiveError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


def record_bytes(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in header values."""
    lines = [
        f"{name}: {value}" for name, value in (*headers, ("Content-Length", len(block)))
    ]
    escaped_lines = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    return _LINE_END.join([b"WARC/1.1", *escaped_lines, b"", block, b"", b""])


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member with its size in the header, so readers can skip it."""
    deflated = zlib.compress(record, 1)[2:-4]
    trailer = struct.pack(_MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record))
    sizes = struct.pack(
        _MEMBER_SIZES_FORMAT,
        _SIZED_HEADER_BYTES + len(deflated) + len(trailer),
        len(record),
    )
    return b"".join([_SIZED_MEMBER_START, sizes, deflated, trailer])


class WarcRecord:
    """A WARC record with headers keyed by lowercase name and a lazily read content block.

    Differing values of a repeated field, such as WARC-Concurrent-To, are joined with commas.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.headers: dict[str, str] = {}
        name = None
        while (
            line := _read_complete_line(stream).decode(errors="replace").rstrip("\r\n")
        ):
            if name and line[0] in " \t":
                self.headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name, value = name.lower(), value.strip(" \t")
                if self.headers.setdefault(name, value) != value:
                    self.headers[name] += ", " + value
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        self._unread = int(self.headers["content-length"])

    def http_headers(self) -> str | None:
        """Read the block's HTTP status line and headers, or return None if it is not HTTP."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None
        lines = []
        while line := self._stream.readline(self._unread):
            self._unread -= len(line)
            if not line.rstrip(_LINE_END):
                break
            lines.append(line)
        return b"".join(lines).rstrip(_LINE_END).decode(errors="replace")

    def read(self, limit: int | None = None) -> bytes:
        """Read the rest of the block, up to `limit` bytes if given."""
        size = min(self._unread, limit or self._unread)
        data = self._stream.read(size)
        if len(data) < size:
            raise CorruptArchiveError("the file ends inside a record")
        self._unread -= size
        return data

    def skip(self) -> None:
        if self._stream.seekable() and self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self.read(_CHUNK_BYTES):
            pass


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file. Each is readable only until the iterator advances.

    Unread blocks are skipped with a seek in uncompressed files and in gzip members that store their
    size. In other gzip files they must be decompressed and discarded.
    """
    position = 0
    while prefix := file.read(_SIZED_HEADER_BYTES):
        file.seek(position)
        size = _parse_member_size(prefix)
        if size is None:
            is_gzip = prefix.startswith(_GZIP_MAGIC)
            stream = (
                io.BufferedReader(_GzipMemberReader(file, _CHUNK_BYTES))
                if is_gzip
                else file
            )
            while record := _read_next_record(stream):
                yield record
                record.skip()
            return
        # Use a small buffer so that reading the headers decompresses little of the block.
        if record := _read_next_record(
            io.BufferedReader(_GzipMemberReader(file, min(size, _CHUNK_BYTES)), 512)
        ):
            yield record
        position = file.seek(position + size - 1) + 1
        if not file.read(1):
            raise CorruptArchiveError("the file ends inside a gzip member")


def read_split(file: BinaryIO, start: int, stop: int) -> Iterator[WarcRecord]:
    """Like `read_records`, but yield only records that begin in the byte range [start, stop).

    A split is read from its first candidate record start to the first candidate after the split. A
    candidate may be a false positive inside an archive nested in a record. The previous split then
    ends mid-record and fails, so either the splits yield exactly the file's records or at least
    one of them fails.
    """
    size = file.seek(0, io.SEEK_END)
    aligned_start = (
        _find_candidate_record_start(file, start, min(stop, size)) if start else 0
    )
    if aligned_start < min(stop, size):
        reader = _ByteRangeReader(
            file, aligned_start, _find_candidate_record_start(file, stop, size)
        )
        yield from read_records(io.BufferedReader(reader, 1 << 20))


def _find_candidate_record_start(file: BinaryIO, start: int, stop: int) -> int:
    """Return the first offset in [start, stop) that looks like a record start, or `stop`."""
    file.seek(0)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    for chunk_start in range(start, stop, _CHUNK_BYTES):
        read_start = file.seek(max(chunk_start - _CONTEXT_BYTES, 0))
        data = file.read(_CHUNK_BYTES + 2 * _CONTEXT_BYTES)
        for match in (
            _MEMBER_START_PATTERN if is_gzip else _RECORD_START_PATTERN
        ).finditer(data, chunk_start - read_start):
            offset = read_start + match.start()
            prefix = data[match.start() :][:_CONTEXT_BYTES]
            if offset < min(chunk_start + _CHUNK_BYTES, stop) and (
                not is_gzip or _is_record_start(prefix)
            ):
                return offset
    return stop


def _is_record_start(member: bytes) -> bool:
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(member, 5) == b"WARC/"
    except zlib.error:
        return False


def _parse_member_size(prefix: bytes) -> int | None:
    header = prefix[: len(_SIZED_MEMBER_START)]
    sizes = prefix[len(_SIZED_MEMBER_START) :]
    has_size_field = (
        header[:4] == _SIZED_MEMBER_START[:4]
        and header[10:] == _SIZED_MEMBER_START[10:]
    )
    if not has_size_field or len(prefix) < _SIZED_HEADER_BYTES:
        return None
    return struct.unpack(_MEMBER_SIZES_FORMAT, sizes)[0] or None


def _read_next_record(stream: BinaryIO) -> WarcRecord | None:
    while line := stream.readline(_CHUNK_BYTES):
        if line.startswith(b"WARC/"):
            return WarcRecord(stream)
        if line.strip():
            raise CorruptArchiveError(f"expected a WARC record, found {line[:40]!r}")
    return None


def _read_complete_line(stream: BinaryIO) -> bytes:
    line = stream.readline(_MAX_LINE_BYTES)
    if not line.endswith(b"\n"):
        raise CorruptArchiveError("a record's headers do not end")
    return line


class _ByteRangeReader(io.RawIOBase):
    """Expose a byte range of a file as a standalone seekable stream."""

    def __init__(self, file: BinaryIO, begin: int, end: int):
        self._file = file
        self._begin = begin
        self._size = end - begin
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        base_offsets = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._size,
        }
        self._position = base_offsets[whence] + offset
        return self._position

    def readinto(self, buffer) -> int:
        if self._position >= self._size:
            return 0
        self._file.seek(self._begin + self._position)
        bytes_read = self._file.readinto(
            memoryview(buffer)[: self._size - self._position]
        )
        self._position += bytes_read
        return bytes_read


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress consecutive gzip members as a single stream."""

    def __init__(self, file: BinaryIO, chunk_bytes: int):
        self._file, self._chunk_bytes = file, chunk_bytes
        self._member, self._pending = None, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while compressed := self._pending or self._file.read(self._chunk_bytes):
            decompressor = self._member or zlib.decompressobj(zlib.MAX_WBITS | 16)
            data = decompressor.decompress(compressed, len(buffer))
            self._member = None if decompressor.eof else decompressor
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
        if self._member:
            raise CorruptArchiveError("the file ends inside a gzip member")
        return 0
