"""The `warc` Spark data source, which reads and writes directories of web archives.

Files are accessed through `pyarrow.fs` and can be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlake.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    gzip_member,
    read_split,
    record_bytes,
)

# Header fields exposed as dedicated columns. Predicates on these are pushed down.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "other_headers": "map<string, string>",
    "http_headers": "string",
    "payload": "binary",
}
# The WARC standard recommends 1 GB files, so by default only oversized files are split.
SPLIT_BYTES = 2 << 30

_FIELDS = {column: name.lower() for column, name in HEADER_COLUMNS.items()}
_ARROW_BATCH_BYTES = 8 << 20
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


class WarcSource(ds.DataSource):
    """Data source with one row per WARC record and any of the columns in `COLUMN_TYPES`.

    Reads a single file, or recursively reads the `.warc` and `.warc.gz` files in a directory.
    Additional string columns in the schema map to header fields by name (e.g. `warc_ip_address` to
    WARC-IP-Address) and also support predicate pushdown. Files larger than `split_bytes` are split
    at record boundaries; `partition_bytes` and `min_partitions` control how files and splits are
    packed into partitions. Writes append files of about `file_bytes` to a directory, and the files
    become visible only after every task has succeeded.

    Spark reuses pushed filters for every later scan of the same `load`. Call `load` once per set of
    filters, or use `read_warc`, which handles this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema_ddl(COLUMN_TYPES)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partition_bytes", 128 << 20)),
            int(self.options.get("min_partitions", 1)),
            int(self.options.get("split_bytes", SPLIT_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; use the mode append")
        return WarcWriter(
            self.options["path"], int(self.options.get("file_bytes", 128 << 20))
        )


def build_schema_ddl(columns: Sequence[str]) -> str:
    return ", ".join(
        f"`{column}` {COLUMN_TYPES.get(column, 'string')}" for column in columns
    )


class FileSplit(NamedTuple):
    """A split covering records that begin in [start, start + size) of a `file_size`-byte file."""

    path: str
    start: int
    size: int
    file_size: int


@dataclass
class WarcReader(ds.DataSourceReader):
    path: str
    schema: StructType
    partition_bytes: int
    min_partitions: int
    split_bytes: int = SPLIT_BYTES
    filters: Sequence[ds.Filter] = ()

    def __post_init__(self):
        if min(self.partition_bytes, self.min_partitions, self.split_bytes) < 1:
            raise ValueError("all sizes must be positive")

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack the file splits into input partitions, largest first."""
        splits = [
            FileSplit(
                file.path, start, min(self.split_bytes, file.size - start), file.size
            )
            for file in self._files()
            for start in range(0, file.size, self.split_bytes)
        ]
        target_bytes = min(
            self.partition_bytes,
            sum(split.size for split in splits) / self.min_partitions,
        )
        groups, remaining_bytes = [], -1
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if split.size > remaining_bytes:
                groups.append([])
                remaining_bytes = target_bytes
            groups[-1].append(split)
            remaining_bytes -= split.size
        return [ds.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload", b""))
            if batch_bytes >= _ARROW_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _files(self) -> list[fs.FileInfo]:
        filesystem, path = _resolve_filesystem(self.path)
        if (file_info := filesystem.get_file_info(path)).is_file:
            return [file_info]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        is_archive = re.compile(r"[^._].*\.warc(\.gz)?").fullmatch
        return [
            entry for entry in entries if entry.is_file and is_archive(entry.base_name)
        ]

    def _rows(self, splits: Sequence[FileSplit]) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.path)
        for path, start, size, file_size in splits:
            try:
                with filesystem.open_input_file(path) as file:
                    for record in read_split(file, start, start + size):
                        if all(
                            _evaluate_filter(condition, record)
                            for condition in self.filters
                        ):
                            yield self._row(record)
            except (CorruptArchiveError, zlib.error) as error:
                hint = "; if its records hold archives, raise split_bytes" * (
                    size < file_size
                )
                raise CorruptArchiveError(f"{path}: {error}{hint}") from error

    def _row(self, record: WarcRecord) -> dict:
        columns = self.schema.names
        row = {
            column: _get_header_value(record, column)
            for column in columns
            if _is_header_column(column)
        }
        if "other_headers" in columns:
            other_names = record.headers.keys() - _FIELDS.values()
            row["other_headers"] = [
                (name, record.headers[name]) for name in sorted(other_names)
            ]
        if "http_headers" in columns or "payload" in columns:
            row["http_headers"] = record.http_headers()
        if "payload" in columns:
            row["payload"] = record.read()
        return row


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Write hidden staging files per task attempt and commit only the successful attempt's."""

    path: str
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self.path)
        names, remaining_bytes = [], 0
        with ExitStack() as stack:
            for row in (row for batch in iterator for row in batch.to_pylist()):
                if remaining_bytes <= 0:
                    stack.close()
                    filesystem.create_dir(output_dir)
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    staging_file = filesystem.open_output_stream(
                        f"{output_dir}/.{names[-1]}", None, 1 << 20
                    )
                    file, remaining_bytes = (
                        stack.enter_context(staging_file),
                        self.file_bytes,
                    )
                remaining_bytes -= file.write(gzip_member(_serialize_record(row)))
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(f"{output_dir}/.{name}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w+:/", path):
        return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
    return fs.LocalFileSystem(), os.path.abspath(path)


def _serialize_record(row: dict) -> bytes:
    standard_headers = [
        (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
    ]
    headers = [
        (name, value)
        for name, value in (*standard_headers, *(row.get("other_headers") or ()))
        if value is not None and name.lower() != "content-length"
    ]
    http_headers = row.get("http_headers")
    http_prefix = f"{http_headers}\r\n\r\n".encode() if http_headers else b""
    return record_bytes(headers, http_prefix + (row.get("payload") or b""))


def _is_header_column(column: str) -> bool:
    return column in _FIELDS or column not in COLUMN_TYPES


def _get_header_value(record: WarcRecord, column: str) -> str | int | None:
    value = record.headers.get(_FIELDS.get(column) or column.lower().replace("_", "-"))
    return int(value) if column == "content_length" else value


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return is_supported and _is_header_column(condition.attribute[0])


def _evaluate_filter(condition: ds.Filter, record: WarcRecord) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = _get_header_value(record, condition.attribute[0])
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    return _COMPARISONS[type(condition)](value, condition.value)
