"""Python data source `warc` for reading and writing web archives.

Use `read_warc`, or call `register(spark)` and then use `spark.read.format("warc")` and `df.write.format("warc")`.
Paths are opened with PyArrow, so any file system it supports can be used.

Input partitions consist of whole files. `read_warc` pushes down predicates on the record type and other header
columns, which are evaluated before a block is read. A schema without `payload` and `http_head` skips all blocks.
Skipped blocks are only decompressed when they are in gzip members that do not declare their length.
"""

from __future__ import annotations

import io
import operator
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinwalk.llm import warc_records
from kinwalk.llm.warc_records import Record

# Header fields with a dedicated column. All other fields go in the `headers` map.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_COLUMNS = {
    **dict.fromkeys(FIELDS, "string"),
    "content_length": "bigint",
    "file": "string",
    "offset": "bigint",
}
BLOCK_COLUMNS = {"http_head": "string", "payload": "binary"}
COLUMNS = {**HEADER_COLUMNS, "headers": "map<string, string>", **BLOCK_COLUMNS}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RESERVED_FIELDS = {"content-length", *map(str.lower, FIELDS.values())}
_BATCH_BYTES = 4 << 20
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def register(spark: SparkSession) -> None:
    """Register the format with a session and enable predicate pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Writers resolve Python formats through the thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    with_blocks: bool = True,
) -> DataFrame:
    """Read the records under `path` that match `where`. If `with_blocks` is false, read only their headers.

    Spark 4.1 caches one planned reader per `load`. If a loaded DataFrame is reused, predicates pushed down by one
    query also apply to the other and drop rows, so the format disables pushdown by default. The DataFrame returned
    here is safe to reuse: `where` is pushed down, and a nondeterministic filter blocks any further pushdown.
    """
    register(spark)
    columns = (
        f"{name} {dtype}"
        for name, dtype in COLUMNS.items()
        if with_blocks or name not in BLOCK_COLUMNS
    )
    records = (
        spark.read.format("warc")
        .option("push_down", True)
        .schema(", ".join(columns))
        .load(path)
    )
    return records.where(where).where("spark_partition_id() >= 0")


class WarcDataSource(source.DataSource):
    """WARC format. Options: `path`, `partition_bytes` (read), `compression` (write; gzip or none), `file_bytes` (write)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", 16 << 20))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            self.options.get("push_down") == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "archives are only appended to, with compression gzip or none"
            )
        return WarcWriter(
            self.options["path"],
            compression == "gzip",
            int(self.options.get("file_bytes", 128 << 20)),
        )


class WarcReader(source.DataSourceReader):
    """Reads a single file, or all `*.warc` and `*.warc.gz` files under a directory."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        push_down: bool = True,
    ):
        if unknown_columns := set(schema.names) - set(COLUMNS):
            raise ValueError(f"archives have no columns {sorted(unknown_columns)}")
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._with_blocks = not BLOCK_COLUMNS.keys().isdisjoint(schema.names)
        self._testable = HEADER_COLUMNS if push_down else {}
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._filters = [
            predicate
            for predicate in filters
            if _get_filter_column(predicate) in self._testable
        ]
        return [
            predicate
            for predicate in filters
            if _get_filter_column(predicate) not in self._testable
        ]

    def partitions(self) -> list[source.InputPartition]:
        """Pack whole files into partitions of up to `partition_bytes`, pruning by any predicates on `file`."""
        file_system, root = _resolve_filesystem(self._path)
        files = [file_system.get_file_info(root)]
        if not files[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        file_filters = [
            predicate
            for predicate in self._filters
            if _get_filter_column(predicate) == "file"
        ]
        file_groups, n_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if all(
                _evaluate_filter(predicate, file.path) for predicate in file_filters
            ):
                if n_bytes and n_bytes + file.size > self._partition_bytes:
                    file_groups.append([])
                    n_bytes = 0
                file_groups[-1].append(file.path)
                n_bytes += file.size
        return [source.InputPartition(group) for group in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_of, partition.value)):
            rows.append(row)
            n_bytes += 1024 + self._with_blocks * row["content_length"]
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows_of(self, file: str) -> Iterator[dict]:
        def matches_filters(record: Record) -> bool:
            row = _header_row(file, record) if self._filters else {}
            return all(
                _evaluate_filter(predicate, row[_get_filter_column(predicate)])
                for predicate in self._filters
            )

        with io.BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(file), 1 << 18
        ) as stream:
            try:
                for record in warc_records.read_records(
                    stream, lambda record: self._with_blocks and matches_filters(record)
                ):
                    if record.block is not None:
                        yield _header_row(file, record) | _split_block(record)
                    elif matches_filters(record):
                        yield _header_row(file, record)
            except ValueError as error:
                raise ValueError(f"{file}: {error}") from error


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    files: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes one record per row, using whichever of the reader's columns are present.

    Missing or null values default to type `resource`, an empty payload, the current time and a random id.
    Lengths and missing digests are computed. A `revisit` record stores the payload digest but not the payload.
    Tasks write temporary files that are renamed on commit, so failed or retried tasks do not duplicate records.
    """

    def __init__(self, path: str, gzip: bool, file_bytes: int):
        self._path = path
        self._gzip = gzip
        self._file_bytes = file_bytes
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, root = _resolve_filesystem(self._path)
        file_system.create_dir(root)
        records = (self._format(row) for batch in iterator for row in batch.to_pylist())
        files = []
        for first_record in records:
            files.append(f"{root}/part-{uuid.uuid4().hex}.warc{'.gz' * self._gzip}")
            with file_system.open_output_stream(
                f"{files[-1]}.open", compression=None, buffer_size=1 << 20
            ) as stream:
                n_bytes = stream.write(first_record)
                while n_bytes < self._file_bytes and (record := next(records, None)):
                    n_bytes += stream.write(record)
        return _WarcCommitMessage(files)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, root = _resolve_filesystem(self._path)
        file_system.create_dir(root)
        for file in chain.from_iterable(message.files for message in messages):
            file_system.move(f"{file}.open", file)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, _ = _resolve_filesystem(self._path)
        for file in chain.from_iterable(
            message.files for message in messages if message
        ):
            if file_system.get_file_info(f"{file}.open").is_file:
                file_system.delete_file(f"{file}.open")

    def _format(self, row: dict) -> bytes:
        payload = row.get("payload") or b""
        is_revisit = row.get("record_type") == "revisit"
        fields = {field: row.get(column) for column, field in FIELDS.items()}
        fields["WARC-Type"] = row.get("record_type") or "resource"
        fields["WARC-Record-ID"] = row.get("record_id") or f"<urn:uuid:{uuid.uuid4()}>"
        fields["WARC-Date"] = row.get("date") or self._now
        fields["WARC-Payload-Digest"] = row.get(
            "payload_digest"
        ) or warc_records.payload_digest(payload)
        extra_fields = {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in _RESERVED_FIELDS
        }
        if is_revisit and "warc-profile" not in map(str.lower, extra_fields):
            extra_fields["WARC-Profile"] = REVISIT_PROFILE
        head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode("latin-1", "replace") + b"\r\n\r\n"
        )
        record = warc_records.format_record(
            fields | extra_fields, head if is_revisit else head + payload
        )
        return warc_records.gzip_member(record) if self._gzip else record


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(_to_arrow_uri(path))


def _to_arrow_uri(path: str) -> str:
    """Normalize a path for PyArrow: map Hadoop's `s3a` and `s3n` schemes to `s3` and make local paths absolute."""
    return re.sub("^s3[an]:", "s3:", path) if ":/" in path else os.path.abspath(path)


def _header_row(file: str, record: Record) -> dict:
    return {
        **{
            column: record.fields.get(field.lower()) for column, field in FIELDS.items()
        },
        "content_length": int(record.fields["content-length"]),
        "file": file,
        "offset": record.offset,
        "headers": [
            field for field in record.fields.items() if field[0] not in _RESERVED_FIELDS
        ],
    }


def _split_block(record: Record) -> dict:
    """Split an HTTP message block into its head and raw payload. Any other block is treated entirely as payload."""
    if not record.fields.get("content-type", "").lower().startswith("application/http"):
        return {"payload": record.block}
    head, _, payload = record.block.partition(b"\r\n\r\n")
    return {"http_head": head.decode("latin-1"), "payload": payload}


def _get_filter_column(predicate: source.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, source.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: source.Filter, value: object) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    match predicate:
        case source.Not():
            child_result = _evaluate_filter(predicate.child, value)
            return None if child_result is None else not child_result
        case source.IsNull():
            return value is None
        case source.IsNotNull():
            return value is not None
        case source.EqualNullSafe():
            return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
