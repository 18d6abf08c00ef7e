"""The ``warc`` Spark data source for reading and writing web archives.

The reader packs whole files into partitions. Filters on the record type and the other header columns
are pushed down: headers are parsed first, and only the content blocks of matching records are decoded.
"""

from __future__ import annotations

import gzip
import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatwire.functions.arrow import Batches
from heatwire.llm.shared_files import create_file, resolve_filesystem
from heatwire.llm.warc_format import (
    WarcError,
    compress_record,
    parse_http_payload,
    read_records,
    serialize_record,
)
from heatwire.session import get_shuffle_parallelism
from heatwire.storage import Folder

# Header fields exposed as top-level columns, keyed by column name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_HEADER_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in HEADER_COLUMNS),
        "content_length long, headers map<string, string>, file string",
    ]
)
_PAYLOAD_SCHEMA = "http_status int, payload binary"
_HTTP_RESPONSE = "application/http; msgtype=response"
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, members: value in members
    or (None if None in members else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1 << 10


def read_warc(
    spark: SparkSession, path: str, payloads: bool = True, **options: str | int | bool
) -> DataFrame:
    """Read records from a WARC file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Returns ``HEADER_COLUMNS``, ``content_length``, ``headers`` (all fields, keyed by lowercase name) and
    ``file``. ``payloads`` adds ``http_status`` and ``payload`` (the HTTP body, or the raw content block
    for non-HTTP records). Options are ``partitionBytes`` (default 128 MiB) and ``ignoreCorruptFiles``,
    which returns the records preceding a corrupt one instead of failing.

    Spark caches the filters pushed down to a loaded Python data source, so call this once per query
    instead of applying different filters to the same DataFrame.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").options(
        **{"minPartitions": get_shuffle_parallelism(spark), **options},
        payloads=payloads,
    )
    return reader.load(Folder(spark, path).path)


def write_warc(records: DataFrame, path: str, **options: str | int) -> None:
    """Append records to a directory of WARC files. Files become visible only after every task succeeds.

    ``record_type`` is required; ``payload``, ``headers`` and the other ``HEADER_COLUMNS`` are optional.
    A missing id or date is generated. The payload of a response or revisit is wrapped in an HTTP
    response built from ``http_status`` and ``payload_type``, unless ``content_type`` is a non-HTTP type.
    Options are ``compressionLevel`` (default 3; 0 disables compression) and ``fileBytes`` (default 128 MiB).
    """
    _register_data_source(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(
        Folder(records.sparkSession, path).path
    )


def _register_data_source(spark: SparkSession) -> None:
    # Query planning fails for a source that implements pushFilters unless this is enabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        include_payloads = self.options.get("payloads", "true").lower() == "true"
        return (
            f"{_HEADER_SCHEMA}, {_PAYLOAD_SCHEMA}"
            if include_payloads
            else _HEADER_SCHEMA
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = schema
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._ignore_corrupt = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        fs, path = resolve_filesystem(self._path)
        files = [fs.get_file_info(path)]
        if not files[0].is_file:
            entries = fs.get_file_info(FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) // self._min_partitions,
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(group) for group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Batches:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _read_file(self, name: str) -> Iterator[dict]:
        needs_block = not {"payload", "http_status"}.isdisjoint(self._schema.names)
        fields = {column: field.lower() for column, field in HEADER_COLUMNS.items()}
        try:
            with io.BufferedReader(
                resolve_filesystem(self._path)[0].open_input_file(name), 1 << 18
            ) as file:
                for headers, read_block in read_records(file):
                    row = {
                        column: headers.get(field) for column, field in fields.items()
                    }
                    row |= {
                        "content_length": int(headers["content-length"]),
                        "headers": headers,
                        "file": name,
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        if needs_block:
                            is_http = (row["content_type"] or "").startswith(
                                "application/http"
                            )
                            row["http_status"], row["payload"] = (
                                parse_http_payload(read_block())
                                if is_http
                                else (None, read_block())
                            )
                        yield row
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not self._ignore_corrupt:
                raise WarcError(f"{name}: {error}") from error


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes each task's output to uniquely named temporary files, which readers ignore and ``commit`` renames."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._level = int(options.get("compressionLevel", 3))
        self._file_bytes = int(options.get("fileBytes", 128 << 20))
        self._date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Batches) -> datasource.WriterCommitMessage:
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}")
            with create_file(f"{self._path}/{_temp_file_name(file_names[-1])}") as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        # The message class is pickled by reference, so a subclass would require this package on every node.
        message = datasource.WriterCommitMessage()
        message.names = file_names
        return message

    def commit(self, messages: list[datasource.WriterCommitMessage | None]) -> None:
        fs, directory = resolve_filesystem(self._path)
        fs.create_dir(directory)
        for name in _get_pending_files(messages):
            fs.move(f"{directory}/{_temp_file_name(name)}", f"{directory}/{name}")

    def abort(self, messages: list[datasource.WriterCommitMessage | None]) -> None:
        fs, directory = resolve_filesystem(self._path)
        for name in _get_pending_files(messages):
            fs.delete_file(f"{directory}/{_temp_file_name(name)}")

    def _encode(self, row: dict) -> bytes:
        if not row.get("record_type"):
            raise ValueError("every record needs a record_type")
        is_capture = row["record_type"] in ("response", "revisit")
        headers = {
            field: row[column]
            for column, field in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        headers.setdefault("WARC-Record-ID", f"<{uuid.uuid4().urn}>")
        headers.setdefault("WARC-Date", self._date)
        headers.setdefault(
            "Content-Type", _HTTP_RESPONSE if is_capture else "application/octet-stream"
        )
        reserved = {"content-length", "warc-block-digest", *map(str.lower, headers)}
        extra_headers = row.get("headers") or []
        headers |= {
            name: value
            for name, value in extra_headers
            if value is not None and name.lower() not in reserved
        }
        block = row.get("payload") or b""
        if is_capture and headers["Content-Type"].startswith("application/http"):
            block = _build_http_header(row, len(block)) + block
        record = serialize_record(headers, block)
        return compress_record(record, self._level) if self._level else record


def _build_http_header(row: dict, size: int) -> bytes:
    status = row.get("http_status") or 200
    lines = [f"HTTP/1.1 {status} {'OK' if status == 200 else ''}"]
    if row.get("payload_type"):
        lines.append(f"Content-Type: {' '.join(row['payload_type'].split())}")
    if row["record_type"] == "response":
        lines.append(f"Content-Length: {size}")
    return "\r\n".join([*lines, "", ""]).encode()


def _temp_file_name(name: str) -> str:
    return f"_{name}.draft"


def _get_pending_files(
    messages: list[datasource.WriterCommitMessage | None],
) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
        datasource.EqualNullSafe,
    )
    return is_supported and condition.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL's three-valued logic."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
