"""Python data source that reads and writes web archives as the ``warc`` format.

Input partitions consist of whole files. Predicates on header columns are pushed down and evaluated against the
record headers, so payloads of non-matching records are skipped without decoding. Reload the source for each query,
or use ``warc.read_warc``, whose docstring explains how pushed filters can leak between queries.

Options, in addition to ``path``:

- ``extraHeaders``: comma-separated additional headers to read as string columns; ``WARC-IP-Address`` becomes
  ``warc_ip_address``.
- ``payloads``: ``false`` skips all payloads, for jobs that need only headers.
- ``partitionBytes``: small files are packed into partitions of up to this size.
- ``fileBytes``, ``compressionLevel``: when writing, the size at which a task rolls over to a new file, and the gzip level.
"""

import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.warc_records import RecordScanner, encode_gzip_record

# Standard headers exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONTENT_COLUMNS = {
    "headers": pa.map_(pa.string(), pa.string()),
    "http_head": pa.binary(),
    "payload": pa.binary(),
}
_BATCH_BYTES = 8 << 20
_RECORD_BYTES = 2048
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_SUPPORTED_FILTERS = (
    api.EqualNullSafe,
    api.In,
    api.IsNull,
    api.IsNotNull,
    *_COMPARISONS,
)


class WarcSource(api.DataSource):
    """One row per WARC record: ``file``, ``content_length``, header columns, ``headers``, ``http_head``, ``payload``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(WarcReader(self.options).schema)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    """Reads the file at ``path``, or recursively reads all ``.warc`` and ``.warc.gz`` files under it."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._wants_payloads = options.get("payloads", "true").lower() != "false"
        extra_headers = [
            name.strip()
            for name in options.get("extraHeaders", "").split(",")
            if name.strip()
        ]
        header_cols = HEADER_COLUMNS | {
            name.lower().replace("-", "_"): name for name in extra_headers
        }
        self._columns = {column: name.lower() for column, name in header_cols.items()}
        self._filters: list[api.Filter] = []
        columns = {
            "file": pa.string(),
            "content_length": pa.int64(),
            **dict.fromkeys(header_cols, pa.string()),
            **_CONTENT_COLUMNS,
        }
        self.schema = pa.schema(columns)

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        def can_push_down(predicate: api.Filter) -> bool:
            if isinstance(predicate, api.Not):
                return can_push_down(predicate.child)
            return (
                isinstance(predicate, _SUPPORTED_FILTERS)
                and predicate.attribute[0] not in _CONTENT_COLUMNS
            )

        self._filters = [predicate for predicate in filters if can_push_down(predicate)]
        return [predicate for predicate in filters if not can_push_down(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        filesystem, path = _resolve_filesystem(self._path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(group) for group in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self._path)
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._records(filesystem, path):
                rows.append(row)
                batch_bytes += _RECORD_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _records(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        with filesystem.open_input_file(path) as file:
            scanner = RecordScanner(file)
            try:
                while headers := scanner.next_headers():
                    row = {
                        column: headers.get(name)
                        for column, name in self._columns.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": int(headers["content-length"]),
                        "headers": headers,
                    }
                    matches_filters = all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    )
                    if matches_filters and self._wants_payloads:
                        row["http_head"], row["payload"] = _split_http_message(
                            row["content_type"], scanner.read_block()
                        )
                    else:
                        scanner.skip_block()
                    if matches_filters:
                        yield row
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    files: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with any of the header columns, ``headers``, ``http_head`` and ``payload`` as gzipped records.

    Files keep an ``.open`` suffix until the job commits. Readers ignore these files, so output from failed or
    duplicate task attempts is never visible.
    """

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", 128 << 20))
        self._level = int(options.get("compressionLevel", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        records = (self._record(row) for batch in iterator for row in _rows(batch))
        files = []
        for first_record in records:
            files.append(f"{output_dir}/{uuid.uuid4().hex}.warc.gz.open")
            with filesystem.open_output_stream(
                files[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += file.write(record)
                    if bytes_written >= self._file_bytes:
                        break
        return _WarcCommitMessage(files)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, _ = _resolve_filesystem(self._path)
        for file in chain.from_iterable(message.files for message in messages):
            filesystem.move(file, file.removesuffix(".open"))

    def _record(self, row: dict) -> bytes:
        headers = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if column in row
        }
        reserved_names = {"content-length", *map(str.lower, headers)}
        extra_headers = [
            (name, value)
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        ]
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_gzip_record(
            [*headers.items(), *extra_headers], block, self._level
        )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch[start : start + 256].to_pylist()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _split_http_message(
    content_type: str | None, block: bytes
) -> tuple[bytes | None, bytes]:
    """Split an HTTP message into head (with its trailing blank line) and body. A non-HTTP block is all payload."""
    if not (content_type or "").lower().startswith("application/http"):
        return None, block
    head, separator, body = block.partition(b"\r\n\r\n")
    return head + separator, body


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
