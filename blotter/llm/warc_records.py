"""Encode WARC records (ISO 28500) and parse them from a plain or gzipped file, reading headers before content."""

import re
import struct
import zlib
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa

_CHUNK = 1 << 16
_HEAD_CHUNK = 1024
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip member header with the "sl" (skip length) extra field that crawlers write: compressed and uncompressed size.
_GZIP_HEADER_FORMAT = "<4s6x6sII"
_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_DEFLATE_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


def encode_gzip_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member. Null headers are omitted and control characters are percent-encoded."""
    fields = [
        f"{name}: {value}"
        for name, value in [*headers, ("Content-Length", len(block))]
        if value is not None
    ]
    lines = [
        "WARC/1.1",
        *[_CONTROL_CHARS.sub(lambda match: quote(match[0]), field) for field in fields],
        "",
        "",
    ]
    record = b"".join(["\r\n".join(lines).encode(), block, b"\r\n\r\n"])
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    member_size = _HEADER_BYTES + len(body)
    return (
        struct.pack(
            _GZIP_HEADER_FORMAT,
            _DEFLATE_WITH_EXTRA,
            _SKIP_LENGTH_FIELD,
            member_size,
            len(record),
        )
        + body
    )


class RecordScanner:
    """Sequential WARC reader. For each record, call ``next_headers`` and then ``read_block`` or ``skip_block``.

    Skipping is a seek in a plain file or in a gzip member with a skip-length field. Otherwise the block must be
    decompressed in chunks to find its end. A corrupt or truncated file raises ``ValueError``.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._place = 0
        self._is_gzip = file.read_at(2, 0) == _GZIP_MAGIC
        self._window, self._window_start = b"", 0
        self._pending = bytearray()
        self._block_length = 0
        # The current gzip member's decompressor and, if known, its end offset and remaining uncompressed bytes.
        self._member = None
        self._member_end = None
        self._member_rest = 0

    def next_headers(self) -> dict[str, str] | None:
        """Return the next record's headers by lowercase name, or None at EOF. Repeated headers are comma-joined."""
        while (line := self._line()) and not line.strip():
            pass
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        headers, name = {}, None
        while (line := self._line().decode(errors="replace")).strip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
                continue
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t\r\n")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        if not line or not headers.get("content-length", "").isdecimal():
            raise ValueError("a record's headers are cut short or lack a length")
        self._block_length = int(headers["content-length"])
        return headers

    def read_block(self) -> bytes:
        """Read the current record's content block."""
        while len(self._pending) < self._block_length:
            self._require(self._block_length - len(self._pending))
        return self._take(self._block_length)

    def skip_block(self) -> None:
        """Skip the current record's content block."""
        remaining = self._block_length - len(self._take(self._block_length))
        if not self._is_gzip:
            self._place += remaining
        elif (
            remaining
            and self._member_end
            and 0 <= self._member_rest - remaining <= len(b"\r\n\r\n")
        ):
            self._place, self._member = self._member_end, None
        else:
            while remaining:
                self._require(min(remaining, _CHUNK))
                remaining -= len(self._take(remaining))
        if self._place > self._size:
            raise ValueError("a record is cut short")

    def _line(self) -> bytes:
        while (end := self._pending.find(b"\n")) < 0:
            if not self._fill(_HEAD_CHUNK):
                return self._take(len(self._pending))
        return self._take(end + 1)

    def _take(self, num_bytes: int) -> bytes:
        data = bytes(self._pending[:num_bytes])
        del self._pending[:num_bytes]
        return data

    def _require(self, max_bytes: int) -> None:
        if not self._fill(max_bytes):
            raise ValueError("a record is cut short")

    def _fill(self, max_bytes: int) -> bool:
        """Append up to ``max_bytes`` to the pending buffer. Return False at EOF."""
        if not self._is_gzip:
            data = self._peek(max_bytes)
            self._pending += data
            self._place += len(data)
            return bool(data)
        if self._member is None or self._member.eof:
            if self._place == self._size:
                return False
            self._open_member()
        compressed = self._peek(min(max_bytes + _HEAD_CHUNK, _CHUNK))
        try:
            data = self._member.decompress(compressed, max_bytes)
        except zlib.error as error:
            raise ValueError("a gzip member is damaged") from error
        if not compressed and not data and not self._member.eof:
            raise ValueError("a gzip member is cut short")
        self._place += len(compressed) - len(
            self._member.unused_data or self._member.unconsumed_tail
        )
        self._member_rest -= len(data)
        self._pending += data
        return True

    def _open_member(self) -> None:
        prefix, extra, member_size, raw_size = struct.unpack(
            _GZIP_HEADER_FORMAT, self._peek(_HEADER_BYTES).ljust(_HEADER_BYTES)
        )
        has_skip_length = (prefix, extra) == (_DEFLATE_WITH_EXTRA, _SKIP_LENGTH_FIELD)
        self._member_end, self._member_rest = (
            (self._place + member_size, raw_size) if has_skip_length else (None, 0)
        )
        self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def _peek(self, num_bytes: int) -> bytes:
        """Return the next bytes without advancing, using a read-ahead buffer to avoid small remote reads."""
        start = self._place - self._window_start
        if start + min(num_bytes, self._size - self._place) > len(self._window):
            read_size = min(max(num_bytes, 16 * _CHUNK), self._size - self._place)
            self._window, self._window_start, start = (
                self._file.read_at(read_size, self._place),
                self._place,
                0,
            )
        return self._window[start : start + num_bytes]
