"""Encode and parse WARC (ISO 28500) records, either uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_MAGIC_BYTES = 10
_STEP_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 23


def encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, optionally compressing it with gzip."""
    record = b"".join(
        (
            encode_header("WARC/1.1", {**fields, "Content-Length": len(block)}),
            block,
            BLANK_LINE,
        )
    )
    return zlib.compress(record, 1, _GZIP_WINDOW) if compress else record


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, colon, value in lines if colon}


class ArchiveRange:
    """Reader for the records that start within a byte range of an archive. Records may extend past the range."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._held = file.read_at(min(stop + _STEP_BYTES, self._size) - start, start)
        self._is_compressed = bool(_GZIP_MAGIC.match(self._read(0, _MAGIC_BYTES)))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each candidate record. Payloads can cause false positives."""
        magic, find_end = (
            (_GZIP_MAGIC, self._member_end)
            if self._is_compressed
            else (_VERSION_LINE, self._record_end)
        )
        for match in magic.finditer(self._held):
            offset = self._start + match.start()
            if offset < self._stop and (end_offset := find_end(offset)):
                yield offset, end_offset

    def records(
        self, offset: int, end_offset: int
    ) -> Iterator[tuple[dict[str, str], bytes]]:
        """Yield the fields and content block of each record between two offsets. A gzip member may contain several."""
        raw = self._read(offset, end_offset - offset)
        content = zlib.decompress(raw, _GZIP_WINDOW) if self._is_compressed else raw
        position = 0
        while position < len(content):
            block_start = content.index(BLANK_LINE, position) + len(BLANK_LINE)
            fields = parse_fields(content[position:block_start])
            block_end = block_start + int(fields["content-length"])
            yield fields, content[block_start:block_end]
            position = block_end + len(BLANK_LINE)

    def _record_end(self, offset: int) -> int | None:
        size = _STEP_BYTES
        while (header_end := (header := self._read(offset, size)).find(BLANK_LINE)) < 0:
            if len(header) < size or size >= _MAX_HEADER_BYTES:
                return None
            size *= 4
        if not (length_match := _CONTENT_LENGTH.search(header, 0, header_end + 2)):
            return None
        block_end = offset + header_end + len(BLANK_LINE) + int(length_match[1])
        return (
            block_end + len(BLANK_LINE)
            if self._read(block_end, len(BLANK_LINE)) == BLANK_LINE
            else None
        )

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        prefix = b""
        while not decompressor.eof:
            if not (chunk := self._read(offset, _STEP_BYTES)):
                return None
            try:
                prefix = (prefix + decompressor.decompress(chunk))[:_MAGIC_BYTES]
            except zlib.error:
                return None
            offset += len(chunk)
        return (
            offset - len(decompressor.unused_data)
            if _VERSION_LINE.match(prefix)
            else None
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if self._start <= offset and offset + size <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + size]
        return self._file.read_at(size, offset) if size > 0 else b""
