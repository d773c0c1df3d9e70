"""Parses well-formed JSON lines in the task that decoded them, so only the parsed fields are passed downstream.

Arrow's reader only receives lines that it parses identically to Spark. All other lines are passed as raw text to
Spark's parser, which alone determines whether a record is malformed, truncated or has a type mismatch.
"""

from collections.abc import Sequence
from contextlib import suppress
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from logmill.sources.options import Options
from logmill.sources.parsing import with_corrupt_record_field

_SUPPORTED_TYPES = (StringType(), LongType(), IntegerType(), BooleanType())
# These options do not affect how a short, well-formed line is parsed.
_COMPATIBLE_OPTIONS = {
    "mode",
    "columnnameofcorruptrecord",
    "ignorecorruptfiles",
    "ignoremissingfiles",
    "maxstringlen",
}

# Arrow accepts more spellings of NaN and Infinity than Spark does, and it treats a NUL byte as end of input.
_PARSER_MISMATCH_PATTERNS = ("NaN", "Inf[^a-df-hj-z]", r"\x00")
# Spark rejects field names over 50,000 characters, numbers over 1,000 digits and nesting over 1,000 levels deep.
_LONGEST_LINE = 50_000
_LONG_LINE = 1_000
_MOST_LEVELS = 1_000
_LONG_NUMBER_PATTERN = r"\d{100}"

# One bad line fails its whole block, so a failed block is bisected until it is small enough to fall back to Spark.
_LARGEST_BLOCK, _SMALLEST_BLOCK = 2048, 64


def can_parse(options: Options, schema: StructType) -> bool:
    """Return whether :func:`parse_texts` produces the same records as Spark for these options and schema."""
    return (
        options.file_format == "json"
        and {name.lower() for name in options.parser_options} <= _COMPATIBLE_OPTIONS
        and int(options.get("maxStringLen", _LONGEST_LINE)) >= _LONGEST_LINE
        and with_corrupt_record_field(schema, options) != schema
        and _is_supported_type(schema)
    )


def parse_texts(texts: Sequence[bytes], record: pa.StructType) -> pa.ListArray:
    """Parse each text into ordered chunks of parsed ``records`` followed by unparsed ``lines`` for Spark to handle.

    The last field of ``record`` is the corrupt record field, so it is always null.
    """
    texts = [_normalize_line_endings(text) for text in texts]
    data = b"".join(texts)
    offsets = np.append(0, np.fromiter(map(len, BytesIO(data)), np.int64).cumsum())
    lines = _to_binary_array(data, offsets)

    is_compatible = _is_arrow_compatible(
        lines, _to_binary_array(data, offsets[[0, -1]])
    )
    candidates = lines.filter(is_compatible)
    blocks = (
        candidates.slice(start, _LARGEST_BLOCK)
        for start in range(0, len(candidates), _LARGEST_BLOCK)
    )
    records = pa.concat_arrays(
        [pa.nulls(0, record), *(_parse_records(block, record) for block in blocks)]
    )
    is_parsed = is_compatible.copy()
    is_parsed[is_compatible] = np.asarray(records.is_valid())
    unparsed_lines = pc.replace_substring(lines.filter(~is_parsed), b"\n", b"").cast(
        pa.binary()
    )
    text_starts = np.searchsorted(offsets, np.cumsum([0, *map(len, texts)]))
    return _group_into_chunks(
        records.drop_null(), unparsed_lines, is_parsed, text_starts
    )


def _group_into_chunks(
    records: pa.Array, lines: pa.Array, is_parsed: np.ndarray, text_starts: np.ndarray
) -> pa.ListArray:
    parsed_starts = np.flatnonzero(is_parsed[1:] & ~is_parsed[:-1]) + 1
    bounds = np.unique(
        np.concatenate(
            [text_starts, parsed_starts, np.arange(0, len(is_parsed), _LARGEST_BLOCK)]
        )
    )
    record_offsets = np.append(0, is_parsed.cumsum())[bounds]
    fields = pa.ListArray.from_arrays(
        record_offsets, records
    ), pa.ListArray.from_arrays(bounds - record_offsets, lines)
    chunks = pa.StructArray.from_arrays(fields, ["records", "lines"])
    return pa.ListArray.from_arrays(np.searchsorted(bounds, text_starts), chunks)


def _is_supported_type(data_type: DataType) -> bool:
    if not isinstance(data_type, StructType):
        return data_type in _SUPPORTED_TYPES
    has_distinct_names = 0 < len(set(data_type.names)) == len(data_type)
    return has_distinct_names and all(
        field.nullable and _is_supported_type(field.dataType) for field in data_type
    )


def _normalize_line_endings(text: bytes) -> bytes:
    if b"\r" in text:
        text = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    return text if not text or text.endswith(b"\n") else text + b"\n"


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _is_arrow_compatible(lines: pa.Array, full_text: pa.Array) -> np.ndarray:
    """Return a mask of the lines that are safe for Arrow. Each is enclosed in braces, so no object can span lines."""
    lengths = np.asarray(pc.binary_length(lines))
    is_safe = np.asarray(
        pc.and_(pc.starts_with(lines, "{"), pc.ends_with(lines, "}\n"))
    ) & (lengths <= _LONGEST_LINE)
    for pattern in _PARSER_MISMATCH_PATTERNS:
        if pc.match_substring_regex(full_text, pattern).true_count:
            is_safe &= ~np.asarray(pc.match_substring_regex(lines, pattern))
    is_long = is_safe & (lengths > _LONG_LINE)
    long_lines = lines.filter(is_long)
    may_exceed_depth = (
        sum(np.asarray(pc.count_substring(long_lines, bracket)) for bracket in "[{")
        >= _MOST_LEVELS
    )
    is_safe[is_long] = ~may_exceed_depth & ~np.asarray(
        pc.match_substring_regex(long_lines, _LONG_NUMBER_PATTERN)
    )
    return is_safe


def _parse_records(lines: pa.Array, record: pa.StructType) -> pa.StructArray:
    """Parse one record per line, returning null for and near any line that is not one object matching the schema."""
    _, offsets, data = lines.buffers()
    start, end = np.frombuffer(offsets, np.int64, len(lines) + 1, 8 * lines.offset)[
        [0, -1]
    ]
    read_options = json.ReadOptions(use_threads=False, block_size=end - start)
    *fields, corrupt_field = record
    parse_options = json.ParseOptions(
        explicit_schema=pa.schema(fields), unexpected_field_behavior="ignore"
    )
    with suppress(pa.ArrowInvalid):
        table = json.read_json(
            pa.BufferReader(data[start:end]), read_options, parse_options
        )
        table.validate(full=True)
        if len(table) == len(lines):
            return (
                table.append_column(
                    corrupt_field, pa.nulls(len(table), corrupt_field.type)
                )
                .to_struct_array()
                .combine_chunks()
            )
    if len(lines) <= _SMALLEST_BLOCK:
        return pa.nulls(len(lines), record)
    mid = len(lines) // 2
    return pa.concat_arrays(
        [_parse_records(lines[:mid], record), _parse_records(lines[mid:], record)]
    )
