"""Tests for line splitting and log header parsing. All log text is synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from logmill.functions import text
from tests.support.files import parse_utc

SHORT_TEXTS = [
    "".join(chars) for length in range(6) for chars in product("a\r\n|", repeat=length)
]


def reference_split_lines(content, separator):
    lines = re.split(re.escape(separator) if separator else "\r\n|\r|\n", content)
    return lines if lines[-1] else lines[:-1]


@pytest.mark.parametrize("separator", [None, "\n", "||"])
def test_direct_and_chunked_line_splitting_match_reference(frame, separator):
    content = F.col("content")
    chunked = F.transform(
        text.runs_of_lines(content, 2, separator),
        lambda chunk: text.split_lines(chunk, separator),
    )
    df = frame([(sample,) for sample in SHORT_TEXTS], "content STRING")
    for raw_text, lines, chunks in df.select(
        content, text.split_lines(content, separator), chunked
    ).collect():
        assert lines == reference_split_lines(raw_text, separator)
        assert chunks == [lines[start : start + 2] for start in range(0, len(lines), 2)]


def test_parses_header_time_level_logger_and_message(frame):
    line = F.col("line")
    columns = (
        text.parse_header_time_ms(line),
        text.parse_header_level(line),
        text.parse_header_logger(line),
        text.parse_header_message(line),
    )
    parsed = (
        frame([("24/02/29 23:59:58 WARN a.B$1:  x: ERROR y ",)], "line STRING")
        .select(*columns)
        .first()
    )
    assert parsed == (
        parse_utc("2024-02-29 23:59:58").timestamp() * 1000,
        "WARN",
        "a.B$1",
        " x: ERROR y ",
    )


def test_malformed_headers_have_null_timestamp(frame):
    malformed_headers = [
        "23/02/29 10:00:00 INFO a: no such day",
        "23/13/01 10:00:00 INFO a: no such month",
        "23/01/01 24:00:00 INFO a: no such hour",
        "23/01/01 10:00:00 NOTICE a: no such level",
        "23/01/01 10:00:00 INFO : no logger",
        "23/01/01 10:00:00 INFO a b: a space in the logger",
        " 23/01/01 10:00:00 INFO a: indented",
        "",
    ]
    lines = frame([(line,) for line in malformed_headers], "line STRING")
    assert (
        lines.filter(text.parse_header_time_ms(F.col("line")).isNotNull()).collect()
        == []
    )
