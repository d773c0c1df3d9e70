"""Column expressions for splitting text into lines and parsing the header line of log4j-style records."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS

LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")
FRAME_PREFIX = "\tat "
CAUSE_PREFIX = "Caused by: "
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Timestamp at the start of a header line: ``yy/MM/dd HH:mm:ss``.
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_LOG_TIMESTAMP_PATTERN = f"[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}} {_TIME_PATTERN}"


def has_content(text: Column, blank_chars: str = " \t") -> Column:
    """Check whether the text contains any character other than ``blank_chars``."""
    return (F.ascii(text) > ord(" ")) | text.rlike(f"[^{blank_chars}]")


def extract_after_prefix(text: Column, prefix: str) -> Column:
    """Return the text after the prefix, or null if the text does not start with it."""
    return F.when(text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1)))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return F.coalesce(extract_after_prefix(text, BYTE_ORDER_MARK), text)


def split_lines(text: Column, separator: str | None = None) -> Column:
    """Split the text into an array of lines on ``separator``, or on LF, CRLF and CR by default.

    A trailing separator does not add an empty line, and an empty string yields an empty array.
    """
    if separator is None:
        separator = "\n"
        text = F.replace(
            F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
        )

    def drop_trailing_empty(lines: Column) -> Column:
        return F.slice(
            lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
        )

    # Bind the array to a lambda variable so Spark evaluates the split once rather than once per reference.
    return F.transform(
        F.array(F.split(text, re.escape(separator))), drop_trailing_empty
    )[0]


def runs_of_lines(
    text: Column, lines_per_chunk: int, separator: str | None = None
) -> Column:
    """Split the text into an array of chunks of ``lines_per_chunk`` lines each. The last chunk may be shorter."""
    line_pattern = (
        r"[^\r\n]*+(?:\r\n?|\n|\z)"
        if separator is None
        else rf"(?s:.*?)(?:{re.escape(separator)}|\z)"
    )
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)(?:{line_pattern}){{1,{lines_per_chunk}}}+"), 0
    )


def first_line(text: Column) -> Column:
    """Return the text before the first line feed."""
    return F.substring_index(text, "\n", 1)


def mask_digits(text: Column) -> Column:
    """Normalize a message by replacing each sequence of ASCII digits with a single ``#``."""
    return F.regexp_replace(text, "[0-9]+", "#")


def parse_header_time_ms(line: Column, levels: Sequence[str] = LEVELS) -> Column:
    """Parse the UTC timestamp of a ``yy/MM/dd HH:mm:ss LEVEL logger: message`` line into epoch milliseconds.

    Returns null for any other line, including one with an invalid timestamp or a level not in ``levels``, so
    it can also be used to detect header lines.
    """
    date_str = F.concat(
        F.lit("20"), F.replace(F.substring(line, 1, 8), F.lit("/"), F.lit("-"))
    )
    return F.when(
        line.rlike(f"^{_LOG_TIMESTAMP_PATTERN} (?:{'|'.join(levels)}) [^ :]+: "),
        _parse_epoch_ms(date_str, line, 10),
    )


def parse_iso_time_ms(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2025-01-02T03:04:05.678Z`` into epoch milliseconds, or return null."""
    epoch_ms = _parse_epoch_ms(F.substring(text, 1, 10), text, 12) + F.substring(
        text, 21, 3
    ).try_cast("int")
    return F.when(
        text.rlike(
            rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_TIME_PATTERN}\.[0-9]{{3}}Z\z"
        ),
        epoch_ms,
    )


def parse_header_level(line: Column) -> Column:
    """Extract the log level from a header line."""
    return F.substring_index(F.substring_index(line, " ", 3), " ", -1)


def parse_header_logger(line: Column) -> Column:
    """Extract the logger name from a header line."""
    return F.substring_index(F.substring_index(line, ": ", 1), " ", -1)


def parse_header_message(line: Column) -> Column:
    """Extract the message (everything after the logger name) from a header line."""
    return F.substr(line, F.instr(line, ": ") + 2)


def _parse_epoch_ms(date_str: Column, text: Column, time_pos: int) -> Column:
    """Combine a UTC ``yyyy-MM-dd`` date and the ``HH:mm:ss`` at ``time_pos`` in ``text`` into epoch milliseconds.

    Returns null if the date is invalid.
    """
    hour, minute, second = (
        F.substring(text, time_pos + offset, 2).try_cast("int") for offset in (0, 3, 6)
    )
    epoch_days = F.unix_date(date_str.try_cast("date")).cast("bigint")
    return (
        epoch_days * DAY_MS + hour * HOUR_MS + minute * MINUTE_MS + second * SECOND_MS
    )
