"""Calendar arithmetic that gives the same answer in every session time zone.

Formatting a timestamp renders it in the session's zone, which shifts the hour around that zone's clock
changes. Everything here therefore works on epoch numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def utc_date(epoch_ms: Column) -> Column:
    """The UTC date of an instant in epoch milliseconds."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).try_cast("int"))


def local_day(instant: Column, zone: str) -> Column:
    """The zone's date at a timestamp, as ``yyyy-MM-dd``."""
    return utc_date(_local_time_ms(instant, zone)).cast("string")


def local_hour(instant: Column, zone: str) -> Column:
    """The zone's hour of the day at a timestamp, as ``HH``."""
    hour = F.floor(F.pmod(_local_time_ms(instant, zone), F.lit(DAY_MS)) / HOUR_MS)
    return F.lpad(hour.cast("string"), 2, "0")


def in_padded_date_range(instant: Column, days: Sequence[str]) -> Column:
    """A plain range, such as Parquet can skip row groups by, that covers the ``yyyy-MM-dd`` days in every zone."""
    numbers = F.array(
        *(F.unix_date(F.lit(day).try_cast("date")).cast("bigint") for day in days)
    )
    earliest = (F.array_min(numbers) - 1) * DAY_MS
    latest = (F.array_max(numbers) + 2) * DAY_MS
    return instant.between(F.timestamp_millis(earliest), F.timestamp_millis(latest))


def window_starts(epoch_ms: Column, length_ms: int, slide_ms: int) -> Column:
    """The starts of the sliding windows that hold an instant, even one too far off to be a timestamp."""
    if not 0 < slide_ms <= length_ms:
        raise ValueError(
            f"Windows of {length_ms} ms cannot start every {slide_ms} ms without losing rows"
        )
    first = floor_to_multiple(epoch_ms - length_ms, slide_ms) + slide_ms
    last = floor_to_multiple(epoch_ms, slide_ms)
    return F.sequence(first, last, F.lit(slide_ms))


def _local_time_ms(instant: Column, zone: str) -> Column:
    return F.unix_millis(F.from_utc_timestamp(instant, zone))
