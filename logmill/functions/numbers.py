"""Numeric column expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1024 * 1024


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def parse_strict_integer(text: Column) -> Column:
    """Parse an integer, or return null. Unlike a plain cast, this rejects whitespace and control characters."""
    return F.regexp_extract(text, r"^-?[0-9]+\z", 0).try_cast("bigint")


def percentile_of_sorted(values: Column, fraction: float) -> Column:
    """Return the linearly interpolated percentile of an ascending array, or null if the array is empty."""
    position = (F.size(values) - 1) * fraction
    lower, upper = (
        F.get(values, round_func(position).cast("int")).cast("double")
        for round_func in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
