"""Reports on log volume, error signatures and frequent stack frames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.text import FRAME_PREFIX, extract_after_prefix, mask_digits
from logmill.functions.times import HOUR_MS
from logmill.sources.home import CONTAINER_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.sources.textlogs import read_header_lines

# 2^14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def log_level_counts(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Count log records and distinct files by application, level and the hour of the record's timestamp.

    Only header lines are counted, which excludes stack traces and progress bars. Lines with an invalid timestamp
    are also excluded.
    """
    hour = floor_to_multiple(F.col("logged_ms"), HOUR_MS).alias("hour_start_ms")
    groups = read_header_lines(spark, location, scope=scope).groupBy(
        "app_id", hour, "level"
    )
    return groups.agg(
        F.count("*").alias("line_count"), F.count_distinct("path").alias("files")
    )


def error_signatures(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Group warnings and errors by message signature, with line and application counts and first and last seen times.

    A ``signature`` is the message with each number replaced by ``#``. A recent ``first_ms`` with many ``apps``
    indicates a new cluster-wide problem.
    """
    lines = read_header_lines(spark, location, ["WARN", "ERROR", "FATAL"], scope)
    return lines.groupBy(
        "level", "logger", mask_digits(F.col("message")).alias("signature")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("app_id").alias("apps"),
        F.min("logged_ms").alias("first_ms"),
        F.max("logged_ms").alias("last_ms"),
    )


def approx_distinct_messages(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Estimate the number of distinct messages and applications per day and log level.

    Many lines with few distinct messages suggest that something is stuck in a loop. ``line_count`` is exact; the
    distinct counts come from fixed-size HyperLogLog sketches with a standard error below one percent.
    """
    groups = read_header_lines(spark, location, scope=scope).groupBy("dt", "level")
    return groups.agg(
        F.count("*").alias("line_count"),
        _estimate_distinct("message").alias("messages"),
        _estimate_distinct("app_id").alias("apps"),
    )


def frequent_stack_frames(
    spark: SparkSession,
    location: str,
    least_share: float = 0.01,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Return exact counts for the code locations that account for at least ``least_share`` of all stack frames.

    Frames are partially aggregated before the shuffle, so hot keys do not cause skew. The result has at most
    ``1 / least_share`` rows.
    """
    lines = open_logs(spark, location, CONTAINER_LOGS).lines(scope)
    frames = lines.select(
        extract_after_prefix(F.col("line"), FRAME_PREFIX).alias("frame")
    ).dropna()
    frame_counts = frames.groupBy("frame").agg(F.count("*").alias("occurrences"))
    total_frames = frame_counts.agg(F.sum("occurrences")).scalar()
    return frame_counts.filter(F.col("occurrences") / total_frames >= least_share)


def _estimate_distinct(column: str) -> Column:
    """Estimate a distinct count with HyperLogLog, hashing values first because the sketch skips empty strings."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K))
