"""File inventory for an event-log folder. These jobs read only file metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.paths import COMPACTED_SUFFIX, segment_number
from logmill.operators.joins import lookup_join
from logmill.operators.ordered import add_preceding_values
from logmill.sources.home import EVENT_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope

_SEGMENTS_PER_BLOCK = 65_536


def list_log_files(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Recursively list completed log files with their partition, size and modification time.

    The result contains exactly the files that other jobs read, plus empty files. ``path`` is relative to the folder.
    """
    return open_logs(spark, location, EVENT_LOGS).files(scope)


def skipped_files_audit(spark: SparkSession, location: str) -> DataFrame:
    """List the files that all jobs skip, with the reason: ``hidden``, ``in_progress`` or ``not_a_segment``.

    Check this first when an application is missing from a report. If several reasons apply, the first one in the
    order above is reported.
    """
    return open_logs(spark, location, EVENT_LOGS).skipped_files()


def rolling_log_gaps(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Find ranges of missing segments in rolling event logs, which leave an application's reports incomplete.

    Segments are expected from 1, or from the latest compacted segment, which supersedes all earlier ones.
    """
    path = F.col("path")
    segments = (
        list_log_files(spark, location, scope)
        .select(
            "app_id",
            segment_number(path).alias("number"),
            path.endswith(COMPACTED_SUFFIX).alias("compacted"),
        )
        .dropna(subset="number")
    )
    latest_compacted = (
        segments.filter("compacted")
        .groupBy("app_id")
        .agg(F.max("number").alias("base"))
    )
    segment_numbers = segments.select("app_id", "number").distinct()
    block = floor_to_multiple(F.col("number"), _SEGMENTS_PER_BLOCK)
    with_previous = add_preceding_values(
        segment_numbers,
        1,
        "number",
        "earlier",
        keys=["app_id"],
        order=["number"],
        block=block,
    )
    gaps = lookup_join(with_previous, latest_compacted, ["app_id"], "left").select(
        "app_id",
        F.greatest(F.get("earlier", 0) + 1, F.coalesce("base", F.lit(1))).alias(
            "first_missing"
        ),
        (F.col("number") - 1).alias("last_missing"),
    )
    return gaps.filter(F.col("first_missing") <= F.col("last_missing"))
