"""The logical partitions of an event-log folder: its distinct days, hours and applications."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import has_content
from logmill.operators.unions import labelled_union
from logmill.sources.home import EVENT_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, PARTITION_COLUMNS, Scope

TIME_ZONES = ("UTC", "Asia/Shanghai", "+8:00", "America/Los_Angeles")
PARTITION_SPECS = {
    "by_hour": {"hour": "10"},
    "by_day_and_hour": {"dt": "2022-11-08", "hour": "10"},
    "by_app": {"app_id": "application_1646092800000_0003"},
}


def show_partitions(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """List partitions in sorted order, using only file metadata.

    An application has a partition for every hour in which one of its files was last modified, even if that file is
    empty.
    """
    return open_logs(spark, location, EVENT_LOGS).partitions(scope)


def show_partitions_matching(
    spark: SparkSession,
    location: str,
    specs: Mapping[str, Mapping[str, str | None]] = PARTITION_SPECS,
) -> DataFrame:
    """List the partitions matching each named partial partition spec, such as one hour of every day.

    A spec gives exact values for a subset of ``dt``, ``hour`` and ``app_id``. A partition that matches multiple specs
    appears once per ``spec``.
    """
    logs = open_logs(spark, location, EVENT_LOGS)
    matches = {
        name: logs.partitions(Scope.of_spec(spec), ordered=False)
        for name, spec in specs.items()
    }
    return labelled_union("spec", matches)


def partition_sizes(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Return the file count and stored bytes per partition, for retention and small-file checks."""
    files = open_logs(spark, location, EVENT_LOGS).files(scope)
    return files.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )


def partitions_by_time_zone(
    spark: SparkSession,
    location: str,
    zones: Sequence[str] = TIME_ZONES,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Count files per partition in each time zone. The scope's days and hours are also interpreted in that zone.

    This shows which partitions to query from another time zone. The hour that repeats when daylight saving time ends
    maps to a single partition.
    """
    logs = open_logs(spark, location, EVENT_LOGS)
    files = labelled_union(
        "zone", {zone: logs.files(scope, partitionTimeZone=zone) for zone in zones}
    )
    return files.groupBy("zone", *PARTITION_COLUMNS).agg(F.count("*").alias("files"))


def partitions_with_rows(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """List partitions with at least one record. Any non-blank line counts as a record, so no parsing is needed."""
    lines = open_logs(spark, location, EVENT_LOGS).lines(scope)
    return (
        lines.filter(has_content(F.col("line"))).select(*PARTITION_COLUMNS).distinct()
    )
