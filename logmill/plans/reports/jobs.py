"""Jobs that run the standard reports on an event log directory. Files outside ``scope`` are never opened."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from logmill.plans.reports import standard
from logmill.plans.reports.standard import (
    LARGE_STAGE_MIB,
    STAGE_LIMIT,
    TAG_PATTERN,
    TAG_PROPERTY,
    TASK_LIMIT,
    Report,
)
from logmill.sources.events import (
    TASK_END,
    event_schema,
    flatten_events,
    parse_events_once,
    read_events,
)
from logmill.sources.home import EVENT_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize


def failed_jobs(
    spark: SparkSession,
    location: str,
    limit: int | None = None,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """List every failed Spark job with the first line of its error message.

    Failures are not deduplicated, so a duplicate log file produces duplicate rows. ``limit`` keeps the first rows
    ordered by application and job.
    """
    return standard.failed_jobs(
        _read_report_events(spark, location, standard.FAILED_JOBS, scope), limit
    )


def skewed_stages(
    spark: SparkSession,
    location: str,
    limit: int = STAGE_LIMIT,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Find the stages with the highest maximum task run time. A much lower 75th percentile indicates skew.

    Each stage is aggregated across all its attempts, including both successful and failed tasks. ``p75`` (exact)
    and ``max_runtime`` are executor run times in milliseconds.
    """
    report = standard.SKEWED_STAGES
    return standard.skewed_stages(
        parse_events_once(spark, location, report.kinds, report.fields, scope), limit
    )


def slow_task_deserialization(
    spark: SparkSession,
    location: str,
    limit: int = TASK_LIMIT,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Find the tasks that took longest to deserialize.

    A high ``deserialize_time`` (in milliseconds) suggests an oversized closure or slow class loading. Nulls sort
    last.
    """
    events = _read_report_events(
        spark, location, standard.SLOW_TASK_DESERIALIZATION, scope
    )
    return standard.slow_task_deserialization(events, limit)


def tagged_apps(
    spark: SparkSession,
    location: str,
    key: str = TAG_PROPERTY,
    pattern: str = TAG_PATTERN,
    limit: int | None = None,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """List the applications whose Spark property ``key`` matches a ``LIKE`` pattern.

    By default this finds the engines launched by the Kyuubi SQL gateway. Matching is case-sensitive, and one
    matching environment update event is enough.
    """
    return standard.tagged_apps(
        _read_report_events(spark, location, standard.TAGGED_APPS, scope),
        key,
        pattern,
        limit,
    )


def skewed_stages_of_tagged_apps(
    spark: SparkSession,
    location: str,
    key: str = TAG_PROPERTY,
    pattern: str = TAG_PATTERN,
    limit: int = STAGE_LIMIT,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Find the stages with the highest maximum task run time among tagged applications.

    Equivalent to ``skewed_stages`` filtered to ``tagged_apps``, with the limit applied after filtering. A tag is
    detected only if the file that records it is in scope.
    """
    report = standard.SKEWED_STAGES_OF_TAGGED_APPS
    events = parse_events_once(spark, location, report.kinds, report.fields, scope)
    return standard.skewed_stages_of_tagged_apps(events, key, pattern, limit)


def stage_throughput(
    spark: SparkSession,
    location: str,
    least_mib: float = LARGE_STAGE_MIB,
    limit: int = STAGE_LIMIT,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Find the large stage attempts with the lowest throughput, in MiB per executor second.

    An attempt's volume is the total read and written by its successful tasks, including shuffles. Attempts below
    ``least_mib`` are excluded, since startup overhead would dominate their throughput.
    """
    return standard.stage_throughput(
        _read_report_events(spark, location, standard.STAGE_THROUGHPUT, scope),
        least_mib,
        limit,
    )


def skewed_stages_of_hour(
    spark: SparkSession,
    location: str,
    dt: str = "2022-11-08",
    hour: str = "10",
    limit: int = STAGE_LIMIT,
) -> DataFrame:
    """Report one hour's skewed stages through the SQL interface: set the session schema, then query the table."""
    table_name = f"event_logs_{uuid.uuid4().hex}"
    table = open_logs(
        spark, location, EVENT_LOGS, catalog=table_name, tableName=table_name
    )
    fields = standard.SKEWED_STAGES.fields
    with table.session_schema(event_schema(fields)):
        df = table.sql(
            f"SELECT * FROM {table_name} WHERE Event = '{TASK_END}'",
            Scope(dt=dt, hour=hour),
        )
    spark.catalog.dropTempView(table_name)
    return standard.skewed_stages(materialize(flatten_events(df, fields)), limit)


def _read_report_events(
    spark: SparkSession, location: str, report: Report, scope: Scope
) -> DataFrame:
    return read_events(spark, location, report.kinds, report.fields, scope)
