"""Jobs that use partition pruning to read a subset of a log directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.sources.events import TASK_END, TASK_SUCCESS, read_events
from logmill.sources.home import CONTAINER_LOGS, open_logs
from logmill.sources.scope import PARTITION_COLUMNS, Scope

LISTED_APPS = (
    "application_1646092800000_0001",
    "application_1646092800000_0003",
    "application_1646179200000_0005",
    "trial[8]",
    "application_*",
)


def read_one_partition(
    spark: SparkSession,
    location: str,
    dt: str = "2022-11-09",
    hour: str = "06",
    app_id: str = "application_1646092800000_0001",
) -> DataFrame:
    """Read one application's events for a single day and hour.

    Other applications' directories are not listed, and files from other hours are not opened.
    """
    events = read_events(
        spark,
        location,
        None,
        ["job_id", "stage_id"],
        Scope(dt=dt, hour=hour, app_id=app_id),
    )
    return events.select("event", "job_id", "stage_id", *PARTITION_COLUMNS)


def read_listed_apps(
    spark: SparkSession, location: str, app_ids: Sequence[str] = LISTED_APPS
) -> DataFrame:
    """Read the text logs for ``app_ids``, matched literally, without listing other applications' directories."""
    return open_logs(spark, location, CONTAINER_LOGS).load(Scope(app_id=app_ids))


def read_cluster_apps(
    spark: SparkSession, location: str, prefix: str = "application_1646179200000_"
) -> DataFrame:
    """Count events by application and type for one cluster start time, which YARN encodes in the app ID prefix.

    The prefix is matched literally. Records that are malformed or have no event type are counted under a null
    ``event``.
    """
    events = read_events(spark, location, None, [], Scope(app_prefix=prefix))
    return events.groupBy("app_id", "event").agg(F.count("*").alias("records"))


def read_time_range(
    spark: SparkSession,
    location: str,
    from_dt: str = "2022-11-03",
    before_dt: str = "2022-11-09",
    after_hour: str = "07",
    through_hour: str = "18",
) -> DataFrame:
    """Count events by day, hour and type for the files within a date range and an hour range.

    The hour range applies to each day separately. Files are selected by modification time, so a rolling log may be
    only partially read.
    """
    dt, hour = F.col("dt"), F.col("hour")
    in_range = (
        (dt >= from_dt)
        & (dt < before_dt)
        & (hour > after_hour)
        & (hour <= through_hour)
    )
    events = read_events(spark, location, None, [], Scope(where=in_range))
    return events.groupBy("dt", "hour", "event").agg(
        F.count("*").alias("records"), F.count_distinct("app_id").alias("apps")
    )


def count_by_day(df: DataFrame) -> DataFrame:
    """Count records, tasks, files and applications per day in a log table with ``Event`` and ``file_path`` columns."""
    per_file_df = df.groupBy("dt", "app_id", "file_path").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("Event") == TASK_END).alias("tasks"),
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("records", "tasks"))
    return per_file_df.groupBy("dt").agg(
        *sum_exprs,
        F.count("*").alias("files"),
        F.count_distinct("app_id").alias("apps")
    )


def filter_mixed_predicates(
    spark: SparkSession,
    location: str,
    excluded_app: str = "application_1646092800000_0002",
    excluded_ending: str = "_1",
    night_ends_at: int = 8,
) -> DataFrame:
    """Return tasks that either did not succeed or spilled to disk at night.

    The ``app_id`` predicates prune files. The ``hour`` predicate cannot be pushed down because it is only one
    branch of an OR.
    """
    app_id = F.col("app_id")
    scope = Scope(
        app_where=(app_id != excluded_app) & ~app_id.endswith(excluded_ending)
    )
    tasks = read_events(
        spark, location, [TASK_END], ["task_id", "reason", "disk_spilled"], scope
    )
    spilled_at_night = (F.col("hour").cast("int") < night_ends_at) & (
        F.col("disk_spilled") > 0
    )
    return tasks.filter((F.col("reason") != TASK_SUCCESS) | spilled_at_night).select(
        *PARTITION_COLUMNS,
        "task_id",
        "reason",
        F.col("disk_spilled").alias("disk_bytes_spilled")
    )
