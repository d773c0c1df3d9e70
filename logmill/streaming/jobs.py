"""Streaming monitoring jobs.

Each call processes the files that have arrived since the last call with the same ``output`` and returns the stored
result, so a scheduler can rerun it as often as needed. Read options such as ``maxBytesPerTrigger`` limit the size
of a micro-batch. Without an ``output``, the result lasts only for the lifetime of the application.
"""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.text import first_line
from logmill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, window_starts
from logmill.operators.joins import lookup_join
from logmill.sources.events import (
    JOB_END,
    JOB_FAILED,
    JOB_START,
    TASK_END,
    field_if_kind,
)
from logmill.sources.home import CONTAINER_LOGS, EVENT_LOGS, open_logs
from logmill.sources.scope import PARTITION_COLUMNS
from logmill.sources.textlogs import read_header_lines
from logmill.storage.filesystem import FileSystem, escape_glob
from logmill.storage.partitioning import (
    APP_BUCKETS,
    BY_DAY,
    Partitioning,
    by_application,
)
from logmill.storage.tables import StoredTable
from logmill.streaming.feeds import Feed, create_event_feed
from logmill.streaming.folding import merge_into_table


def stream_failed_jobs(
    spark: SparkSession, location: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Append one alert per failed job to ``<output>/alerts``, no matter how late a duplicate log arrives.

    Each batch appends only the alerts missing from the table, so replaying a batch after a restart is idempotent.
    """
    output = open_logs(spark, location, EVENT_LOGS).output_path(output, "failed_jobs")
    fields = ["job_id", "completed_ms", "job_result", "job_error"]
    alert_feed = create_event_feed(
        spark, location, [JOB_END], fields, output, **options
    ).shaped(_as_alerts)
    path = f"{output}/alerts"
    empty_alerts = alert_feed.no_rows()

    def read_alerts(session: SparkSession) -> DataFrame:
        return session.read.schema(empty_alerts.schema).parquet(
            *[escape_glob(path)] * FileSystem(spark, path).exists()
        )

    def append_new_alerts(batch: DataFrame, _: int) -> None:
        lookup_join(
            batch.distinct(),
            read_alerts(batch.sparkSession),
            batch.columns,
            "left_anti",
        ).write.parquet(path, "append")

    alert_feed.catch_up(append_new_alerts, output)
    return read_alerts(spark)


def stream_task_windows(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    length_ms: int = HOUR_MS,
    slide_ms: int = 15 * MINUTE_MS,
    **options: Any,
) -> DataFrame:
    """Incrementally aggregate the cluster's task count, failures and run time over sliding windows of finish time.

    A task is counted in every window that contains its finish time. Past windows are updated no matter how late
    the log arrives.
    """
    output = open_logs(spark, location, EVENT_LOGS).output_path(output, "task_windows")
    task_feed = create_event_feed(
        spark,
        location,
        [TASK_END],
        ["finish_ms", "failed", "run_ms"],
        output,
        **options,
    )
    columns = (
        F.explode(window_starts(F.col("finish_ms"), length_ms, slide_ms)).alias(
            "window_start_ms"
        ),
        F.lit(1).alias("tasks"),
        F.when(F.col("failed"), 1).otherwise(0).alias("failed_tasks"),
        "run_ms",
        F.col("run_ms").alias("max_runtime"),
    )
    windowed_feed = task_feed.shaped(lambda batch: batch.select(*columns))
    by_day = Partitioning(
        "day_start_ms", floor_to_multiple(F.col("window_start_ms"), DAY_MS)
    )
    return merge_into_table(windowed_feed, _sum_windows, output, by_day).read()


def stream_job_status(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    buckets: int = APP_BUCKETS,
    **options: Any,
) -> DataFrame:
    """Maintain counts of open, ended and failed jobs per application in ``<output>/status``.

    Job state is monotonic, so start and end events may arrive out of order and more than once.
    """
    output = open_logs(spark, location, EVENT_LOGS).output_path(output, "job_status")
    fields = ["job_id", "submitted_ms", "job_result"]
    updates = create_event_feed(
        spark, location, [JOB_START, JOB_END], fields, output, **options
    ).shaped(_as_job_updates)
    status_table = StoredTable(spark, f"{output}/status", by_application(buckets))
    status_table.derive_from(
        merge_into_table(updates, _merge_jobs, output, by_application(buckets)),
        _count_jobs,
    )
    return status_table.read()


def stream_error_bursts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    gap_ms: int = MINUTE_MS,
    buckets: int = APP_BUCKETS,
    **options: Any,
) -> DataFrame:
    """Sessionize each application's errors into bursts separated by gaps longer than ``gap_ms``.

    A late-arriving line may extend a stored burst or merge two of them.
    """
    output = open_logs(spark, location, CONTAINER_LOGS).output_path(
        output, "error_bursts"
    )
    errors = read_header_lines(spark, location, ["ERROR"], streaming=True, **options)
    spans = errors.selectExpr(
        "app_id", "logged_ms AS first_ms", "logged_ms AS last_ms", "1 AS error_lines"
    )
    return merge_into_table(
        Feed(spans),
        partial(_merge_bursts, gap_ms=gap_ms),
        output,
        by_application(buckets),
    ).read()


def stream_partition_inventory(
    spark: SparkSession, location: str, output: str | None = None, **options: Any
) -> DataFrame:
    """Maintain each partition's file count, size and last modification time, so readers need not list the directory.

    A late-arriving file is added to the partition for its modification time. Files that are later deleted remain in
    the counts. Spark's file streams skip empty files, so a live directory is listed in full instead and compared with
    the previously seen files, which are tracked in ``<output>/files``.
    """
    logs = open_logs(spark, location, EVENT_LOGS, streaming=True, **options)
    files = logs.files()
    output = logs.output_path(output, "partition_inventory")
    if files.isStreaming:
        return merge_into_table(
            Feed(_as_partition_stats(files)), _sum_partitions, output, BY_DAY
        ).read()
    seen_files = StoredTable(spark, f"{output}/files")
    inventory = StoredTable(spark, f"{output}/table")
    seen_files.merge(
        (
            files.join(seen_files.read(), "path", "left_anti")
            if seen_files.exists
            else files
        ),
        lambda df: df,
    )
    inventory.derive_from(
        seen_files, lambda df: _sum_partitions(_as_partition_stats(df))
    )
    return inventory.read()


def _as_alerts(ends: DataFrame) -> DataFrame:
    failures = ends.filter(F.col("job_result") == JOB_FAILED)
    return failures.select(
        "app_id",
        "job_id",
        "completed_ms",
        first_line(F.col("job_error")).alias("error_message"),
    )


def _as_job_updates(events: DataFrame) -> DataFrame:
    return events.dropna(subset="job_id").select(
        "app_id",
        "job_id",
        field_if_kind(JOB_START, "submitted_ms").alias("submitted_ms"),
        (F.col("event") == JOB_END).alias("ended"),
        field_if_kind(JOB_END, "job_result").eqNullSafe(JOB_FAILED).alias("failed"),
    )


def _as_partition_stats(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        *PARTITION_COLUMNS,
        "1 AS files",
        "size_bytes AS bytes",
        "modified_at AS last_modified",
    )


def _sum_windows(windows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("tasks", "failed_tasks", "run_ms"))
    return windows.groupBy("window_start_ms").agg(
        *sums, F.max("max_runtime").alias("max_runtime")
    )


def _merge_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("app_id", "job_id").agg(
        F.min("submitted_ms").alias("submitted_ms"),
        F.bool_or("ended").alias("ended"),
        F.bool_or("failed").alias("failed"),
    )


def _count_jobs(jobs: DataFrame) -> DataFrame:
    is_open = ~F.col("ended")
    return jobs.groupBy("app_id").agg(
        F.count_if(is_open).alias("open_jobs"),
        F.count_if("ended").alias("ended_jobs"),
        F.count_if("failed").alias("failed_jobs"),
        F.min(F.when(is_open, F.col("submitted_ms"))).alias("oldest_open_ms"),
    )


def _merge_bursts(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each application's spans that are at most ``gap_ms`` apart into bursts.

    Spans starting in the same ``gap_ms`` time slot always belong to the same burst and are pre-aggregated. The window
    function then sees at most one row per slot of an application's lifetime, regardless of log volume.
    """
    agg_exprs = [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("error_lines").alias("error_lines"),
    ]
    slots = spans.groupBy(
        "app_id", floor_to_multiple(F.col("first_ms"), gap_ms).alias("slot")
    ).agg(*agg_exprs)
    app_window = Window.partitionBy("app_id").orderBy("first_ms")
    idle_ms = F.col("first_ms") - F.max("last_ms").over(
        app_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = slots.withColumn("starts", idle_ms > gap_ms).withColumn(
        "burst", F.count_if("starts").over(app_window)
    )
    return sessionized.groupBy("app_id", "burst").agg(*agg_exprs).drop("burst")


def _sum_partitions(partitions: DataFrame) -> DataFrame:
    return partitions.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("files").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max("last_modified").alias("last_modified"),
    )
