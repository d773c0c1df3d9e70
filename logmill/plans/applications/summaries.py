"""Application and job summaries that tolerate out-of-order and duplicate events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import first_line, mask_digits
from logmill.sources.events import (
    APPLICATION_END,
    APPLICATION_START,
    JOB_END,
    JOB_FAILED,
    JOB_START,
    JOB_SUCCEEDED,
    TASK_END,
    field_if_kind,
    read_events,
)
from logmill.sources.scope import ALL_FILES, Scope


def application_summary(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Summarize each application: name, user, duration, and total and failed job and task counts.

    The first aggregation reduces the events to one row per job, task and application, which deduplicates them and
    avoids skew from large applications. Names remain grouping keys until the rows are counted, because taking the
    minimum of a string makes Spark fall back to a sort-based aggregation.
    """
    fields = [
        "app_name",
        "user_name",
        "timestamp_ms",
        "job_id",
        "job_result",
        "task_id",
        "launch_ms",
        "failed",
    ]
    events = read_events(spark, location, None, fields, scope).dropna(subset="event")
    jobs_and_tasks = events.groupBy(
        field_if_kind(TASK_END, "launch_ms"),
        field_if_kind(TASK_END, "task_id"),
        F.when(F.col("event").isin(JOB_START, JOB_END), F.col("job_id")).alias(
            "job_id"
        ),
        (F.col("event") == TASK_END).alias("is_task"),
        field_if_kind(APPLICATION_START, "app_name").alias("app_name"),
        field_if_kind(APPLICATION_START, "user_name").alias("user_name"),
        "app_id",
    ).agg(
        F.min(field_if_kind(APPLICATION_START, "timestamp_ms")).alias("start_ms"),
        F.max(field_if_kind(APPLICATION_END, "timestamp_ms")).alias("end_ms"),
        F.bool_or(_has_job_result(JOB_FAILED)).alias("job_failed"),
        F.bool_and(field_if_kind(TASK_END, "failed")).alias("task_failed"),
    )
    lifetime_aggs = [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
    ]
    partial_counts = jobs_and_tasks.groupBy("app_id", "app_name", "user_name").agg(
        *lifetime_aggs,
        F.count("job_id").alias("jobs"),
        F.count(F.when(F.col("job_failed"), F.col("job_id"))).alias("failed_jobs"),
        F.count_if("is_task").alias("tasks"),
        F.count_if("task_failed").alias("failed_tasks"),
    )
    return partial_counts.groupBy("app_id").agg(
        F.min("app_name").alias("app_name"),
        F.min("user_name").alias("user_name"),
        *lifetime_aggs,
        (F.max("end_ms") - F.min("start_ms")).alias("duration_ms"),
        *(
            F.sum(name).alias(name)
            for name in ("jobs", "failed_jobs", "tasks", "failed_tasks")
        ),
    )


def job_durations(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Return each job's duration and status by matching its start and end events across files.

    ``status`` is ``failed`` if any end event reports failure, otherwise ``succeeded`` if any reports success, and
    otherwise ``unfinished``. Jobs with a missing start or end event are included with a null duration.
    """
    fields = ["job_id", "submitted_ms", "completed_ms", "job_result"]
    events = read_events(spark, location, [JOB_START, JOB_END], fields, scope).dropna(
        subset="job_id"
    )
    submitted = F.min(field_if_kind(JOB_START, "submitted_ms"))
    completed = F.max(field_if_kind(JOB_END, "completed_ms"))
    status = (
        F.when(F.bool_or(_has_job_result(JOB_FAILED)), "failed")
        .when(F.bool_or(_has_job_result(JOB_SUCCEEDED)), "succeeded")
        .otherwise("unfinished")
    )
    return events.groupBy("app_id", "job_id").agg(
        submitted.alias("submitted_ms"),
        completed.alias("completed_ms"),
        (completed - submitted).alias("duration_ms"),
        status.alias("status"),
    )


def job_failure_causes(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Group failed jobs by the normalized first line of their error message to find the most common causes.

    Numbers are masked with ``#`` so that errors differing only in IDs are grouped together. Each ``cause`` includes
    distinct job and application counts and the times of its first and last occurrence.
    """
    job_ends = read_events(
        spark,
        location,
        [JOB_END],
        ["job_id", "job_result", "job_error", "completed_ms"],
        scope,
    )
    failures = job_ends.filter(_has_job_result(JOB_FAILED)).dropna(subset="job_id")
    cause = mask_digits(F.substring_index(first_line(F.col("job_error")), "\r", 1))
    return failures.groupBy(cause.alias("cause")).agg(
        F.count_distinct("app_id", "job_id").alias("jobs"),
        F.count_distinct("app_id").alias("apps"),
        F.min("completed_ms").alias("first_ms"),
        F.max("completed_ms").alias("last_ms"),
    )


def _has_job_result(result: str) -> Column:
    return field_if_kind(JOB_END, "job_result") == result
