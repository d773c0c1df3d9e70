"""Root cause analysis: trace each failed job to the task that caused the failure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.times import HOUR_MS
from logmill.operators.joins import lookup_join
from logmill.operators.ordered import as_of_join
from logmill.sources.events import (
    JOB_END,
    JOB_FAILED,
    JOB_START,
    TASK_END,
    deduplicate_tasks,
    filter_events,
    read_events,
)
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

_JOB_FAILURE_KEY = ["app_id", "job_id", "failed_ms"]
# Key shared by all attempts of the same logical task.
_LOGICAL_TASK_KEY = ["stage_id", "stage_attempt_id", "task_index"]
_TASK_FIELDS = ["finish_ms", *_LOGICAL_TASK_KEY, "host", "reason", "exception_class"]


def trace_job_failures(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Identify the task that caused each job failure and count the hosts it was attempted on.

    ``failed_tasks`` counts the task attempts that failed in the job's stages between its latest start and its end.
    The last of them is reported as the root cause. Many ``tries`` on one host suggest a bad node, while failures
    across several hosts suggest a code or data problem.
    """
    job_fields = [
        "job_id",
        "submitted_ms",
        "job_stage_ids",
        "completed_ms",
        "job_result",
    ]
    fields = [*job_fields, "task_id", "launch_ms", "failed", *_TASK_FIELDS]
    events = read_events(spark, location, [JOB_START, JOB_END, TASK_END], fields, scope)
    events = materialize(events.filter((F.col("event") != TASK_END) | F.col("failed")))

    failure_events = filter_events(events, JOB_END).filter(
        F.col("job_result") == JOB_FAILED
    )
    failures = (
        failure_events.select(
            "app_id", "job_id", F.col("completed_ms").alias("failed_ms")
        )
        .dropna()
        .distinct()
    )
    start_key = ["app_id", "job_id", "submitted_ms"]
    job_starts = filter_events(events, JOB_START).dropna(subset=start_key)
    failed_runs = as_of_join(
        failures,
        job_starts.select(*start_key),
        start_key[:2],
        "failed_ms",
        "submitted_ms",
        HOUR_MS,
    )
    job_stages = (
        job_starts.select(*start_key, F.explode("job_stage_ids").alias("stage_id"))
        .dropna()
        .distinct()
    )
    stages = lookup_join(job_stages, failed_runs, start_key)

    in_job_window = F.col("finish_ms").between(
        F.col("submitted_ms"), F.col("failed_ms")
    )
    tasks = lookup_join(
        deduplicate_tasks(events, _TASK_FIELDS), stages, ["app_id", "stage_id"]
    ).filter(in_job_window)
    last_attempt = F.max(
        F.struct(
            "finish_ms",
            "task_id",
            "launch_ms",
            "stage_id",
            "host",
            "reason",
            "exception_class",
        )
    )
    logical_tasks = tasks.groupBy(*_JOB_FAILURE_KEY, *_LOGICAL_TASK_KEY).agg(
        last_attempt.alias("task"),
        F.count("*").alias("tries"),
        F.count_distinct("host").alias("hosts_tried"),
    )
    root_causes = logical_tasks.groupBy(*_JOB_FAILURE_KEY).agg(
        F.sum("tries").alias("failed_tasks"),
        F.max(F.struct("task", "tries", "hosts_tried")).alias("culprit"),
    )
    task_columns = (
        f"culprit.task.{name}"
        for name in ("stage_id", "task_id", "host", "reason", "exception_class")
    )
    result_df = lookup_join(failures, root_causes, _JOB_FAILURE_KEY, "left")
    result_df = result_df.select(
        *_JOB_FAILURE_KEY,
        "failed_tasks",
        *task_columns,
        "culprit.tries",
        "culprit.hosts_tried",
    )
    return result_df.fillna(0, ["failed_tasks", "tries", "hosts_tried"])
