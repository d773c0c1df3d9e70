"""Read Spark listener events as flat, typed columns.

Each job specifies the event kinds and fields it needs. Only those fields are included in the JSON schema, and
lines containing other events are filtered out before parsing.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from logmill.sources.home import EVENT_LOGS, LogKind, open_logs
from logmill.sources.scope import ALL_FILES, PARTITION_COLUMNS, Scope
from logmill.storage.scratch import materialize

APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
ENVIRONMENT_UPDATE = "SparkListenerEnvironmentUpdate"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_START = "SparkListenerTaskStart"
TASK_END = "SparkListenerTaskEnd"

JOB_FAILED = "JobFailed"
JOB_SUCCEEDED = "JobSucceeded"
TASK_SUCCESS = "Success"
FETCH_FAILED = "FetchFailed"
# Maps each derived boolean task field to the task end reason that makes it true.
OUTCOMES = {"succeeded": TASK_SUCCESS, "fetch_failed": FETCH_FAILED}

# Maps each column name to its data type, followed by its path in Spark's event JSON.
FIELDS = {
    "event": ("STRING", "Event"),
    "app_name": ("STRING", "App Name"),
    "user_name": ("STRING", "User"),
    "timestamp_ms": ("BIGINT", "Timestamp"),
    "spark_properties": ("MAP<STRING, STRING>", "Spark Properties"),
    "executor": ("STRING", "Executor ID"),
    "executor_host": ("STRING", "Executor Info", "Host"),
    "executor_cores": ("INT", "Executor Info", "Total Cores"),
    "execution_id": ("BIGINT", "executionId"),
    "execution_ms": ("BIGINT", "time"),
    "description": ("STRING", "description"),
    "physical_plan": ("STRING", "physicalPlanDescription"),
    "job_id": ("BIGINT", "Job ID"),
    "submitted_ms": ("BIGINT", "Submission Time"),
    "completed_ms": ("BIGINT", "Completion Time"),
    "job_stage_ids": ("ARRAY<INT>", "Stage IDs"),
    "job_execution_id": ("STRING", "Properties", "spark.sql.execution.id"),
    "job_result": ("STRING", "Job Result", "Result"),
    "job_error": ("STRING", "Job Result", "Exception", "Message"),
    "stage": ("INT", "Stage Info", "Stage ID"),
    "stage_attempt": ("INT", "Stage Info", "Stage Attempt ID"),
    "stage_parents": ("ARRAY<INT>", "Stage Info", "Parent IDs"),
    "stage_submitted_ms": ("BIGINT", "Stage Info", "Submission Time"),
    "stage_completed_ms": ("BIGINT", "Stage Info", "Completion Time"),
    "stage_id": ("INT", "Stage ID"),
    "stage_attempt_id": ("INT", "Stage Attempt ID"),
    "task_type": ("STRING", "Task Type"),
    "reason": ("STRING", "Task End Reason", "Reason"),
    "exception_class": ("STRING", "Task End Reason", "Class Name"),
    "blamed_host": ("STRING", "Task End Reason", "Block Manager Address", "Host"),
    "task_id": ("BIGINT", "Task Info", "Task ID"),
    "task_index": ("BIGINT", "Task Info", "Index"),
    "attempt": ("INT", "Task Info", "Attempt"),
    "launch_ms": ("BIGINT", "Task Info", "Launch Time"),
    "finish_ms": ("BIGINT", "Task Info", "Finish Time"),
    "executor_id": ("STRING", "Task Info", "Executor ID"),
    "host": ("STRING", "Task Info", "Host"),
    "locality": ("STRING", "Task Info", "Locality"),
    "speculative": ("BOOLEAN", "Task Info", "Speculative"),
    "failed": ("BOOLEAN", "Task Info", "Failed"),
    "deserialize_ms": ("BIGINT", "Task Metrics", "Executor Deserialize Time"),
    "run_ms": ("BIGINT", "Task Metrics", "Executor Run Time"),
    "cpu_ns": ("BIGINT", "Task Metrics", "Executor CPU Time"),
    "gc_ms": ("BIGINT", "Task Metrics", "JVM GC Time"),
    "peak_memory": ("BIGINT", "Task Metrics", "Peak Execution Memory"),
    "memory_spilled": ("BIGINT", "Task Metrics", "Memory Bytes Spilled"),
    "disk_spilled": ("BIGINT", "Task Metrics", "Disk Bytes Spilled"),
    "input_bytes": ("BIGINT", "Task Metrics", "Input Metrics", "Bytes Read"),
    "remote_read_bytes": (
        "BIGINT",
        "Task Metrics",
        "Shuffle Read Metrics",
        "Remote Bytes Read",
    ),
    "local_read_bytes": (
        "BIGINT",
        "Task Metrics",
        "Shuffle Read Metrics",
        "Local Bytes Read",
    ),
    "shuffle_write_bytes": (
        "BIGINT",
        "Task Metrics",
        "Shuffle Write Metrics",
        "Shuffle Bytes Written",
    ),
    "output_bytes": ("BIGINT", "Task Metrics", "Output Metrics", "Bytes Written"),
}

# Task IDs restart with each application attempt, so the launch time is part of the key.
# It comes first because it is the most selective column, which speeds up comparisons when Spark sorts by this key.
TASK_KEY = ("launch_ms", "task_id", "app_id")


def event_schema(fields: Sequence[str]) -> str:
    """Build a DDL schema containing only the event name and the given :data:`FIELDS`."""
    tree: dict[str, Any] = {}
    for field in ("event", *fields):
        data_type, *parents, leaf = FIELDS[field]
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = data_type

    def to_ddl(node: dict[str, Any]) -> str:
        types = {
            name: f"STRUCT<{to_ddl(child)}>" if isinstance(child, dict) else child
            for name, child in node.items()
        }
        return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())

    return to_ddl(tree)


def flatten_events(
    df: DataFrame, fields: Sequence[str], origin: Sequence[str] = PARTITION_COLUMNS
) -> DataFrame:
    """Flatten rows matching :func:`event_schema` into the ``origin`` columns, ``event`` and the given fields."""
    columns = (
        f"`{'`.`'.join(FIELDS[field][1:])}` AS {field}"
        for field in dict.fromkeys(("event", *fields))
    )
    return df.selectExpr(*origin, *columns)


def read_events(
    spark: SparkSession,
    location: str,
    kinds: Sequence[str] | None,
    fields: Sequence[str],
    scope: Scope = ALL_FILES,
    *,
    logs: LogKind = EVENT_LOGS,
    origin: Sequence[str] = PARTITION_COLUMNS,
    **options: Any,
) -> DataFrame:
    """Read events of the given kinds without deduplicating. ``None`` reads all records, including malformed ones.

    ``origin`` lists the source file columns to keep.
    """
    table = open_logs(
        spark,
        location,
        logs,
        schema=event_schema(fields),
        rewriteNumbers=True,
        **options,
    )
    records_df = table.records(
        scope, line_filter=None if kinds is None else _may_match_kinds(kinds)
    )
    events_df = flatten_events(records_df.select("record.*", *origin), fields, origin)
    return events_df if kinds is None else filter_events(events_df, *kinds)


def parse_events_once(
    spark: SparkSession,
    location: str,
    kinds: Sequence[str],
    fields: Sequence[str],
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Materialize ``app_id``, ``event`` and the given fields in a scratch table, for jobs that scan them repeatedly."""
    return materialize(
        read_events(spark, location, kinds, fields, scope).drop("dt", "hour")
    )


def filter_events(events_df: DataFrame, *kinds: str) -> DataFrame:
    """Return only the events of the given kinds."""
    return events_df.filter(F.col("event").isin(*kinds))


def field_if_kind(kind: str, field: str) -> Column:
    """Return the field for events of the given kind, and null otherwise."""
    return F.when(F.col("event") == kind, F.col(field))


def task_wall_ms() -> Column:
    """Return a task's wall-clock duration, or 0 if it is unknown or negative because of a clock adjustment."""
    return F.greatest(F.col("finish_ms") - F.col("launch_ms"), F.lit(0))


def deduplicate_tasks(events_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per ended task, removing duplicates caused by copied logs and repeated events.

    Conflicting duplicates are resolved deterministically, even across stage retries. Spark falls back to a
    sort-based aggregation if any field is a string, and uses a hash aggregation otherwise.
    """
    grouped_tasks = filter_events(events_df, TASK_END).groupBy(*TASK_KEY)
    if all(
        isinstance(events_df.schema[name].dataType, NumericType | BooleanType)
        for name in fields
    ):
        # xxhash64 skips nulls, so also hash a null indicator for each field.
        row_hash = F.xxhash64(*fields, *map(F.isnull, fields))
        return grouped_tasks.agg(
            *(F.min_by(name, row_hash).alias(name) for name in fields)
        )
    return grouped_tasks.agg(F.min(F.struct(*fields)).alias("task")).select(
        *TASK_KEY, "task.*"
    )


def read_distinct_tasks(
    spark: SparkSession,
    location: str,
    fields: Sequence[str],
    scope: Scope = ALL_FILES,
    only_if: str | None = None,
) -> DataFrame:
    """Read tasks with their key and the given fields or :data:`OUTCOMES`, then apply :func:`deduplicate_tasks`.

    ``only_if`` names a boolean field or outcome to filter on. The filter is applied before the shuffle.
    """
    required_fields = [*fields, *filter(None, [only_if])]
    source_fields = [
        "task_id",
        "launch_ms",
        *("reason" if name in OUTCOMES else name for name in required_fields),
    ]
    outcomes = {
        name: F.col("reason") == OUTCOMES[name]
        for name in required_fields
        if name in OUTCOMES
    }
    tasks_df = read_events(
        spark, location, [TASK_END], source_fields, scope
    ).withColumns(outcomes)
    return deduplicate_tasks(tasks_df.filter(only_if) if only_if else tasks_df, fields)


def _may_match_kinds(kinds: Sequence[str]) -> Column:
    """Build a pre-filter that only rejects lines that clearly start with another event name in Spark's format.

    Most lines are task start or end events, so those prefixes are checked first.
    """
    line, prefix = F.col("line"), '{"Event":"'
    predicate = F.when(~line.startswith(prefix), True)
    for kind in dict.fromkeys((TASK_END, TASK_START, *kinds)):
        predicate = predicate.when(line.startswith(f'{prefix}{kind}"'), kind in kinds)
    name_has_escapes = F.substring_index(line, '"', 4).contains("\\")
    return predicate.otherwise(name_has_escapes)
