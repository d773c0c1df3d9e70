"""Cluster usage and cost attribution by SQL execution, executor, application and user.

Tasks are always aggregated before joining, so no join processes one row per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import parse_strict_integer
from logmill.functions.times import MINUTE_MS, utc_date
from logmill.operators.joins import lookup_join
from logmill.operators.ordered import sweep_intervals
from logmill.sources.events import (
    APPLICATION_END,
    APPLICATION_START,
    ENVIRONMENT_UPDATE,
    EXECUTOR_ADDED,
    EXECUTOR_REMOVED,
    JOB_START,
    SQL_END,
    SQL_START,
    TASK_END,
    deduplicate_tasks,
    field_if_kind,
    filter_events,
    parse_events_once,
    read_events,
    task_wall_ms,
)
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

QUEUE_PROPERTY = "spark.yarn.queue"
EXECUTOR_EVENTS = (EXECUTOR_ADDED, EXECUTOR_REMOVED, APPLICATION_END)
EXECUTOR_FIELDS = ("timestamp_ms", "executor", "executor_host", "executor_cores")


def sql_execution_costs(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Attribute task time and input bytes to SQL executions, through their jobs and stages.

    A stage shared by several jobs is attributed to the first one to avoid double-counting tasks.
    """
    task_fields = ["stage_id", "run_ms", "input_bytes"]
    fields = [
        "execution_id",
        "execution_ms",
        "description",
        "job_id",
        "job_stage_ids",
        "job_execution_id",
    ]
    event_types = [SQL_START, SQL_END, JOB_START, TASK_END]
    events = parse_events_once(
        spark,
        location,
        event_types,
        [*fields, "task_id", "launch_ms", *task_fields],
        scope,
    )

    duration_ms = F.max(field_if_kind(SQL_END, "execution_ms")) - F.min(
        field_if_kind(SQL_START, "execution_ms")
    )
    executions = (
        filter_events(events, SQL_START, SQL_END)
        .dropna(subset="execution_id")
        .groupBy("app_id", "execution_id")
        .agg(
            F.bool_or(F.col("event") == SQL_START).alias("started"),
            F.min(field_if_kind(SQL_START, "description")).alias("description"),
            duration_ms.alias("duration_ms"),
        )
        .filter("started")
        .drop("started")
    )
    job_starts = filter_events(events, JOB_START).dropna(subset="job_id")
    jobs = job_starts.groupBy("app_id", "job_id").agg(
        F.min(parse_strict_integer(F.col("job_execution_id"))).alias("execution_id")
    )
    job_stages = job_starts.select(
        "app_id", F.explode("job_stage_ids").alias("stage_id"), "job_id"
    )
    tasks = deduplicate_tasks(events, task_fields).select(
        "app_id", *task_fields, F.lit(1).alias("tasks")
    )

    totals = [F.sum(name).alias(name) for name in ("tasks", "run_ms", "input_bytes")]
    per_stage = (
        tasks.unionByName(job_stages, allowMissingColumns=True)
        .dropna(subset="stage_id")
        .groupBy("app_id", "stage_id")
        .agg(F.min("job_id").alias("job_id"), *totals)
    )
    per_job = jobs.join(
        per_stage.groupBy("app_id", "job_id").agg(*totals), ["app_id", "job_id"], "left"
    )
    per_execution = per_job.groupBy("app_id", "execution_id").agg(
        F.count("*").alias("jobs"), *totals
    )
    costs = executions.join(per_execution, ["app_id", "execution_id"], "left")
    return costs.fillna(0, ["jobs", "tasks", "run_ms", "input_bytes"])


def executor_utilization(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Compare each executor's busy time with its allocated core time, up to its removal or else the application's end.

    A low ``utilization`` means that cores were reserved but not used. It is null if the executor's end time is
    unknown, and it can exceed 1 under clock skew or when several attempts of an application share executor ids.
    """
    task_fields = ["executor_id", "finish_ms"]
    fields = [*EXECUTOR_FIELDS, "task_id", "launch_ms", *task_fields]
    events = parse_events_once(
        spark, location, [*EXECUTOR_EVENTS, TASK_END], fields, scope
    )
    tasks = deduplicate_tasks(events, task_fields)
    busy_time = tasks.groupBy("app_id", "executor_id").agg(
        F.sum(task_wall_ms()).alias("busy_ms")
    )

    executors = (
        get_executor_lifetimes(events)
        .join(busy_time, ["app_id", "executor_id"], "left")
        .fillna(0, "busy_ms")
    )
    allocated_core_ms = F.col("cores").cast("double") * (
        F.col("ended_ms") - F.col("added_ms")
    )
    return executors.withColumn(
        "utilization",
        F.when(allocated_core_ms > 0, F.col("busy_ms") / allocated_core_ms),
    )


def get_executor_lifetimes(events: DataFrame) -> DataFrame:
    """Return each added executor's ``host``, ``cores``, ``added_ms`` and ``ended_ms`` (removal, or else app end)."""
    executors = (
        filter_events(events, EXECUTOR_ADDED, EXECUTOR_REMOVED)
        .dropna(subset="executor")
        .groupBy("app_id", F.col("executor").alias("executor_id"))
        .agg(
            F.bool_or(F.col("event") == EXECUTOR_ADDED).alias("added"),
            F.min(field_if_kind(EXECUTOR_ADDED, "executor_host")).alias("host"),
            F.min(field_if_kind(EXECUTOR_ADDED, "executor_cores")).alias("cores"),
            F.min(field_if_kind(EXECUTOR_ADDED, "timestamp_ms")).alias("added_ms"),
            F.max(field_if_kind(EXECUTOR_REMOVED, "timestamp_ms")).alias("removed_ms"),
        )
        .filter("added")
    )
    app_ends = (
        filter_events(events, APPLICATION_END)
        .groupBy("app_id")
        .agg(F.max("timestamp_ms").alias("app_end_ms"))
    )
    return lookup_join(executors, app_ends, ["app_id"], "left").select(
        "app_id",
        "executor_id",
        "host",
        "cores",
        "added_ms",
        F.coalesce("removed_ms", "app_end_ms").alias("ended_ms"),
    )


def application_idle_time(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Measure how long each finished application had no running tasks. Adding executors cannot reduce this time.

    A busy interval starts when the number of running tasks rises from zero and ends when it returns to zero. Summing
    the end times and subtracting the start times gives the total busy time without having to pair them.
    """
    event_types = [APPLICATION_START, APPLICATION_END, TASK_END]
    fields = ["timestamp_ms", "launch_ms", "finish_ms"]
    events = parse_events_once(spark, location, event_types, fields, scope)
    start_ms = F.min(field_if_kind(APPLICATION_START, "timestamp_ms"))
    end_ms = F.max(field_if_kind(APPLICATION_END, "timestamp_ms"))
    lifetimes = (
        filter_events(events, APPLICATION_START, APPLICATION_END)
        .groupBy("app_id")
        .agg(start_ms.alias("start_ms"), (end_ms - start_ms).alias("duration_ms"))
        .filter(F.col("duration_ms") > 0)
    )

    concurrency = sweep_intervals(
        filter_events(events, TASK_END),
        "launch_ms",
        "finish_ms",
        ["app_id"],
        block_width=MINUTE_MS,
    )
    sign = F.when(F.col("open") == 0, 1).when(F.col("open") == F.col("change"), -1)
    boundaries = lookup_join(
        concurrency.withColumn("sign", sign).dropna(subset="sign"),
        lifetimes,
        ["app_id"],
    )
    elapsed_ms = F.least(
        F.greatest(F.col("at") - F.col("start_ms"), F.lit(0)), "duration_ms"
    )
    busy_time = boundaries.groupBy("app_id").agg(
        F.sum(F.col("sign") * elapsed_ms).alias("busy_ms")
    )

    idle_ms = F.col("duration_ms") - F.coalesce("busy_ms", F.lit(0))
    return lifetimes.join(busy_time, "app_id", "left").select(
        "app_id",
        "duration_ms",
        idle_ms.alias("idle_ms"),
        (idle_ms / F.col("duration_ms")).alias("idle_share"),
    )


def daily_usage_by_user(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Aggregate executor time and input bytes by user, queue and the UTC date on which each task finished.

    Every task is counted once, including failed tasks. An unknown date, user or queue is grouped under null, so
    the rows add up to the cluster total.
    """
    task_fields = ["finish_ms", "run_ms", "cpu_ns", "input_bytes"]
    fields = ["user_name", "spark_properties", "task_id", "launch_ms", *task_fields]
    events = read_events(
        spark,
        location,
        [APPLICATION_START, ENVIRONMENT_UPDATE, TASK_END],
        fields,
        scope,
    )
    events = materialize(
        events.withColumn("queue", F.col("spark_properties")[QUEUE_PROPERTY]).drop(
            "spark_properties"
        )
    )

    owners = (
        filter_events(events, APPLICATION_START, ENVIRONMENT_UPDATE)
        .groupBy("app_id")
        .agg(
            F.min(field_if_kind(APPLICATION_START, "user_name")).alias("user_name"),
            F.min(field_if_kind(ENVIRONMENT_UPDATE, "queue")).alias("queue"),
        )
    )
    # Sum as double: a large cluster's daily CPU time in nanoseconds would overflow a long.
    cpu_ns = F.sum(F.col("cpu_ns").cast("double")).alias("cpu_ns")
    per_app = (
        deduplicate_tasks(events, task_fields)
        .groupBy("app_id", utc_date(F.col("finish_ms")).alias("finish_date"))
        .agg(
            F.count("*").alias("tasks"),
            F.sum("run_ms").alias("run_ms"),
            cpu_ns,
            F.sum("input_bytes").alias("bytes"),
        )
    )
    grouped_usage = lookup_join(per_app, owners, ["app_id"], "left").groupBy(
        "finish_date", "user_name", "queue"
    )
    return grouped_usage.agg(
        F.count("*").alias("apps"),
        F.sum("tasks").alias("tasks"),
        F.sum("run_ms").alias("run_ms"),
        (F.sum("cpu_ns") / 1e9).alias("cpu_seconds"),
        F.sum("bytes").alias("input_bytes"),
    )
