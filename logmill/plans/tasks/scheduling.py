"""Reports on stage scheduling delays and simulated core scaling."""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.times import HOUR_MS
from logmill.operators.joins import lookup_join
from logmill.operators.ordered import add_running_aggregate
from logmill.operators.ranking import exact_percentile
from logmill.operators.unions import union_all
from logmill.plans.applications.costs import QUEUE_PROPERTY
from logmill.session import register_pickle_by_value
from logmill.sources.events import (
    ENVIRONMENT_UPDATE,
    STAGE_SUBMITTED,
    TASK_END,
    TASK_START,
    filter_events,
    read_distinct_tasks,
    read_events,
)
from logmill.sources.home import EVENT_LOGS, TENANT_EVENT_LOGS, resolve_log_kinds
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

register_pickle_by_value(__name__)

CORE_COUNTS = (2, 8, 32, 128)

_SIMULATION_SCHEMA = pa.schema(
    {
        "app_id": "string",
        "cores": "int32",
        "tasks": "int64",
        "work_ms": "int64",
        "replay_ms": "int64",
    }
)
_ROWS_PER_BATCH = 10_000


def stage_launch_delays(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Measure the delay from stage submission to first task launch per queue and UTC hour, to find starved queues.

    Each launch is matched to the latest submission of its stage attempt at or before the launch time, which separates
    application attempts that reuse IDs. Submissions with no task launch count as ``unlaunched``. Percentiles are
    exact. If ``location`` is a log home, tenant event logs are included.
    """
    event_types = [STAGE_SUBMITTED, TASK_START, TASK_END, ENVIRONMENT_UPDATE]
    submission_fields = ("stage", "stage_attempt", "stage_submitted_ms")
    launch_fields = ("stage_id", "stage_attempt_id", "launch_ms")
    events = union_all(
        read_events(
            spark,
            location,
            event_types,
            [*submission_fields, *launch_fields, "spark_properties"],
            scope,
            logs=log_kind,
        )
        for log_kind in resolve_log_kinds(
            spark, location, EVENT_LOGS, TENANT_EVENT_LOGS
        )
    )
    events = materialize(
        events.withColumn("queue", F.col("spark_properties")[QUEUE_PROPERTY]).drop(
            "spark_properties"
        )
    )
    queues = (
        filter_events(events, ENVIRONMENT_UPDATE)
        .groupBy("app_id")
        .agg(F.min("queue").alias("queue"))
    )

    attempt_keys = ["app_id", "stage_id", "stage_attempt_id"]
    timestamp_ms = F.col("at")
    submissions = filter_events(events, STAGE_SUBMITTED).select(
        "app_id", *submission_fields, F.lit(True)
    )
    launches = filter_events(events, TASK_START, TASK_END).select(
        "app_id", *launch_fields, F.lit(False)
    )
    timeline = materialize(
        submissions.union(launches)
        .toDF(*attempt_keys, "at", "submits")
        .dropna()
        .groupBy("at", *attempt_keys)
        .agg(
            F.max(F.when(F.col("submits"), timestamp_ms)).alias("submitted"),
            F.bool_or(~F.col("submits")).alias("launches"),
        )
    )
    filled_timeline = add_running_aggregate(
        timeline,
        F.max,
        "submitted",
        "since",
        keys=attempt_keys,
        order=["at"],
        block=floor_to_multiple(timestamp_ms, HOUR_MS),
    )
    wait_ms = F.min(F.when(F.col("launches"), timestamp_ms - F.col("since"))).alias(
        "wait_ms"
    )
    delays = lookup_join(
        filled_timeline.dropna(subset="since")
        .groupBy("since", *attempt_keys)
        .agg(wait_ms),
        queues,
        ["app_id"],
        "left",
    )
    delays = materialize(
        delays.withColumn("hour_start_ms", floor_to_multiple(F.col("since"), HOUR_MS))
    )

    group_keys = ["queue", "hour_start_ms"]
    report = delays.groupBy(*group_keys).agg(
        F.count("*").alias("submissions"),
        F.count_if(F.col("wait_ms").isNull()).alias("unlaunched"),
        F.count_distinct("app_id").alias("apps"),
        F.sum("wait_ms").alias("total_wait_ms"),
        F.max("wait_ms").alias("max_wait_ms"),
    )
    for percent in (50, 95):
        percentiles = exact_percentile(delays, group_keys, "wait_ms", percent / 100)
        report = lookup_join(
            report,
            percentiles.selectExpr(*group_keys, f"percentile AS p{percent}_wait_ms"),
            group_keys,
            "left",
        )
    return report


def simulate_core_scaling(
    spark: SparkSession,
    location: str,
    core_counts: Sequence[int] = CORE_COUNTS,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Simulate each application's successful tasks at several core counts to find the point of diminishing returns.

    Stages are simulated independently, assigning tasks in launch order to the earliest available core. ``efficiency``
    is the simulated core utilization. A stage's simulation cannot be parallelized, but it streams the tasks and
    tracks only when each core becomes available.
    """
    tasks = read_distinct_tasks(
        spark, location, ["stage_id", "finish_ms"], scope, only_if="succeeded"
    )
    task_durations = tasks.withColumn(
        "length_ms", F.col("finish_ms") - F.col("launch_ms")
    ).filter("length_ms >= 0")
    stage_keys = ["app_id", "stage_id"]
    sorted_tasks = (
        task_durations.dropna(subset="stage_id")
        .repartition(*stage_keys)
        .sortWithinPartitions(*stage_keys, "launch_ms", "task_id")
    )
    simulations = sorted_tasks.select(*stage_keys, "length_ms").mapInArrow(
        partial(_simulate_batches, core_counts=sorted(set(core_counts))),
        "app_id STRING, cores INT, tasks BIGINT, work_ms BIGINT, replay_ms BIGINT",
    )
    return simulations.groupBy("app_id", "cores").agg(
        F.count("*").alias("stages"),
        *(F.sum(name).alias(name) for name in ("tasks", "work_ms", "replay_ms")),
        F.try_divide(
            F.sum("work_ms"), F.col("cores").cast("double") * F.sum("replay_ms")
        ).alias("efficiency"),
    )


def _simulate_batches(
    batches: Iterator[pa.RecordBatch], core_counts: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    tasks = (task for batch in batches for task in zip(*batch.to_pydict().values()))
    results = (
        (app_id, *result)
        for (app_id, _), stage_tasks in groupby(tasks, lambda task: task[:2])
        for result in _simulate_stage(
            (duration for _, _, duration in stage_tasks), core_counts
        )
    )
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_SIMULATION_SCHEMA)


def _simulate_stage(
    durations: Iterator[int], core_counts: Sequence[int]
) -> list[tuple[int, int, int, int]]:
    """Simulate one stage and return (cores, task count, total task time, stage duration) for each core count."""
    core_heaps, task_count = [[0] * cores for cores in core_counts], 0
    for task_count, duration in enumerate(durations, start=1):
        for finish_times in core_heaps:
            heapq.heapreplace(finish_times, finish_times[0] + duration)
    return [
        (len(finish_times), task_count, sum(finish_times), max(finish_times))
        for finish_times in core_heaps
    ]
