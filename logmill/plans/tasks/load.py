"""Reports on cluster task concurrency, task run times and stage critical paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.times import HOUR_MS, MINUTE_MS
from logmill.operators.longest_paths import longest_paths
from logmill.operators.ordered import sweep_intervals
from logmill.sources.events import (
    STAGE_COMPLETED,
    TASK_END,
    read_distinct_tasks,
    read_events,
)
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize


def peak_concurrent_tasks(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Find the cluster's peak task concurrency per UTC hour, measured at task launch times.

    Launches and finishes are netted per millisecond, and running totals are computed in parallel over one-minute
    blocks. Each block has at most 60,000 rows, and only the per-minute totals need a global sort.
    """
    tasks = read_distinct_tasks(spark, location, ["finish_ms"], scope)
    timestamp_ms = F.col("at")
    launches = sweep_intervals(
        tasks, "launch_ms", "finish_ms", keys=[], block_width=MINUTE_MS
    ).filter(F.col("started") > 0)
    return launches.groupBy(
        floor_to_multiple(timestamp_ms, HOUR_MS).alias("hour_start_ms")
    ).agg(
        F.sum("started").alias("launched"),
        F.max("open").alias("peak_tasks"),
        F.max_by(timestamp_ms, F.struct("open", -timestamp_ms)).alias("peak_ms"),
    )


def approx_run_time_percentiles(
    spark: SparkSession,
    location: str,
    rank_error: float = 0.001,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Estimate daily run-time percentiles per task type using fixed-size, mergeable sketches.

    Each estimate is an observed run time with a relative rank error of at most ``rank_error``. The count and the
    maximum are exact.
    """
    tasks = read_events(
        spark, location, [TASK_END], ["task_type", "run_ms"], scope
    ).dropna(subset="run_ms")
    percents = (50, 75, 99)
    estimates = F.percentile_approx(
        "run_ms", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return tasks.groupBy("dt", "task_type").agg(
        F.count("*").alias("tasks"),
        *(
            estimates[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
        F.max("run_ms").alias("max_runtime"),
    )


def stage_critical_path(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Find the critical path to each stage: the longest chain of dependent stages, which cannot run in parallel.

    ``path_ms`` is the path's duration, including the stage itself; follow ``critical_parent`` to trace it back.
    ``depth`` is the maximum number of stages on any path to the stage. Retried stages use their longest attempt,
    and parents that never completed are ignored.
    """
    fields = ["stage", "stage_parents", "stage_submitted_ms", "stage_completed_ms"]
    events = materialize(
        read_events(spark, location, [STAGE_COMPLETED], fields, scope).dropna(
            subset="stage"
        )
    )
    duration_ms = F.greatest(
        F.col("stage_completed_ms") - F.col("stage_submitted_ms"), F.lit(0)
    )
    stages = events.groupBy("app_id", "stage").agg(F.max(duration_ms))
    return longest_paths(
        stages, events.select("app_id", "stage", F.explode("stage_parents"))
    ).selectExpr(
        "graph AS app_id",
        "int(node) AS stage_id",
        "weight AS duration_ms",
        "length AS path_ms",
        "int(depth) AS depth",
        "int(best_parent) AS critical_parent",
    )
