"""Heap and CPU metrics from the executors' CSV samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.times import HOUR_MS
from logmill.operators.joins import lookup_join
from logmill.operators.ordered import as_of_join
from logmill.sources.events import read_distinct_tasks
from logmill.sources.home import METRIC_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize


def executor_metrics_hourly(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Aggregate heap, CPU and idle metrics per application and UTC hour.

    The hour comes from the sample timestamp, not the file modification time. Partially malformed samples still
    contribute their valid fields; only samples without a timestamp are dropped.
    """
    samples = (
        open_logs(spark, location, METRIC_LOGS).load(scope).dropna(subset="sampled_ms")
    )
    return samples.groupBy(
        "app_id", floor_to_multiple(F.col("sampled_ms"), HOUR_MS).alias("hour_start_ms")
    ).agg(
        F.count("*").alias("samples"),
        F.count_distinct("executor_id").alias("executors"),
        F.max("heap_mb").alias("max_heap_mb"),
        F.avg("cpu_load").alias("mean_cpu_load"),
        F.count_if(F.col("active_tasks") == 0).alias("idle_samples"),
    )


def heap_before_task_failure(
    spark: SparkSession,
    location: str,
    metric_logs: str | None = None,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Join each failed task to its executor's latest heap sample as of the failure, to diagnose memory issues.

    ``metric_logs`` overrides the location of the metric samples.
    """
    tasks = read_distinct_tasks(
        spark, location, ["executor_id", "finish_ms"], scope, only_if="failed"
    )
    failures = materialize(
        tasks.select("app_id", "task_id", "launch_ms", "executor_id", "finish_ms")
    )
    samples = open_logs(spark, metric_logs or location, METRIC_LOGS).load(
        scope.applications()
    )
    heap_samples = samples.select(
        "app_id", "executor_id", "sampled_ms", "heap_mb"
    ).dropna(subset="heap_mb")
    join_keys = ["app_id", "executor_id"]
    heap_samples = lookup_join(
        heap_samples,
        materialize(failures.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    return as_of_join(
        failures,
        heap_samples,
        join_keys,
        "finish_ms",
        "sampled_ms",
        block_width=HOUR_MS,
    )
