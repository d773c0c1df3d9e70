"""Compare requested executor memory with actual usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.times import HOUR_MS
from logmill.plans.applications.costs import (
    EXECUTOR_EVENTS,
    EXECUTOR_FIELDS,
    get_executor_lifetimes,
)
from logmill.sources.events import ENVIRONMENT_UPDATE, filter_events, read_events
from logmill.sources.home import METRIC_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

MEMORY_PROPERTY = "spark.executor.memory"


def unused_executor_memory(
    spark: SparkSession,
    location: str,
    metric_logs: str | None = None,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Compute each application's unused executor memory as requested memory minus peak heap usage.

    ``unused_gib_hours`` multiplies this by total executor lifetime, and is null if the memory setting, samples or
    executor end times are missing. ``metric_logs`` overrides the location of the metric samples.
    """
    kinds = [*EXECUTOR_EVENTS, ENVIRONMENT_UPDATE]
    fields = [*EXECUTOR_FIELDS, "spark_properties"]
    events = read_events(spark, location, kinds, fields, scope)
    requested_mb = _parse_size_mib(F.col("spark_properties")[MEMORY_PROPERTY])
    events = materialize(
        events.withColumn("requested_mb", requested_mb).drop("spark_properties")
    )

    lifetime_ms = F.col("ended_ms") - F.col("added_ms")
    total_lifetime_ms = F.sum(F.when(lifetime_ms >= 0, lifetime_ms)).alias("held_ms")
    apps = (
        get_executor_lifetimes(events)
        .groupBy("app_id")
        .agg(F.count("*").alias("executors"), total_lifetime_ms)
    )
    requests = (
        filter_events(events, ENVIRONMENT_UPDATE)
        .groupBy("app_id")
        .agg(F.max("requested_mb").alias("requested_mb"))
    )
    samples = open_logs(spark, metric_logs or location, METRIC_LOGS).load(
        scope.applications()
    )
    heap_peaks = samples.groupBy("app_id").agg(F.max("heap_mb").alias("peak_heap_mb"))

    headroom_mb = F.col("requested_mb") - F.col("peak_heap_mb")
    unused_mb = F.when(headroom_mb < 0, 0).otherwise(headroom_mb)
    memory_columns = {
        "unused_mb": unused_mb,
        "unused_gib_hours": unused_mb / 1024 * F.col("held_ms") / HOUR_MS,
    }
    return (
        apps.join(requests, "app_id", "left")
        .join(heap_peaks, "app_id", "left")
        .withColumns(memory_columns)
    )


def _parse_size_mib(size: Column) -> Column:
    """Parse a size such as ``8g`` or ``512MB`` into whole MiB. Return null if it is invalid or has no unit."""
    amount, unit = (
        F.regexp_extract(size, r"(?i)\A *([0-9]{1,9})([kmgt])b? *\z", group)
        for group in (1, 2)
    )
    return F.floor(
        amount.try_cast("bigint")
        * F.pow(1024, F.instr(F.lit("kmgt"), F.lower(unit)) - 2)
    )
