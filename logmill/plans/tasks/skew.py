"""Reports on straggler tasks, shuffle skew and memory pressure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.joins import lookup_join
from logmill.operators.ranking import exact_percentile
from logmill.sources.events import read_distinct_tasks
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

_STAGE_KEY = ("app_id", "stage_id")


def straggler_tasks(
    spark: SparkSession, location: str, factor: float = 2.0, scope: Scope = ALL_FILES
) -> DataFrame:
    """Find successful tasks, with their hosts, that ran longer than ``factor`` times their stage's 75th percentile.

    Recurring hosts indicate slow machines; otherwise the data is skewed. Only stages whose slowest task exceeds
    the threshold are joined back to their tasks.
    """
    tasks = read_distinct_tasks(
        spark, location, ["stage_id", "host", "run_ms"], scope, only_if="succeeded"
    )
    tasks = materialize(tasks.dropna(subset="stage_id"))
    stages = exact_percentile(tasks, _STAGE_KEY, "run_ms", 0.75).withColumnRenamed(
        "percentile", "p75"
    )
    skewed_stages = stages.filter(F.col("maximum") > factor * F.col("p75"))
    stragglers = lookup_join(tasks, skewed_stages, _STAGE_KEY).filter(
        F.col("run_ms") > factor * F.col("p75")
    )
    return stragglers.select(
        "app_id", "task_id", "launch_ms", "stage_id", "host", "run_ms", "p75"
    )


def shuffle_read_skew(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Compare each stage's maximum and median shuffle read size to distinguish data skew from slow hosts.

    ``skew`` is the max-to-median ratio over successful tasks, or null if the median is 0. Stages with no shuffle
    reads are excluded.
    """
    fields = ["stage_id", "remote_read_bytes", "local_read_bytes"]
    tasks = read_distinct_tasks(spark, location, fields, scope, only_if="succeeded")
    shuffle_reads = tasks.select(
        *_STAGE_KEY,
        (F.col("remote_read_bytes") + F.col("local_read_bytes")).alias("bytes"),
    )
    stages = exact_percentile(
        materialize(shuffle_reads), _STAGE_KEY, "bytes", 0.5
    ).filter(F.col("maximum") > 0)
    return stages.select(
        *_STAGE_KEY,
        F.col("count").alias("tasks"),
        F.col("percentile").alias("median_bytes"),
        F.col("maximum").alias("max_bytes"),
        F.try_divide("maximum", "percentile").alias("skew"),
    )


def stage_memory_pressure(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Report spill, peak memory and the fraction of run time spent in garbage collection for each stage attempt.

    Spill is summed across tasks in bytes, while ``peak_memory`` is the maximum of any single task. ``gc_share`` uses
    only tasks that report both GC time and run time.
    """
    fields = [
        "stage_id",
        "stage_attempt_id",
        "memory_spilled",
        "disk_spilled",
        "peak_memory",
        "gc_ms",
        "run_ms",
    ]
    gc_ms, run_ms = F.col("gc_ms"), F.col("run_ms")
    has_timings = gc_ms.isNotNull() & run_ms.isNotNull()
    by_attempt = read_distinct_tasks(spark, location, fields, scope).groupBy(
        *_STAGE_KEY, "stage_attempt_id"
    )
    return by_attempt.agg(
        F.count("*").alias("tasks"),
        F.sum("memory_spilled").alias("memory_spilled"),
        F.sum("disk_spilled").alias("disk_spilled"),
        F.max("peak_memory").alias("peak_memory"),
        F.try_divide(
            F.sum(F.when(has_timings, gc_ms)), F.sum(F.when(has_timings, run_ms))
        ).alias("gc_share"),
    )
