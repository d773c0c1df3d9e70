"""Reports on stage retries and speculative execution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.sources.events import read_distinct_tasks, task_wall_ms
from logmill.sources.scope import ALL_FILES, Scope


def stage_retries(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Report retried stages with their fetch failures and the task time spent on retries.

    ``retries`` is the highest stage attempt number among the stage's tasks. ``retry_ms`` is the task wall time of
    all attempts after the first, and ``share`` is its fraction of the stage's total task time.
    """
    fields = ["stage_id", "stage_attempt_id", "finish_ms", "fetch_failed"]
    tasks = read_distinct_tasks(spark, location, fields, scope).dropna(
        subset="stage_id"
    )
    is_retry = F.col("stage_attempt_id") > 0
    retry_ms = F.sum(F.when(is_retry, task_wall_ms()))
    stages = tasks.groupBy("app_id", "stage_id").agg(
        F.max("stage_attempt_id").alias("retries"),
        F.count_if("fetch_failed").alias("fetch_failures"),
        F.count_if(is_retry).alias("retry_tasks"),
        retry_ms.alias("retry_ms"),
        F.try_divide(retry_ms, F.sum(task_wall_ms())).alias("share"),
    )
    return stages.filter(F.col("retries") > 0)


def speculation_outcomes(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Report the number, successes and cost of speculative tasks per application.

    ``copies_won`` counts successful speculative tasks. ``copy_ms`` is the wall time of all speculative tasks, and
    ``share`` is its fraction of the application's task time. Applications without speculative tasks are excluded.
    """
    tasks = read_distinct_tasks(
        spark, location, ["speculative", "finish_ms", "succeeded"], scope
    )
    is_speculative = F.col("speculative")
    speculative_ms = F.sum(F.when(is_speculative, task_wall_ms()))
    apps = tasks.groupBy("app_id").agg(
        F.count_if(is_speculative).alias("copies"),
        F.count_if(is_speculative & F.col("succeeded")).alias("copies_won"),
        speculative_ms.alias("copy_ms"),
        F.try_divide(speculative_ms, F.sum(task_wall_ms())).alias("share"),
    )
    return apps.filter(F.col("copies") > 0)
