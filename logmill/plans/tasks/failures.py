"""Reports on failed and unfinished tasks, wasted task time and the hosts involved."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.times import HOUR_MS
from logmill.operators.components import connected_components
from logmill.operators.joins import lookup_join
from logmill.sources.events import (
    FETCH_FAILED,
    TASK_END,
    TASK_KEY,
    TASK_START,
    TASK_SUCCESS,
    read_distinct_tasks,
    read_events,
    task_wall_ms,
)
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize


def host_failure_rates(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Report each host's task failure rate and the fetch failures attributed to it.

    A high ``failure_rate`` across many ``apps_hit`` suggests a faulty host, while failures in a single application
    suggest a bug in its code. Hosts that were named in a fetch failure but ran no tasks are included.
    """
    tasks = read_distinct_tasks(
        spark, location, ["host", "failed", "reason", "blamed_host"], scope
    )
    blamed_host = F.when(F.col("reason") == FETCH_FAILED, F.col("blamed_host"))
    host_roles = F.array(
        F.struct(F.col("host"), F.lit(True).alias("ran")),
        F.struct(blamed_host.alias("host"), F.lit(False).alias("ran")),
    )
    ran_on_host = F.col("ran")
    failed_on_host = F.col("ran") & F.col("failed")
    by_host = (
        tasks.select("app_id", "failed", F.inline(host_roles))
        .dropna(subset="host")
        .groupBy("host")
    )
    return by_host.agg(
        F.count_if(ran_on_host).alias("tasks"),
        F.count_if(failed_on_host).alias("failed_tasks"),
        F.count_distinct(F.when(failed_on_host, F.col("app_id"))).alias("apps_hit"),
        F.count_if(~ran_on_host).alias("fetch_failures"),
        F.try_divide(F.count_if(failed_on_host), F.count_if(ran_on_host)).alias(
            "failure_rate"
        ),
    )


def wasted_task_time(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Sum the wall time of unsuccessful tasks by application and end reason.

    Time is measured from launch to finish, since failed tasks often report no metrics. ``share`` is the fraction of
    the application's total task time.
    """
    tasks = read_distinct_tasks(spark, location, ["finish_ms", "reason"], scope)
    wall_ms = task_wall_ms()
    reason_totals = tasks.groupBy("app_id", "reason").agg(
        F.count("*").alias("tasks"), F.sum(wall_ms).alias("wasted_ms")
    )
    # Window partitions stay small: one row per end reason, and Spark defines only about a dozen.
    app_total_ms = F.sum("wasted_ms").over(Window.partitionBy("app_id"))
    return reason_totals.withColumn(
        "share", F.try_divide("wasted_ms", app_total_ms)
    ).filter(F.col("reason") != TASK_SUCCESS)


def unfinished_tasks(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Find tasks with a start event but no end event, which indicates a hang or lost events.

    The end event can be in any of the application's files, so the scope should cover whole applications. Start and
    end events are matched in a single aggregation, so the logs are scanned only once.
    """
    events = read_events(
        spark,
        location,
        [TASK_START, TASK_END],
        ["task_id", "launch_ms", "stage_id", "host"],
        scope,
    )
    tasks = (
        events.dropna(subset=TASK_KEY)
        .groupBy(*TASK_KEY)
        .agg(
            F.bool_or(F.col("event") == TASK_END).alias("ended"),
            F.min("stage_id").alias("stage_id"),
            F.min("host").alias("host"),
        )
    )
    return tasks.filter(~F.col("ended")).select(
        "app_id", "task_id", "launch_ms", "stage_id", "host"
    )


def failure_incidents(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Group applications into incidents, connecting those with task failures on the same host in the same UTC hour.

    Each application gets an edge only to the lowest ``app_id`` for each host and hour. This gives the same connected
    components as connecting all pairs, with at most one edge per failure.
    """
    tasks = read_events(
        spark, location, [TASK_END], ["host", "finish_ms", "failed"], scope
    )
    failures = tasks.filter("failed").dropna(subset=["host", "finish_ms"])
    app_host_hours = materialize(
        failures.select(
            "app_id", "host", floor_to_multiple(F.col("finish_ms"), HOUR_MS).alias("at")
        ).distinct()
    )

    first_apps = app_host_hours.groupBy("host", "at").agg(
        F.min("app_id").alias("first_app")
    )
    edges = lookup_join(app_host_hours, first_apps, ["host", "at"]).select(
        "app_id", "first_app"
    )
    components = connected_components(edges).toDF("app_id", "incident")
    apps = app_host_hours.select("app_id").distinct().join(components, "app_id", "left")
    app_incidents = apps.select(
        "app_id", F.coalesce("incident", "app_id").alias("incident")
    )
    incident_sizes = components.groupBy("incident").agg(
        (F.count("*") + 1).alias("incident_apps")
    )
    return lookup_join(app_incidents, incident_sizes, ["incident"], "left").fillna(
        1, "incident_apps"
    )
