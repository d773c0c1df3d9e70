"""Compare runs of recurring applications with earlier runs that have the same application name.

A single name can account for much of a cluster's workload, so runs are sorted in hourly blocks to avoid skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple, percentile_of_sorted
from logmill.functions.times import HOUR_MS
from logmill.operators.joins import lookup_join
from logmill.operators.ordered import add_preceding_values
from logmill.sources.events import (
    APPLICATION_END,
    APPLICATION_START,
    ENVIRONMENT_UPDATE,
    field_if_kind,
    filter_events,
    parse_events_once,
    read_events,
)
from logmill.sources.scope import ALL_FILES, Scope

RUN_FIELDS = ("app_name", "timestamp_ms")


def get_named_runs(events: DataFrame) -> DataFrame:
    """Return applications with a known ``app_name`` and ``start_ms``, plus ``duration_ms`` if they finished."""
    start_ms = F.min(field_if_kind(APPLICATION_START, "timestamp_ms"))
    events_by_app = filter_events(events, APPLICATION_START, APPLICATION_END).groupBy(
        "app_id"
    )
    return events_by_app.agg(
        F.min(field_if_kind(APPLICATION_START, "app_name")).alias("app_name"),
        start_ms.alias("start_ms"),
        (F.max(field_if_kind(APPLICATION_END, "timestamp_ms")) - start_ms).alias(
            "duration_ms"
        ),
    ).dropna(subset=["app_name", "start_ms"])


def run_time_regressions(
    spark: SparkSession, location: str, recent_runs: int = 5, scope: Scope = ALL_FILES
) -> DataFrame:
    """Compare each finished run's duration with the median of the preceding runs with the same name.

    ``baseline_ms`` is the median duration of up to ``recent_runs`` preceding runs, and ``slowdown`` is the ratio of
    the duration to that baseline. Both are null for the first run of each name.
    """
    events = read_events(
        spark, location, [APPLICATION_START, APPLICATION_END], RUN_FIELDS, scope
    )
    runs = _with_previous_runs(
        get_named_runs(events).filter(F.col("duration_ms") >= 0),
        recent_runs,
        "duration_ms",
    )
    baseline = percentile_of_sorted(F.sort_array("earlier"), 0.5)
    return runs.select(
        "app_id",
        "app_name",
        "duration_ms",
        baseline.alias("baseline_ms"),
        F.try_divide("duration_ms", baseline).alias("slowdown"),
    )


def property_changes_between_runs(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Return the Spark properties added, removed or changed since the previous run with the same name.

    Multiple values for a property within one run are sorted and joined with ``|``.
    """
    kinds = [APPLICATION_START, ENVIRONMENT_UPDATE]
    fields = [*RUN_FIELDS, "spark_properties"]
    events = parse_events_once(spark, location, kinds, fields, scope)
    setting = F.array_join(F.sort_array(F.collect_set("value")), "|")
    settings = (
        _extract_property_values(events)
        .groupBy("app_id", "property")
        .agg(setting.alias("setting"))
    )
    runs = get_named_runs(events).join(
        _extract_property_values(events).select("app_id").distinct(), "app_id"
    )
    run_pairs = _with_previous_runs(runs, 1, "app_id").select(
        F.col("app_id").alias("run"),
        "app_name",
        F.explode("earlier").alias("previous_app_id"),
    )

    exploded_pairs = run_pairs.withColumn(
        "app_id", F.explode(F.array("run", "previous_app_id"))
    )
    is_current_run = F.col("app_id") == F.col("run")
    comparison = (
        lookup_join(settings, exploded_pairs, ["app_id"])
        .groupBy("run", "property", "app_name", "previous_app_id")
        .agg(
            F.max(F.when(~is_current_run, F.col("setting"))).alias("old_value"),
            F.max(F.when(is_current_run, F.col("setting"))).alias("new_value"),
        )
    )
    return comparison.filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    ).withColumnRenamed("run", "app_id")


def spark_property_usage(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Count applications per Spark property value, with their share of all applications that set the property.

    Values are compared as strings, so variants such as ``8g`` and ``8G`` are reported separately. An application
    that changed a property at runtime is counted under each value.
    """
    events = read_events(
        spark, location, [ENVIRONMENT_UPDATE], ["spark_properties"], scope
    )
    entries = _extract_property_values(events).distinct()
    per_value = entries.groupBy("property", "value").agg(F.count("*").alias("apps"))
    # Count per application first so that Spark reuses the shuffle from distinct() instead of rescanning the logs.
    per_app = entries.groupBy("property", "app_id").agg(F.count("*").alias("values"))
    per_property = per_app.groupBy("property").agg(
        F.count_if(F.col("values") > 0).alias("all_apps")
    )
    share = F.col("apps") / F.col("all_apps")
    return lookup_join(per_value, per_property, ["property"]).select(
        "property", "value", "apps", share.alias("share")
    )


def _extract_property_values(events: DataFrame) -> DataFrame:
    entries = F.explode("spark_properties").alias("property", "value")
    return (
        filter_events(events, ENVIRONMENT_UPDATE)
        .select("app_id", entries)
        .dropna(subset="value")
    )


def _with_previous_runs(runs: DataFrame, count: int, column: str) -> DataFrame:
    hour = floor_to_multiple(F.col("start_ms"), HOUR_MS)
    return add_preceding_values(
        runs,
        count,
        column,
        "earlier",
        keys=["app_name"],
        order=["start_ms", "app_id"],
        block=hour,
    )
