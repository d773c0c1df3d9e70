"""Anomaly detection for runs of recurring applications."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import MIB
from logmill.functions.times import SECOND_MS
from logmill.operators.joins import lookup_join
from logmill.plans.applications.runs import RUN_FIELDS, get_named_runs
from logmill.sources.events import (
    APPLICATION_END,
    APPLICATION_START,
    TASK_END,
    deduplicate_tasks,
    parse_events_once,
)
from logmill.sources.home import METRIC_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.sources.textlogs import read_header_lines
from logmill.storage.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the scale estimate, in log space. At the default threshold, an otherwise constant signal can increase
# by about 80% without being flagged.
_MIN_SCALE = 0.15
# These signals measure rare events, so smaller values have higher relative noise.
RARE_EVENT_SIGNALS = (
    "warnings",
    "errors",
    "failed_task_percent",
    "gc_percent",
    "spill_gib",
)
_MIN_SCALE_WITHOUT_EVENTS = 0.8
# Upper bound used to filter out infinity and NaN, both of which Spark orders above this value.
_MAX_FLOAT = sys.float_info.max


def detect_anomalous_runs(
    spark: SparkSession,
    location: str,
    threshold: float = 4.0,
    least_runs: int = 5,
    metric_logs: str | None = None,
    text_logs: str | None = None,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Score each run of a recurring application by its largest signal deviation from the application's baseline.

    Signals are derived from events, executor metric samples and text logs. ``metric_logs`` and ``text_logs``
    override the locations of the latter two. See :func:`score_runs` for the output columns.
    """
    task_fields = [
        "run_ms",
        "gc_ms",
        "input_bytes",
        "shuffle_write_bytes",
        "disk_spilled",
        "failed",
    ]
    kinds = [APPLICATION_START, APPLICATION_END, TASK_END]
    fields = [*RUN_FIELDS, "task_id", "launch_ms", *task_fields]
    events = parse_events_once(spark, location, kinds, fields, scope)
    samples = open_logs(spark, metric_logs or location, METRIC_LOGS).load(
        scope.applications()
    )
    log_records = read_header_lines(
        spark, text_logs or location, scope=scope.applications()
    )

    runs = get_named_runs(events).select(
        "app_id", "app_name", (F.col("duration_ms") / SECOND_MS).alias("seconds")
    )
    task_signals = (
        deduplicate_tasks(events, task_fields)
        .groupBy("app_id")
        .agg(
            F.count("*").alias("tasks"),
            F.avg(F.col("failed").cast("int") * 100).alias("failed_task_percent"),
            (F.sum("run_ms") / SECOND_MS).alias("task_seconds"),
            (F.avg("run_ms") / SECOND_MS).alias("seconds_per_task"),
            F.try_divide(F.sum("gc_ms") * 100, F.sum("run_ms")).alias("gc_percent"),
            (F.sum("input_bytes") / MIB).alias("input_mib"),
            (F.sum("shuffle_write_bytes") / MIB).alias("shuffle_mib"),
            (F.sum("disk_spilled") / MIB / 1024).alias("spill_gib"),
        )
    )
    executor_signals = samples.groupBy("app_id").agg(
        F.max("heap_mb").alias("peak_heap_mb"),
        F.avg(F.col("cpu_load") * 100).alias("cpu_percent"),
    )
    text_log_signals = log_records.groupBy("app_id").agg(
        F.count_if(F.col("level") == "WARN").alias("warnings"),
        F.count_if(F.col("level").isin("ERROR", "FATAL")).alias("errors"),
    )
    for signals in (task_signals, executor_signals, text_log_signals):
        runs = runs.join(signals, "app_id", "left")
    return score_runs(materialize(runs), threshold, least_runs)


def score_runs(
    runs: DataFrame, threshold: float = 4.0, least_runs: int = 5
) -> DataFrame:
    """Score rows of ``app_id``, ``app_name`` and numeric signal columns against runs with the same name.

    Signals are log-transformed, then centered on the median and scaled using the interquartile range, both of which
    are robust to outliers. The quantiles are approximate, so this scales to any number of runs per name.
    A signal is scored only if at least ``least_runs`` runs have it. A run with no such signal gets a null score, with
    the reason in ``unscored``.

    ``score`` is the largest absolute robust z-score. ``signal``, ``observed`` and ``typical`` describe the signal
    that produced it, and ``odd_signals`` counts the signals that score at or above ``threshold``.
    """
    observed = F.col("observed")
    signals = runs.unpivot(["app_id", "app_name"], None, "signal", "observed").filter(
        observed.between(0, _MAX_FLOAT)
    )
    observations = signals.withColumns(
        {"observed": observed.cast("double"), "level": F.log1p(observed)}
    )
    quartiles = F.percentile_approx("level", [0.25, 0.5, 0.75])
    noise_floor = F.when(
        F.col("signal").isin(*RARE_EVENT_SIGNALS),
        _MIN_SCALE_WITHOUT_EVENTS / F.exp(quartiles[1] / 2),
    )
    scale = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SCALE), noise_floor
    )
    baselines = observations.groupBy("app_name", "signal").agg(
        F.count("*").alias("runs"), quartiles[1].alias("norm"), scale.alias("spread")
    )

    has_baseline = F.col("runs") >= least_runs
    score = F.when(
        has_baseline, F.abs(F.col("level") - F.col("norm")) / F.col("spread")
    )
    score_details = F.struct(
        score.alias("score"), "signal", "observed", F.expm1("norm").alias("typical")
    )
    scored_runs = (
        lookup_join(observations, baselines, ["app_name", "signal"])
        .groupBy("app_id", "app_name")
        .agg(
            F.max("runs").alias("runs"),
            F.count_if(score >= threshold).alias("odd_signals"),
            F.max(F.when(has_baseline, score_details)).alias("oddest"),
        )
    )
    all_runs = lookup_join(
        runs.select("app_id", "app_name"), scored_runs, ["app_id", "app_name"], "left"
    )
    unscored_reason = (
        F.when(F.col("runs") == 0, "no signals")
        .when(~has_baseline, "too few runs")
        .alias("unscored")
    )
    return all_runs.fillna(0, ["runs", "odd_signals"]).select(
        "app_id",
        "app_name",
        "runs",
        (F.col("odd_signals") > 0).alias("anomalous"),
        "odd_signals",
        "oddest.*",
        unscored_reason,
    )
