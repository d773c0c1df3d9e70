"""Backfill the six standard daily reports into one table per report, partitioned by day."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import has_content
from logmill.plans.reports.standard import REPORTS, TAG_PROPERTY, Report
from logmill.sources.events import read_events
from logmill.sources.home import EVENT_LOGS, open_logs
from logmill.sources.scope import Scope
from logmill.storage.scratch import materialize
from logmill.storage.tables import StoredTable

ROW_COUNTS_TABLE = "row_counts"

_log = logging.getLogger(__name__)


def backfill_daily_reports(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    rerun_days: Sequence[str] = (),
    days_per_step: int = 31,
) -> DataFrame:
    """Backfill missing daily reports and return the row count for each day and report.

    A day's row counts are written after its reports and mark it as complete, so an interrupted backfill resumes
    with the remaining days. A day is reprocessed, overwriting only its own partitions, if it is listed in
    ``rerun_days`` or its source files have changed.
    """
    logs = open_logs(spark, location, EVENT_LOGS)
    output = logs.output_path(output, "daily_reports")
    row_counts = StoredTable(spark, f"{output}/{ROW_COUNTS_TABLE}")

    fingerprint = F.bit_xor(F.xxhash64("path", "modified_at", "size_bytes"))
    fingerprints = dict(logs.files().groupBy("dt").agg(fingerprint).collect())
    pending_days = sorted(
        dt
        for dt, digest in fingerprints.items()
        if dt in rerun_days or row_counts.progress.get(dt) != digest
    )
    _log.info("%d of %d days need their reports", len(pending_days), len(fingerprints))
    for start in range(0, len(pending_days), days_per_step):
        days = pending_days[start : start + days_per_step]
        row_counts.replace(
            _write_reports(spark, location, output, days),
            days,
            {dt: fingerprints[dt] for dt in days},
        )
    if not row_counts.exists:
        return spark.createDataFrame([], "dt STRING, report STRING, row_count BIGINT")
    return row_counts.read()


def _write_reports(
    spark: SparkSession, location: str, output: str, days: Sequence[str]
) -> DataFrame:
    """Parse the logs for ``days`` once, write all reports concurrently, and return the written row counts."""
    fields = sorted({field for report in REPORTS for field in report.fields})
    kinds = sorted({kind for report in REPORTS for kind in report.kinds})
    tag_properties = F.map_filter(
        "spark_properties", lambda key, _: key == TAG_PROPERTY
    )
    records = read_events(spark, location, kinds, fields, Scope(dt=days)).drop("hour")
    events = materialize(records.withColumn("spark_properties", tag_properties))

    def write_report(report: Report) -> DataFrame:
        table = StoredTable(spark, f"{output}/{report.name}")
        table.replace(report.build(events, per=["dt"]), days)
        return table.read(days).select(
            "dt", F.lit(report.name).alias("report"), F.lit(1).alias("rows")
        )

    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), report)
            for report in REPORTS
        ]
    report_names = F.explode(F.lit([report.name for report in REPORTS])).alias("report")
    zero_counts = _days_with_records(spark, location, days, events).select(
        "dt", report_names, F.lit(0).alias("rows")
    )
    partial_counts = reduce(
        DataFrame.union, (future.result() for future in futures), zero_counts
    )
    return partial_counts.groupBy("dt", "report").agg(F.sum("rows").alias("row_count"))


def _days_with_records(
    spark: SparkSession, location: str, days: Sequence[str], events: DataFrame
) -> DataFrame:
    """Return the days that have any records, rescanning only the days that are absent from ``events``."""
    days_with_events = events.select("dt").distinct()
    days_without_events = sorted(
        set(days) - {dt for (dt,) in days_with_events.collect()}
    )
    if not days_without_events:
        return days_with_events
    lines = open_logs(spark, location, EVENT_LOGS).lines(Scope(dt=days_without_events))
    return days_with_events.union(
        lines.filter(has_content(F.col("line"))).select("dt").distinct()
    )
