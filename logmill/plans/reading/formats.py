"""Readers for each log format. Every row includes its file's ``dt``, ``hour`` and ``app_id`` partition columns."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.paths import has_suffix
from logmill.sources.events import event_schema
from logmill.sources.home import (
    AGGREGATED_LOGS,
    CONTAINER_LOGS,
    EVENT_LOGS,
    METRIC_LOGS,
    PACKED_EVENT_LOGS,
    RUN_REPORTS,
    SERVICE_LOGS,
    open_logs,
)
from logmill.sources.options import DEFAULT_TABLE_NAME
from logmill.sources.scope import ALL_FILES, PARTITION_COLUMNS, Scope

RUN_REPORT_SCHEMA = "step STRING, status STRING, rows_written BIGINT"

_JOB_EVENT_SCHEMA = event_schema(["job_id"])
_JOB_EVENT_COLUMNS = ("event", "job_id", *PARTITION_COLUMNS)


def event_log_table(
    spark: SparkSession,
    location: str,
    name: str = DEFAULT_TABLE_NAME,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Register the event logs as a read-only SQL table with ``Event`` and ``Job ID`` columns, and return all rows.

    Every non-blank line produces a row. Lines that are not complete JSON objects have nulls in both columns, so
    malformed records still appear in counts.
    """
    table = open_logs(
        spark, location, EVENT_LOGS, schema=_JOB_EVENT_SCHEMA, tableName=name
    )
    return table.register(scope).toDF(*_JOB_EVENT_COLUMNS)


def read_json_logs(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read JSON Lines logs without a schema, returning each record's ``value`` field."""
    return open_logs(spark, location, SERVICE_LOGS).load(scope)


def read_json_documents(
    spark: SparkSession,
    location: str,
    schema: str = RUN_REPORT_SCHEMA,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Read one JSON document per file, returning a row per object, or one row of nulls if it is malformed."""
    return open_logs(spark, location, RUN_REPORTS, schema=schema).load(scope)


def read_csv_logs(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read the executor CSV metrics with their declared schema. Values that fail to parse become null."""
    return open_logs(spark, location, METRIC_LOGS).load(scope)


def read_csv_default_schema(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read CSV without a schema or header, returning the first field of every line."""
    return open_logs(spark, location, METRIC_LOGS, schema="", header=False).load(scope)


def read_text_logs(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read text logs as one row per line."""
    return open_logs(spark, location, CONTAINER_LOGS).load(scope)


def read_whole_text_files(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read each text log as a single row by overriding the table's ``wholetext`` option for this read."""
    return open_logs(spark, location, CONTAINER_LOGS, wholetext=False).load(
        scope, wholetext=True
    )


def read_with_reader_options(
    spark: SparkSession,
    location: str,
    line_separator: str = "\n",
    scope: Scope = ALL_FILES,
    **read_options: Any
) -> DataFrame:
    """Read text logs with per-read options. With LF as the only line separator, a progress bar stays in one row."""
    return open_logs(spark, location, CONTAINER_LOGS).load(
        scope, lineSep=line_separator, **read_options
    )


def read_tfile_logs(
    spark: SparkSession,
    location: str,
    skip_corrupt: bool = True,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Read aggregated logs (Hadoop TFiles) as one row per entry.

    An entry's ``value`` is usually a container's entire log, including line breaks. Keys are not returned. A
    truncated file is missing its index and yields no entries.
    """
    entries = open_logs(spark, location, AGGREGATED_LOGS).records(
        scope, ignoreCorruptFiles=skip_corrupt
    )
    return entries.select("record.value", "path", *PARTITION_COLUMNS)


def read_zstd_event_logs(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read Zstandard-compressed event logs, which contain one frame per flush."""
    return _read_packed_events(spark, location, _filter_by_suffix(scope, ".zstd"))


def read_lz4_snappy_event_logs(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read the event logs in Spark's own LZ4 and Snappy framing, which its file sources cannot decode."""
    return _read_packed_events(
        spark, location, _filter_by_suffix(scope, ".lz4", ".snappy")
    )


def read_gzip_bzip2_logs(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read the gzip and bzip2 logs as lines of text."""
    return open_logs(spark, location, PACKED_EVENT_LOGS, fileFormat="text").load(
        _filter_by_suffix(scope, ".gz", ".bz2")
    )


def _read_packed_events(spark: SparkSession, location: str, scope: Scope) -> DataFrame:
    return (
        open_logs(spark, location, PACKED_EVENT_LOGS, schema=_JOB_EVENT_SCHEMA)
        .load(scope)
        .toDF(*_JOB_EVENT_COLUMNS)
    )


def _filter_by_suffix(scope: Scope, *suffixes: str) -> Scope:
    return scope.narrowed(has_suffix(F.col("path"), *suffixes))
