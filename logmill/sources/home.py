"""Define the log kinds that a cluster produces and resolve their locations.

Every job takes a *location*: either a single log folder or a *log home*. A log home is a folder
that contains each log kind under its standard name, as a live folder (``container_logs/``) or as a snapshot
(``container_logs.parquet``).

The session config ``spark.logmill.<option>`` sets a read option for all logs, and
``spark.logmill.<kind>.<option>`` overrides it for one kind, such as ``event_logs``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from logmill.session import get_conf_by_prefix
from logmill.sources.folder import LogFolder
from logmill.sources.options import Options
from logmill.sources.snapshots import FileSnapshot, LineSnapshot
from logmill.sources.store import LogStore
from logmill.sources.table import LogTable
from logmill.sources.watched import WatchedFolder
from logmill.storage.filesystem import FileSystem

OPTIONS_PREFIX = "spark.logmill."


@dataclass(frozen=True)
class LogKind:
    """A log kind's folder and snapshot names within a log home, and its default read options."""

    folder: str
    snapshot: str
    options: Mapping[str, Any]
    binary: bool = False
    listing: str | None = None


METRIC_SCHEMA = "sampled_ms BIGINT, executor_id STRING, host STRING, heap_mb INT, cpu_load DOUBLE, active_tasks INT, note STRING"

# Logged query plans can exceed the JSON parser's default maximum string length.
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": 2**31 - 1}

EVENT_LOGS = LogKind(
    "event_logs",
    "event_log_lines.parquet",
    _UNLIMITED_STRING_OPTIONS,
    listing="event_log_files.parquet",
)
PACKED_EVENT_LOGS = LogKind(
    "packed_event_logs",
    "packed_event_logs.parquet",
    {**_UNLIMITED_STRING_OPTIONS, "ignoreCorruptFiles": True},
    binary=True,
)
CONTAINER_LOGS = LogKind(
    "container_logs", "container_logs.parquet", {"fileFormat": "text"}
)
AGGREGATED_LOGS = LogKind(
    "aggregated_logs",
    "aggregated_logs.parquet",
    {"fileFormat": "tfile", "ignoreCorruptFiles": True},
    binary=True,
)
METRIC_LOGS = LogKind(
    "metric_logs",
    "metric_logs.parquet",
    {"fileFormat": "csv", "schema": METRIC_SCHEMA, "header": True, "escape": '"'},
)
SERVICE_LOGS = LogKind("service_logs", "service_logs.parquet", {})
RUN_REPORTS = LogKind("run_reports", "run_reports.parquet", {"multiLine": True})
TENANT_EVENT_LOGS = LogKind(
    "tenant_event_logs", "tenant_event_logs.parquet", _UNLIMITED_STRING_OPTIONS
)
RESTORED_EVENT_LOGS = replace(
    PACKED_EVENT_LOGS,
    folder="restored_event_logs",
    snapshot="restored_event_logs.parquet",
)
RESTORED_AGGREGATED_LOGS = replace(
    AGGREGATED_LOGS,
    folder="restored_aggregated_logs",
    snapshot="restored_aggregated_logs.parquet",
)

# Every application is expected to produce the default kinds. The additional kinds hold separate sets of applications.
DEFAULT_LOG_KINDS = (
    EVENT_LOGS,
    PACKED_EVENT_LOGS,
    CONTAINER_LOGS,
    AGGREGATED_LOGS,
    METRIC_LOGS,
    SERVICE_LOGS,
    RUN_REPORTS,
)
LOG_KINDS = (
    *DEFAULT_LOG_KINDS,
    TENANT_EVENT_LOGS,
    RESTORED_EVENT_LOGS,
    RESTORED_AGGREGATED_LOGS,
)

# Jobs report in UTC wherever they run, and tolerate files that retention cleanup deletes mid-run.
_JOB_OPTIONS = {"partitionTimeZone": "UTC", "ignoreMissingFiles": True}


def get_log_kind(folder: str) -> LogKind:
    """Look up a log kind by the name of its live folder."""
    kinds = {kind.folder: kind for kind in LOG_KINDS}
    if folder not in kinds:
        raise ValueError(
            f"Unknown kind of log '{folder}'. Known kinds: {', '.join(kinds)}"
        )
    return kinds[folder]


def open_logs(
    spark: SparkSession,
    location: str,
    kind: LogKind,
    *,
    streaming: bool = False,
    catalog: str | None = None,
    **options: Any,
) -> LogTable:
    """Open a log kind's table at a location. Explicit options override session options, which override the defaults."""
    merged_options = Options(
        _JOB_OPTIONS,
        kind.options,
        _session_options(spark, kind),
        options,
        {"logDir": location},
    )
    return LogTable(
        spark,
        merged_options,
        store=_find_store(spark, merged_options, kind, streaming),
        catalog=catalog,
    )


def resolve_log_kinds(
    spark: SparkSession, location: str, *kinds: LogKind
) -> tuple[LogKind, ...]:
    """Return all the given kinds for a log home. A single log folder is assumed to contain only the first kind."""
    home = FileSystem(spark, location, _session_options(spark, kinds[0]).hadoop_options)
    return kinds if _is_log_home(home) else kinds[:1]


def _is_log_home(folder: FileSystem) -> bool:
    return any(
        folder.exists(kind.folder) or folder.exists(kind.snapshot) for kind in LOG_KINDS
    )


def _session_options(spark: SparkSession, kind: LogKind) -> Options:
    global_options = {}
    options_by_kind = {log_kind.folder: {} for log_kind in LOG_KINDS}
    for name, value in get_conf_by_prefix(spark, OPTIONS_PREFIX).items():
        folder, _, option = name.partition(".")
        if folder in options_by_kind:
            options_by_kind[folder][option] = value
        else:
            global_options[name] = value
    return Options(global_options, options_by_kind[kind.folder])


def _find_store(
    spark: SparkSession, options: Options, kind: LogKind, streaming: bool
) -> LogStore:
    location = options.log_dir
    home = FileSystem(spark, location, options.hadoop_options)
    if home.exists(kind.snapshot) or (kind.listing and home.exists(kind.listing)):
        snapshot_path = f"{location}/{kind.snapshot}"
        if kind.listing:
            return LineSnapshot(
                spark, snapshot_path, f"{location}/{kind.listing}", streaming=streaming
            )
        return FileSnapshot(spark, snapshot_path, kind.binary, streaming=streaming)
    store_cls = WatchedFolder if options.is_on("watch") and not streaming else LogFolder
    return store_cls(
        spark,
        f"{location}/{kind.folder}" if _is_log_home(home) else location,
        streaming=streaming,
    )
