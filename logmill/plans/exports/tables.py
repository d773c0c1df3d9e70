"""Export tables derived from the event logs for downstream jobs.

Each job writes a :class:`~logmill.storage.tables.StoredTable` to ``output``, then reads it back and returns it. If
``output`` is omitted, the table is written to scratch space and lasts only as long as the application.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import has_content
from logmill.operators.joins import lookup_join
from logmill.sources.events import TASK_END, TASK_KEY, deduplicate_tasks, read_events
from logmill.sources.home import EVENT_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, PARTITION_COLUMNS, Scope
from logmill.storage.partitioning import (
    APP_BUCKETS,
    BY_DAY,
    Partitioning,
    by_application,
)
from logmill.storage.scratch import materialize, release
from logmill.storage.tables import StoredTable

TASK_COLUMNS = (
    "finish_ms",
    "stage_id",
    "stage_attempt_id",
    "host",
    "reason",
    "run_ms",
    "input_bytes",
    "shuffle_write_bytes",
)

_FILE_VERSION_COLUMNS = ("path", "size_bytes", "modified_at")


def quarantine_malformed_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Quarantine event-log lines that are not valid JSON objects, which the reports silently skip.

    Lines are stored in full, with their file path and partition. Each run overwrites the whole table.
    """
    logs = open_logs(spark, location, EVENT_LOGS)
    line = F.col("line")
    table = StoredTable(spark, logs.output_path(output, "quarantine"))
    malformed = logs.lines().filter(
        has_content(line) & F.json_object_keys(line).isNull()
    )
    table.replace(malformed.select("path", "line", *PARTITION_COLUMNS))
    return table.read()


def export_task_table(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Export deduplicated tasks to a typed table so that downstream queries can skip JSON parsing.

    The table is partitioned by ``dt``, the day of each task's earliest record. A run over all files overwrites the
    table. A scoped run merges its tasks with the existing ones and rewrites only the affected partitions.
    """
    table = StoredTable(
        spark, open_logs(spark, location, EVENT_LOGS).output_path(output, "tasks")
    )
    events = read_events(
        spark, location, [TASK_END], ["task_id", "launch_ms", *TASK_COLUMNS], scope
    )
    if scope.is_everything or not table.exists:
        table.replace(_deduplicate_tasks(events))
        return table.read()
    tasks = materialize(_deduplicate_tasks(events))
    existing_matches = lookup_join(
        table.read(), tasks.select(*TASK_KEY), TASK_KEY, "left_semi"
    )
    days = BY_DAY.values_in(tasks.unionByName(existing_matches))
    table.replace(
        _deduplicate_tasks(
            table.read(days).unionByName(tasks).withColumn("event", F.lit(TASK_END))
        ),
        days,
    )
    release(tasks)
    return table.read()


def refresh_app_totals(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_load_until: datetime = datetime(2022, 11, 6, 10, tzinfo=UTC),
    buckets: int = APP_BUCKETS,
) -> DataFrame:
    """Incrementally refresh task totals per application, reading only new or changed files.

    The ``<output>/files`` table tracks each processed file's size, modification time and subtotals. A file that does
    not match this state is read regardless of its age, and its subtotals are replaced. An application's totals are
    retained when its logs are cleaned up. Once it has a new file, however, only its existing files are counted, to
    avoid double counting renamed or compacted logs.

    The initial load reads files modified before ``first_load_until``. An incremental run follows immediately, and
    again on each later call that detects changes. ``first_run`` and ``last_run`` are the first and last run numbers
    that contributed tasks to an application. Events are not deduplicated.
    """
    logs = open_logs(spark, location, EVENT_LOGS)
    partitioning = by_application(buckets)
    path = logs.output_path(output, "app_totals")
    file_totals = StoredTable(spark, f"{path}/files", partitioning)
    listing = materialize(logs.files())
    if not file_totals.exists:
        initial_files = listing.filter(F.col("modified_at") < first_load_until)
        file_totals.replace(
            _aggregate_per_file(location, initial_files, run=1), progress={"runs": 1}
        )
    _apply_incremental_update(location, listing, file_totals, partitioning)
    release(listing)
    app_totals = StoredTable(spark, path, partitioning)
    app_totals.derive_from(file_totals, _aggregate_per_app)
    return app_totals.read()


def _deduplicate_tasks(events: DataFrame) -> DataFrame:
    return deduplicate_tasks(events, ["dt", *TASK_COLUMNS]).select(
        "app_id", "task_id", "launch_ms", *TASK_COLUMNS, "dt"
    )


def _apply_incremental_update(
    location: str, listing: DataFrame, shares: StoredTable, partitioning: Partitioning
) -> None:
    """Update the per-file totals in ``shares`` in one atomic commit, so retries and restarts never double count."""
    changed_files = materialize(
        listing.join(shares.read(), list(_FILE_VERSION_COLUMNS), "left_anti")
    )
    if affected_partitions := partitioning.values_in(changed_files):
        run = shares.progress["runs"] + 1
        existing = shares.read(affected_partitions)
        changed_apps = changed_files.select("app_id").distinct()
        stale = lookup_join(
            existing.join(listing, list(_FILE_VERSION_COLUMNS), "left_anti"),
            changed_apps,
            ["app_id"],
            "left_semi",
        )
        retained = existing.join(stale.select("path"), "path", "left_anti")
        shares.replace(
            retained.unionByName(_aggregate_per_file(location, changed_files, run)),
            affected_partitions,
            {"runs": run},
        )
    release(changed_files)


def _aggregate_per_file(location: str, files: DataFrame, run: int) -> DataFrame:
    scope = Scope.around(files)
    tasks = read_events(
        files.sparkSession,
        location,
        [TASK_END],
        ["failed", "run_ms"],
        scope,
        origin=["path"],
    )
    totals = tasks.groupBy("path").agg(
        F.count("*").alias("tasks"),
        F.count_if("failed").alias("failed_tasks"),
        F.sum("run_ms").alias("run_ms"),
    )
    return (
        files.select(*_FILE_VERSION_COLUMNS, "app_id", F.lit(run).alias("run"))
        .join(totals, "path", "left")
        .fillna(0)
    )


def _aggregate_per_app(shares: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("tasks", "failed_tasks", "run_ms"))
    files_by_app = shares.filter(F.col("tasks") > 0).groupBy("app_id")
    return files_by_app.agg(
        *sums, F.min("run").alias("first_run"), F.max("run").alias("last_run")
    )
