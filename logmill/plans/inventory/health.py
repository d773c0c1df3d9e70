"""Data quality checks for missing, corrupt, duplicate and late-arriving logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import has_content
from logmill.functions.times import utc_date
from logmill.operators.joins import lookup_join
from logmill.operators.unions import labelled_union
from logmill.sources.events import TASK_END, read_events
from logmill.sources.home import EVENT_LOGS, LOG_KINDS, DEFAULT_LOG_KINDS, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize


def log_coverage(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Count files per application and log kind in a log home. A zero indicates a gap in log collection.

    Tenant and restored folders are excluded because they contain a separate set of applications.
    """
    listings = {
        kind.folder: open_logs(spark, location, kind).files(scope).select("app_id")
        for kind in DEFAULT_LOG_KINDS
    }
    counts = (F.count_if(F.col("kind") == name).alias(name) for name in listings)
    return labelled_union("kind", listings).groupBy("app_id").agg(*counts)


def damaged_files_audit(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """List the compressed event logs and TFiles in a log home that other jobs skip as corrupt, with the reason."""
    binary_kinds = (kind for kind in LOG_KINDS if kind.binary)
    corrupt_files = {
        kind.folder: open_logs(spark, location, kind).damaged_files(scope)
        for kind in binary_kinds
    }
    return labelled_union("kind", corrupt_files)


def copied_log_files(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Find event logs that duplicate another file of the same application, regardless of compression codec.

    The standard reports double count these records. Files are fingerprinted by summing two hashes of their lines,
    which allows partial aggregation. Among duplicates, the file whose path sorts first is treated as the original.
    """
    line = F.col("line")
    lines = (
        open_logs(spark, location, EVENT_LOGS).lines(scope).filter(has_content(line))
    )
    fingerprint = F.struct(
        F.sum(F.xxhash64(line).cast("decimal(19, 0)")), F.sum(F.hash(line))
    )
    files = materialize(
        lines.groupBy("path", "app_id", "size_bytes").agg(
            F.count("*").alias("records"), fingerprint.alias("fingerprint")
        )
    )
    content_keys = ["app_id", "records", "fingerprint"]
    file_groups = files.groupBy(*content_keys).agg(
        F.min("path").alias("copy_of"), F.count("*").alias("files")
    )
    duplicates = lookup_join(
        files, file_groups.filter(F.col("files") > 1), content_keys
    ).filter(F.col("path") != F.col("copy_of"))
    return duplicates.select("path", "app_id", "copy_of", "records", "size_bytes")


def log_arrival_lag(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Count task-end events by finish date and file arrival lag in days.

    Partitions are based on file modification time, so this shows how many later days a single-day query must scan.
    """
    tasks = read_events(spark, location, [TASK_END], ["finish_ms"], scope).dropna(
        subset="finish_ms"
    )
    finish_date = utc_date(F.col("finish_ms"))
    days_late = F.datediff(F.col("dt").cast("date"), finish_date)
    return tasks.groupBy(
        finish_date.alias("finish_date"), days_late.alias("days_late")
    ).agg(F.count("*").alias("tasks"), F.count_distinct("app_id").alias("apps"))
