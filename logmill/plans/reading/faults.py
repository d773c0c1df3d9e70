"""Jobs that handle malformed records, corrupt files and missing files, and trace error lines to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.sources.home import (
    CONTAINER_LOGS,
    METRIC_LOGS,
    PACKED_EVENT_LOGS,
    open_logs,
)
from logmill.sources.scope import ALL_FILES, PARTITION_COLUMNS, Scope


def read_csv_drop_malformed(
    spark: SparkSession, location: str, strict: bool = False, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read the timestamp and executor ID from the CSV metrics, dropping malformed records.

    With ``strict``, fail on the first malformed record instead. All columns are validated, including those that
    are not selected.
    """
    metrics = open_logs(spark, location, METRIC_LOGS).load(
        scope, mode="FAILFAST" if strict else "DROPMALFORMED"
    )
    return metrics.select("sampled_ms", "executor_id", *PARTITION_COLUMNS)


def read_skipping_corrupt_files(
    spark: SparkSession,
    location: str,
    skip_corrupt: bool = True,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Count the lines and characters of each readable file in a directory with mixed compression codecs.

    Files that cannot be decoded are skipped, or fail the job if ``skip_corrupt`` is false. Use
    ``damaged_files_audit`` to list them.
    """
    logs = open_logs(spark, location, PACKED_EVENT_LOGS, fileFormat="text")
    lines_by_file = logs.lines(scope, ignoreCorruptFiles=skip_corrupt).groupBy(
        "path", *PARTITION_COLUMNS
    )
    return lines_by_file.agg(
        F.count("*").alias("line_count"), F.sum(F.length("line")).alias("char_count")
    )


def read_skipping_missing_files(
    spark: SparkSession,
    location: str,
    skip_missing: bool = True,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Count files and lines per partition, ignoring files that were deleted after listing.

    ``files_read`` counts the files that produced at least one line. If ``skip_missing`` is false, a missing file
    fails the job.
    """
    lines = open_logs(spark, location, CONTAINER_LOGS).lines(
        scope, ignoreMissingFiles=skip_missing
    )
    return lines.groupBy(*PARTITION_COLUMNS).agg(
        F.count_distinct("path").alias("files_read"), F.count("*").alias("line_count")
    )


def error_line_provenance(
    spark: SparkSession, location: str, marker: str = "ERROR", scope: Scope = ALL_FILES
) -> DataFrame:
    """Return each text log line that contains ``marker``, with its source file and input split.

    ``block_start`` and ``block_length`` give the byte range that one task read, which is the whole file unless the
    file was split.
    """
    lines = (
        open_logs(spark, location, CONTAINER_LOGS)
        .lines(scope)
        .filter(F.col("line").contains(marker))
    )
    return lines.selectExpr(
        "app_id",
        "path",
        "size_bytes AS file_bytes",
        "block_start",
        "block_length",
        "line AS value",
    )
