"""Archive live log folders as Parquet snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.times import HOUR_MS, local_day
from logmill.session import session_with_conf
from logmill.sources.folder import LogFolder
from logmill.sources.home import EVENT_LOGS, LogKind, get_log_kind, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.sources.snapshots import DAY_PARTITION_COLUMN
from logmill.sources.table import LogTable

# Readers decompress much of a row group at once, and logs expand more than 10x. A single row may hold a whole file.
ROW_GROUP_BYTES = 16 * 1024 * 1024
# Spark's default Parquet timestamp type (INT96) has no column statistics.
_MICROS_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def archive_logs(
    spark: SparkSession,
    location: str,
    home: str,
    kind: str = EVENT_LOGS.folder,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Write one kind of log to a log home as a Parquet snapshot and return a listing of the archived files.

    The snapshot must not already exist. Rows are sorted by file modification hour and then by path, and line tables
    are also partitioned by day, which enables data skipping when filtering by hour or application.
    """
    log_kind = get_log_kind(kind)
    logs = open_logs(
        session_with_conf(spark, _MICROS_TIMESTAMP_CONF), location, log_kind
    )
    if not isinstance(logs.store, LogFolder):
        raise ValueError(f"{logs.store.location} is a snapshot already")
    home = logs.output_path(home, "archive")
    hour = floor_to_multiple(F.unix_millis("modified_at"), HOUR_MS)
    for name, df in _build_snapshot_tables(logs, log_kind, scope).items():
        partition_cols, line_order_cols = (
            [column] * (column in df.columns)
            for column in (DAY_PARTITION_COLUMN, "line_no")
        )
        writer = df.orderBy(
            *partition_cols, hour, "path", *line_order_cols
        ).write.partitionBy(*partition_cols)
        parquet_options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.size.row.check.min": 1,
        }
        writer.options(**parquet_options).parquet(f"{home}/{name}")
    return open_logs(spark, home, log_kind).files()


def _build_snapshot_tables(
    logs: LogTable, kind: LogKind, scope: Scope
) -> dict[str, DataFrame]:
    if kind.listing:
        day = local_day(F.col("modified_at"), "UTC").alias(DAY_PARTITION_COLUMN)
        return {
            kind.listing: logs.files(scope).select("path", "modified_at", "size_bytes"),
            kind.snapshot: logs.lines(scope, numbered=True).select(
                "path", "line_no", "line", "modified_at", day
            ),
        }
    if kind.binary:
        non_empty_files = logs.store.whole_files(logs.options, scope).select(
            "path", "modified_at", "content"
        )
    else:
        non_empty_files = logs.lines(
            scope, wholetext=True, multiLine=True, header=False
        ).select("path", "modified_at", "line")
    content_type = "binary" if kind.binary else "string"
    empty_files = (
        logs.files(scope)
        .filter("size_bytes = 0")
        .select("path", "modified_at", F.lit("").cast(content_type))
    )
    return {
        kind.snapshot: non_empty_files.union(empty_files).toDF(
            "path", "modified_at", "content"
        )
    }
