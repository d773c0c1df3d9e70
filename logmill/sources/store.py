"""Base class and shared helpers for live log folders and their Parquet snapshots."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.functions import paths, times
from logmill.operators.numbering import renumber_lines
from logmill.sources.options import Options
from logmill.sources.parsing import infer_schema_from_lines, parse_lines
from logmill.sources.scope import ALL_FILES, PARTITION_COLUMNS, Scope
from logmill.storage.filesystem import FileSystem
from logmill.storage.scratch import materialize

SCHEMA_INFERENCE_FILES = 100


@dataclass(frozen=True)
class LogStore(ABC):
    """Storage-independent interface for reading the files of a log folder.

    Each row includes source metadata: the file's relative ``path``, ``size_bytes``, ``modified_at``, ``dt``,
    ``hour`` and ``app_id``, plus the ``block_start`` and ``block_length`` of the byte range it was read from.
    If ``streaming`` is set, reads return streaming DataFrames that pick up new files.
    """

    spark: SparkSession
    location: str
    streaming: bool = field(default=False, kw_only=True)

    @abstractmethod
    def listing(self, options: Options, scope: Scope) -> DataFrame:
        """Return ``path``, ``size_bytes`` and ``modified_at`` for at least the files in scope, including non-log files."""

    @abstractmethod
    def contents(self, options: Options, scope: Scope) -> tuple[DataFrame, str | None]:
        """Return the log files in scope with their raw ``content``, and the root Arrow URI.

        Empty files may be omitted. Files too large for a row have null content; tasks read them via the root URI.
        """

    @abstractmethod
    def lines(self, options: Options, scope: Scope) -> DataFrame:
        """Read the log files in scope as one row per ``line``, TFile entry or whole-text file."""

    def ordered_lines(self, options: Options, scope: Scope) -> DataFrame:
        """Return :meth:`lines` with a ``line_no`` that is consecutive within each byte range, from an arbitrary start.

        This needs no extra pass. :mod:`logmill.operators.numbering` converts these values to per-file line numbers.
        """
        return self.lines(options, scope).withColumn(
            "line_no", F.monotonically_increasing_id()
        )

    def numbered_lines(self, options: Options, scope: Scope) -> DataFrame:
        """Return :meth:`lines` with ``line_no``, the 1-based line number within the file."""
        return renumber_lines(materialize(self.ordered_lines(options, scope)))

    def files(self, options: Options, scope: Scope) -> DataFrame:
        """List the log files in scope with their partition columns."""
        return self._in_scope(
            self.listing(options, scope).filter(is_log_file()), options, scope
        )

    def records(
        self,
        options: Options,
        scope: Scope,
        schema: StructType,
        line_filter: Column | None,
    ) -> DataFrame:
        """Parse the log files in scope into one row per ``record``, applying ``line_filter`` before parsing."""
        return self._parse(self.lines(options, scope), options, schema, line_filter)

    def infer_schema(self, options: Options) -> StructType | None:
        """Infer the schema from a deterministic sample of up to :data:`SCHEMA_INFERENCE_FILES` log files, if any exist."""
        files_df = self._sample_candidates(options).select("path")
        sample_paths = [
            path
            for (path,) in files_df.orderBy(F.xxhash64("path"), "path")
            .limit(SCHEMA_INFERENCE_FILES)
            .collect()
        ]
        return self._infer_from(sample_paths, options) if sample_paths else None

    def _sample_candidates(self, options: Options) -> DataFrame:
        return self.files(options, ALL_FILES)

    def _infer_from(self, sample_paths: list[str], options: Options) -> StructType:
        read_options = Options(options, {"header": False})
        return infer_schema_from_lines(
            self.lines(read_options, Scope(path=sample_paths)), options
        )

    def _root(self, options: Options) -> FileSystem:
        return FileSystem(self.spark, self.location, options.hadoop_options)

    def _in_scope(self, df: DataFrame, options: Options, scope: Scope) -> DataFrame:
        """Derive the partition columns from ``path`` and ``modified_at``, then filter by scope."""
        dt, hour, app_id = _partition_columns(options.time_zone(self.spark))
        enriched_df = (
            df.select("*", dt, hour)
            if "app_id" in df.columns
            else df.select("*", dt, hour, app_id)
        )
        return enriched_df.filter(scope.condition())

    @staticmethod
    def _parse(
        lines_df: DataFrame,
        options: Options,
        schema: StructType,
        line_filter: Column | None,
    ) -> DataFrame:
        filtered_df = lines_df if line_filter is None else lines_df.filter(line_filter)
        return parse_lines(filtered_df.drop("line_no"), options, schema)


def with_whole_file_range(files_df: DataFrame) -> DataFrame:
    """Add ``block_start`` and ``block_length`` columns that span each entire file."""
    return files_df.selectExpr("*", "0L AS block_start", "size_bytes AS block_length")


# Cached because every read needs these expressions and building them takes hundreds of JVM calls.
@cache
def _partition_columns(zone: str) -> tuple[Column, ...]:
    modified_at = F.col("modified_at")
    exprs = (
        times.local_day(modified_at, zone),
        times.local_hour(modified_at, zone),
        paths.app_id(F.col("path")),
    )
    return tuple(
        F.coalesce(expr, F.lit("")).alias(name)
        for name, expr in zip(PARTITION_COLUMNS, exprs)
    )


@cache
def is_log_file() -> Column:
    """Return a predicate that is true when ``path`` refers to a completed log file."""
    return paths.skip_reason(F.col("path")).isNull()
