"""Log directories archived as Parquet tables to avoid storing millions of small files.

A snapshot supports the same reads as its source directory. Logs compress so well that a single row group in a small
snapshot can take minutes to parse, so small snapshots are repartitioned first to increase parallelism. Snapshots
that are large enough to saturate the cluster are never repartitioned.
"""

import os.path
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.functions import paths
from logmill.functions.text import runs_of_lines, split_lines, strip_byte_order_mark
from logmill.functions.times import in_padded_date_range, local_day
from logmill.operators.joins import lookup_join
from logmill.session import MAX_PARTITION_BYTES_KEY, get_conf_bytes
from logmill.sources.decoding import stream_files
from logmill.sources.options import Options
from logmill.sources.parsing import explode_lines, strip_csv_preamble
from logmill.sources.scope import ALL_FILES, Scope
from logmill.sources.store import LogStore, with_whole_file_range, is_log_file
from logmill.storage.filesystem import FileSystem, escape_glob

# A listing is broadcast if either its size on disk or its number of in-scope files is within these thresholds.
BROADCAST_LISTING_BYTES = 4 * 1024 * 1024
BROADCAST_LISTING_FILES = 250_000

# Target bytes on disk per task when repartitioning a small snapshot. Long texts are split into chunks of lines.
BYTES_PER_TASK = 512 * 1024
LONG_TEXT_BYTES = 1024 * 1024
LINES_PER_RUN = 2048
# Shuffling individual lines costs more than shuffling texts, so it only pays off if parallelism grows by this factor.
_MIN_GAIN_FACTOR = 4

# Parquet evaluates each OR branch of a filter separately, so long lists of applications are not pushed down.
_MAX_PUSHDOWN_STEMS = 200
# Maximum number of paths pushed down to the line scan, and of covering ranges pushed down instead if there are more.
PUSHED_PATHS = 1_000
MAX_PUSHDOWN_RANGES = 64

# A line archive is partitioned by UTC day on this column, and each line carries its file's modification time.
DAY_PARTITION_COLUMN = "utc_day"
_LINES_SCHEMA = "path STRING, line_no BIGINT, line STRING"


@dataclass(frozen=True)
class _Snapshot(LogStore):
    def _table(
        self, path: str, schema: str, options: Options, scope: Scope
    ) -> DataFrame:
        """Read a Parquet table, pushing down filters to skip row groups outside the scope."""
        parent, name = os.path.split(path.rstrip("/"))
        # Streaming reads accept a single file only as a glob. The ignore* options apply to log files, not the archive.
        pattern = os.path.join(
            escape_glob(parent),
            f"{{{escape_glob(name)}}}" if self.streaming else escape_glob(name),
        )
        strict_options = Options(
            options, {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
        )
        reader = strict_options.reader(self.spark, self.streaming).option(
            "recursiveFileLookup", self.streaming
        )
        df = reader.schema(schema).parquet(pattern)
        if scope.days and "modified_at" in df.columns:
            df = df.filter(in_padded_date_range(F.col("modified_at"), scope.days))
        if scope.path is not None:
            return df.filter(scope.includes_path(F.col("path")))
        prefixes = scope.entry_stems()
        if not prefixes or len(prefixes) > _MAX_PUSHDOWN_STEMS:
            return df
        return df.filter(
            reduce(or_, (F.col("path").startswith(prefix) for prefix in prefixes))
        )

    def ordered_lines(self, options: Options, scope: Scope) -> DataFrame:
        return self.lines(options, scope)

    def numbered_lines(self, options: Options, scope: Scope) -> DataFrame:
        return self.lines(options, scope)

    def _tasks_to_share_among(self, options: Options) -> int:
        """Return the target partition count for a small snapshot, or 0 if it already saturates the cluster."""
        stored_bytes = self._root(options).size()
        parallelism = self.spark.sparkContext.defaultParallelism
        saturates_cluster = stored_bytes >= parallelism * get_conf_bytes(
            self.spark, MAX_PARTITION_BYTES_KEY
        )
        return (
            0 if saturates_cluster else min(parallelism, stored_bytes // BYTES_PER_TASK)
        )


@dataclass(frozen=True)
class FileSnapshot(_Snapshot):
    """A table with one row per file: ``path``, ``modified_at`` and ``content``.

    The content is the file's text or, if ``binary`` is set, its raw bytes. Null content means the file was
    listed but no longer existed when it was read.
    """

    binary: bool = False

    def listing(self, options: Options, scope: Scope) -> DataFrame:
        return self._rows(options, scope).drop("content")

    def contents(self, options: Options, scope: Scope) -> tuple[DataFrame, None]:
        return self._dealt_out_files(options, scope), None

    def lines(self, options: Options, scope: Scope) -> DataFrame:
        if options.file_format == "csv" and options.reads_whole_files:
            raise ValueError("A snapshot cannot be read as multi-line CSV")
        if self.binary:
            return self._decoded_lines(options, scope)
        if options.reads_whole_files:
            return self._whole_texts(options, scope)
        return self._split_texts(options, scope)

    def _dealt_out_files(self, options: Options, scope: Scope) -> DataFrame:
        files = self._present_files(options, scope)
        num_partitions = self._tasks_to_share_among(options)
        return (
            files.repartition(num_partitions, "path") if num_partitions > 1 else files
        )

    def _decoded_lines(self, options: Options, scope: Scope) -> DataFrame:
        files = self._present_files(options, scope)
        num_partitions = self._tasks_to_share_among(options)
        if num_partitions <= 1:
            return stream_files(files, options)
        small_file_lines = stream_files(
            files.filter(~_is_long_text()).repartition(num_partitions, "path"), options
        )
        return small_file_lines.unionByName(
            stream_files(files.filter(_is_long_text()), options, share_out=True)
        )

    def _whole_texts(self, options: Options, scope: Scope) -> DataFrame:
        needs_parsing = options.file_format == "json"
        files = (
            self._dealt_out_files(options, scope)
            if needs_parsing
            else self._present_files(options, scope)
        )
        return explode_lines(
            files, F.array_remove(F.array("content"), ""), F.lit(0), options
        ).drop("content")

    def _split_texts(self, options: Options, scope: Scope) -> DataFrame:
        content = F.col("content")
        num_partitions = self._tasks_to_share_among(options)
        texts = self._present_files(options, scope).withColumn(
            "content", strip_byte_order_mark(content)
        )
        lines = split_lines(content, options.get("lineSep"))
        if num_partitions <= 1:
            return explode_lines(texts, lines, F.lit(0), options).drop("content")
        chunks = _chunk_long_texts(texts, options).repartition(
            num_partitions, "path", "run"
        )
        return explode_lines(chunks, lines, F.col("run") * LINES_PER_RUN, options).drop(
            "run", "content"
        )

    def _present_files(self, options: Options, scope: Scope) -> DataFrame:
        files = with_whole_file_range(
            self._in_scope(
                self._rows(options, scope).filter(is_log_file()), options, scope
            )
        )
        if options.is_on("ignoreMissingFiles"):
            return files.filter(F.col("content").isNotNull())
        error_message = F.format_string(
            "Log file %s does not exist any more. Set ignoreMissingFiles to skip it",
            "path",
        )
        return files.withColumn(
            "content", F.coalesce("content", F.raise_error(error_message))
        )

    def _rows(self, options: Options, scope: Scope) -> DataFrame:
        schema = f"path STRING, modified_at TIMESTAMP, content {'BINARY' if self.binary else 'STRING'}"
        df = self._table(self.location, schema, options, scope)
        return df.withColumn(
            "size_bytes", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
        )


@dataclass(frozen=True)
class LineSnapshot(_Snapshot):
    """A table with one row per decompressed line, for directories whose files are too large for a single row.

    The table at ``location`` has ``path``, ``line_no`` and ``line``. The table at ``listing_location`` has each
    file's ``path``, ``modified_at`` and ``size_bytes``; lines from unlisted files are ignored.

    A streaming read cannot wait for the listing, so it includes unlisted files and its only file metadata is ``path``
    and ``app_id``. :mod:`logmill.streaming.feeds` buffers the rows until their file is listed.
    """

    listing_location: str

    def listing(self, options: Options, scope: Scope) -> DataFrame:
        schema = "path STRING, modified_at TIMESTAMP, size_bytes BIGINT"
        return self._table(self.listing_location, schema, options, scope)

    def contents(self, options: Options, scope: Scope) -> tuple[DataFrame, None]:
        raise ValueError(
            "A snapshot of lines does not keep its files as they were stored"
        )

    def lines(self, options: Options, scope: Scope) -> DataFrame:
        return self._joined(options, scope, lambda lines: lines)

    def records(
        self,
        options: Options,
        scope: Scope,
        schema: StructType,
        line_filter: Column | None,
    ) -> DataFrame:
        def parse(lines: DataFrame) -> DataFrame:
            return self._parse(
                self._dealt_out(lines, options), options, schema, line_filter
            )

        return self._joined(options, scope, parse)

    def _joined(
        self, options: Options, scope: Scope, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Parse the lines and join them with their file metadata.

        A small listing is broadcast-joined before parsing, so out-of-scope lines are not parsed. A large listing
        is joined after parsing, so only the parsed fields are shuffled and never the raw text.
        """
        if (
            options.file_format not in ("json", "text")
            or options.reads_whole_files
            or "lineSep" in options
        ):
            raise ValueError(
                "A snapshot of lines can only be read line by line, as json or text"
            )
        if self.streaming:
            lines = self._table(self.location, _LINES_SCHEMA, options, scope).filter(
                is_log_file()
            )
            return parse(
                lines.withColumn("app_id", paths.app_id(F.col("path"))).filter(
                    scope.condition()
                )
            )
        files = with_whole_file_range(self.files(options, scope))
        lines = self._lines_around(files, options, scope)
        listing_bytes = FileSystem(
            self.spark, self.listing_location, options.hadoop_options
        ).size()
        if (
            listing_bytes <= BROADCAST_LISTING_BYTES
            or files.count() <= BROADCAST_LISTING_FILES
        ):
            # Use null-safe equality, or Spark would infer the listing's filters and re-evaluate them on every line.
            listing = F.broadcast(files.withColumnRenamed("path", "listed_path"))
            return parse(
                lines.join(
                    listing, F.col("path").eqNullSafe(F.col("listed_path"))
                ).drop("listed_path")
            )
        return lookup_join(parse(lines), files, ["path"])

    def _lines_around(
        self, files: DataFrame, options: Options, scope: Scope
    ) -> DataFrame:
        """Read a superset of the files' lines, using a bounded-size predicate that lets the scan skip most others."""
        if not scope.depends_on_listing:
            return self._table(self.location, _LINES_SCHEMA, options, scope).drop(
                DAY_PARTITION_COLUMN
            )
        if self._root(options).matches(f"{DAY_PARTITION_COLUMN}=*"):
            lines = self._table(
                self.location,
                f"{_LINES_SCHEMA}, modified_at TIMESTAMP, {DAY_PARTITION_COLUMN} STRING",
                options,
                scope,
            )
            return lines.filter(_time_range_predicate(files)).drop(
                "modified_at", DAY_PARTITION_COLUMN
            )
        lines = self._table(self.location, _LINES_SCHEMA, options, scope)
        if scope.path is not None or isinstance(scope.app_id, str):
            return lines
        return lines.filter(_path_predicate(files, self.listing(options, ALL_FILES)))

    def _dealt_out(self, lines: DataFrame, options: Options) -> DataFrame:
        num_partitions = self._tasks_to_share_among(options)
        threshold = num_partitions // _MIN_GAIN_FACTOR
        return (
            lines.repartition(num_partitions)
            if threshold
            and self._root(options).row_groups(up_to=threshold + 1) <= threshold
            else lines
        )


def _time_range_predicate(files: DataFrame) -> Column:
    """Build a predicate on the files' UTC days and, unless there are too many, each day's modification time range."""
    day = local_day(F.col("modified_at"), "UTC")
    ranges = (
        files.groupBy(day)
        .agg(F.unix_micros(F.min("modified_at")), F.unix_micros(F.max("modified_at")))
        .collect()
    )
    if len(ranges) > MAX_PUSHDOWN_RANGES:
        return F.col(DAY_PARTITION_COLUMN).isin([day for day, _, _ in ranges])
    clauses = (
        f"modified_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        for _, start, end in ranges
    )
    return F.col(DAY_PARTITION_COLUMN).isin([day for day, _, _ in ranges]) & F.expr(
        " OR ".join(clauses) or "false"
    )


def _path_predicate(files: DataFrame, listing: DataFrame) -> Column:
    """Build a predicate on the files' paths or, if too many, their min/max path per range partition of the listing."""
    path = F.col("path")
    if (
        len(rows := files.select("path").limit(PUSHED_PATHS + 1).collect())
        <= PUSHED_PATHS
    ):
        return path.isin([row.path for row in rows])
    partitioned = (
        listing.select("path")
        .repartitionByRange(MAX_PUSHDOWN_RANGES, "path")
        .withColumn("part", F.spark_partition_id())
    )
    ranges = (
        partitioned.join(files, "path", "left_semi")
        .groupBy("part")
        .agg(F.min(path), F.max(path))
        .collect()
    )
    return reduce(
        or_, (path.between(min_path, max_path) for _, min_path, max_path in ranges)
    )


def _is_long_text() -> Column:
    return F.col("size_bytes") > LONG_TEXT_BYTES


def _chunk_long_texts(texts: DataFrame, options: Options) -> DataFrame:
    """Split each long ``content`` value into numbered chunks of lines. The first chunk contains the header, if any."""
    content = F.col("content")
    text = strip_csv_preamble(content, options) if options.has_header else content
    chunks = F.when(
        _is_long_text(), runs_of_lines(text, LINES_PER_RUN, options.get("lineSep"))
    ).otherwise(F.array(content))
    return texts.select(
        *texts.drop("content").columns, F.posexplode(chunks).alias("run", "content")
    )
