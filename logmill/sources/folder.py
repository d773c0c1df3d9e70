"""Read a live log folder, using Spark's native reader where possible and a custom decoder for other files.

Each additional read branch lists the folder again, and each file filter is re-evaluated for every row.
A query plan therefore includes only the branches and filters that the listed files require.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.functions import paths
from logmill.session import OPEN_COST_KEY, MAX_PARTITION_BYTES_KEY, get_conf_bytes
from logmill.sources.decoding import (
    decode_files,
    distribute_splits,
    get_split_bytes,
    stream_files,
)
from logmill.sources.direct import to_arrow_uri
from logmill.sources.options import STRUCTURED_FORMATS, Options
from logmill.sources.parsing import (
    clean_record,
    quote_identifier,
    with_corrupt_record_field,
)
from logmill.sources.scan import (
    BINARY_FILES,
    TEXT_FILES,
    FileSource,
    may_have_matching_files,
)
from logmill.sources.scope import ALL_FILES, Scope
from logmill.sources.store import LogStore, is_log_file
from logmill.sources.walk import HadoopLister, DistributedLister
from logmill.storage.filesystem import FileSystem, escape_glob
from logmill.storage.scratch import new_scratch_path

_BINARY_MAX_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"
_PARALLEL_COPIES = 8

# Spark writes event logs with these suffixes in a framing format incompatible with Hadoop's codecs of the same name.
_FRAMED_SUFFIXES = (".lz4", ".snappy", ".lzf")
# Spark can decode files with this suffix, but fails when it tries to split them. Only batch reads can prevent that.
_ZSTD_SUFFIX = ".zstd"
_UNSPLITTABLE_SUFFIXES = (_ZSTD_SUFFIX, ".gz")


@dataclass(frozen=True)
class LogFolder(LogStore):
    """A folder of log files on any file system that Spark can read. A missing folder is treated as empty."""

    def listing(self, options: Options, scope: Scope) -> DataFrame:
        """List files, always as a batch DataFrame because Spark's streaming file source skips empty files."""
        return self._walk(options).files(scope.app_condition())

    def contents(self, options: Options, scope: Scope) -> tuple[DataFrame, str | None]:
        small_df, large_df, root = self._stored_files(options, scope)
        return small_df.unionByName(large_df), root

    def whole_files(self, options: Options, scope: Scope) -> DataFrame:
        """Read the non-empty log files in scope with their ``content``. Fails if a file is too large for a row."""
        return self._log_rows(BINARY_FILES, options, scope)

    def lines(self, options: Options, scope: Scope) -> DataFrame:
        if options.file_format == "tfile":
            return self._decoded_lines(options, scope)
        lines_df, fallback_scope = self._native_rows(
            TEXT_FILES, _as_text_options(options), scope
        )
        if fallback_scope is None:
            return lines_df
        return lines_df.unionByName(
            self._decoded_lines(options, fallback_scope).drop("line_no")
        )

    def records(
        self,
        options: Options,
        scope: Scope,
        schema: StructType,
        line_filter: Column | None,
    ) -> DataFrame:
        if options.file_format not in STRUCTURED_FORMATS:
            return super().records(options, scope, schema, line_filter)
        if line_filter is None:
            records_df, fallback_scope = self._native_rows(
                _structured_source(options, schema), options, scope
            )
        else:
            lines_df, fallback_scope = self._native_rows(
                replace(TEXT_FILES, row_filter=line_filter),
                _as_text_options(options),
                scope,
            )
            records_df = self._parse(
                self._shared_out(lines_df, options), options, schema, None
            )
        if fallback_scope is None:
            return records_df
        decoded_df = self._decoded_lines(options, fallback_scope, share_out=True)
        return records_df.unionByName(
            self._parse(decoded_df, options, schema, line_filter)
        )

    def _native_rows(
        self, source: FileSource, options: Options, scope: Scope
    ) -> tuple[DataFrame, Scope | None]:
        """Return rows from the files Spark can decode natively, and a scope for the remaining files, if any."""
        df = self._log_rows(source, options, scope)
        fallback_scope = None
        min_split_bytes = min(
            get_conf_bytes(self.spark, MAX_PARTITION_BYTES_KEY),
            get_conf_bytes(self.spark, OPEN_COST_KEY),
        )
        needs_unsplit_read = _is_larger_than(min_split_bytes) & _has_suffix(
            _ZSTD_SUFFIX
        )
        needs_decoder = _has_suffix(
            *_FRAMED_SUFFIXES, *([_ZSTD_SUFFIX] if self.streaming else [])
        )
        if may_have_matching_files(df, needs_decoder, options):
            df = df.filter(~needs_decoder)
            fallback_scope = scope.narrowed(needs_decoder)
        if not self.streaming and may_have_matching_files(
            df, needs_unsplit_read, options
        ):
            unsplit_df = self._log_rows(
                replace(source, splits_files=False),
                options,
                scope.narrowed(needs_unsplit_read),
            )
            df = df.filter(~needs_unsplit_read).union(unsplit_df)
        return df, fallback_scope

    def _shared_out(self, lines_df: DataFrame, options: Options) -> DataFrame:
        """Rebalance lines from large unsplittable files to parallelize parsing, which costs more than decompression."""
        needs_rebalance = _is_larger_than(
            get_conf_bytes(self.spark, MAX_PARTITION_BYTES_KEY)
        ) & _has_suffix(*_UNSPLITTABLE_SUFFIXES)
        if self.streaming or not may_have_matching_files(
            lines_df, needs_rebalance, options
        ):
            return lines_df
        return lines_df.filter(~needs_rebalance).unionByName(
            lines_df.filter(needs_rebalance).hint("rebalance", "line")
        )

    def _decoded_lines(
        self, options: Options, scope: Scope, share_out: bool = False
    ) -> DataFrame:
        """Decode files into lines. Batch reads with direct access split large files; otherwise one task streams each."""
        small_df, large_df, root = self._stored_files(options, scope)
        if self.streaming or self._direct_root(options) is None:
            return decode_files(small_df, options).unionByName(
                stream_files(large_df, options, root, share_out)
            )
        return decode_files(small_df, options).unionByName(
            decode_files(distribute_splits(large_df, options, root), options, root)
        )

    def _stored_files(
        self, options: Options, scope: Scope
    ) -> tuple[DataFrame, DataFrame, str | None]:
        """Return the small files (loaded by Spark), the large files, and the root URI for files with null content."""
        files_df = self.whole_files(options, scope)
        root = self._direct_root(options)
        is_large = _is_larger_than(
            min(
                get_split_bytes(self.spark),
                get_conf_bytes(self.spark, _BINARY_MAX_LENGTH_KEY),
            )
        )
        small_df = files_df.filter(~is_large)
        large_df = files_df.filter(is_large)
        if root is not None:
            return small_df, _with_null_content(large_df), root
        is_oversized = _is_larger_than(
            get_conf_bytes(self.spark, _BINARY_MAX_LENGTH_KEY)
        )
        if self.streaming or not may_have_matching_files(
            large_df, is_oversized, options
        ):
            return small_df, large_df, None
        oversized_df = _with_null_content(large_df.filter(is_oversized))
        return (
            small_df,
            large_df.filter(~is_oversized).unionByName(oversized_df),
            self._copied_for_tasks(oversized_df, options),
        )

    def _copied_for_tasks(self, files_df: DataFrame, options: Options) -> str | None:
        """Stage files in the shared scratch folder when they don't fit in a row and tasks cannot open them directly."""
        source = self._root(options)
        target = FileSystem(self.spark, new_scratch_path(self.spark, "large-files"))
        with ThreadPoolExecutor(_PARALLEL_COPIES) as pool:
            list(
                pool.map(
                    lambda file: source.copy(file.path, target),
                    files_df.select("path").collect(),
                )
            )
        return to_arrow_uri(target.uri, Options())

    def _sample_candidates(self, options: Options) -> DataFrame:
        return self.whole_files(options, ALL_FILES)

    def _infer_from(self, sample_paths: list[str], options: Options) -> StructType:
        """Infer the schema from sample files. Custom encodings and multiline CSV require Spark's native reader."""
        is_multi_line_csv = options.file_format == "csv" and options.reads_whole_files
        if not (is_multi_line_csv or "encoding" in options):
            return super()._infer_from(sample_paths, options)
        root = self._root(options).qualified
        reader = (
            options.reader(self.spark)
            .format(options.file_format)
            .option("inferSchema", True)
        )
        return reader.load(
            [escape_glob(f"{root}/{path}") for path in sample_paths]
        ).schema

    def _log_rows(
        self, source: FileSource, options: Options, scope: Scope
    ) -> DataFrame:
        entry_glob = self._entry_glob(options, scope)
        df = self._in_scope(
            source.scan(self.spark, options, entry_glob, self.streaming), options, scope
        )
        return (
            df.filter(is_log_file())
            if may_have_matching_files(df, ~is_log_file(), options)
            else df
        )

    def _entry_glob(self, options: Options, scope: Scope) -> str | None:
        """Build a glob from the scope's names and prefixes. Other predicates are evaluated on a top-level listing."""
        if scope.app_where is None or scope.path is not None or self.streaming:
            return scope.entry_glob()
        entries_df = self._walk(options).first_level().filter(scope.app_condition())
        return Scope(
            path=[path for (path,) in entries_df.select("path").collect()]
        ).entry_glob()

    def _walk(self, options: Options) -> DistributedLister | HadoopLister:
        root = self._direct_root(options)
        return (
            HadoopLister(self.spark, self._root(options))
            if root is None
            else DistributedLister(self.spark, root)
        )

    def _direct_root(self, options: Options) -> str | None:
        return to_arrow_uri(self._root(options).uri, options)


def _structured_source(options: Options, schema: StructType) -> FileSource:
    """Build a native JSON or CSV source that returns each row as a ``record`` struct."""
    source = FileSource(options.file_format, schema, "struct(*) AS record")
    if options.file_format == "json" and not options.is_on("keepTornFields"):
        record = clean_record(
            lambda name: F.col(quote_identifier(name)), options, schema
        )
        source = FileSource(
            "json", with_corrupt_record_field(schema, options), record.alias("record")
        )
    if options.mode == "PERMISSIVE":
        return source
    # Spark only detects malformed values in columns that a query uses. This always-true filter prevents column pruning.
    return replace(
        source,
        row_filter=F.size(
            F.array(*(F.col("record")[name].isNull() for name in schema.names))
        )
        >= 0,
    )


def _as_text_options(options: Options) -> Options:
    return Options(options, {"wholetext": options.reads_whole_files})


def _is_larger_than(size_bytes: int) -> Column:
    return F.col("size_bytes") > size_bytes


def _has_suffix(*suffixes: str) -> Column:
    return paths.has_suffix(F.col("path"), *suffixes)


def _with_null_content(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("content", F.lit(None).cast("binary"))
