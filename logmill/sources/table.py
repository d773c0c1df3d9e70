"""Expose a log folder as a read-only table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logmill.functions.paths import skip_reason
from logmill.session import get_conf_by_prefix
from logmill.sources.decoding import find_corrupt_files
from logmill.sources.folder import LogFolder
from logmill.sources.options import DEFAULT_TABLE_NAME, STRUCTURED_FORMATS, Options
from logmill.sources.parsing import quote_identifier
from logmill.sources.scope import ALL_FILES, PARTITION_COLUMNS, Scope
from logmill.sources.store import LogStore
from logmill.sources.watched import WatchedFolder
from logmill.storage.filesystem import FileSystem
from logmill.storage.scratch import new_scratch_path

DEFAULT_SCHEMA = StructType([StructField("value", StringType())])


class LogTable:
    """A table over the completed log files in a folder tree, with ``dt``, ``hour`` and ``app_id`` derived per file.

    Options are case-insensitive and can be passed as keyword arguments or as a mapping:

    ``logDir``
        The log folder. Required unless a ``store``, such as a snapshot, is given.
    ``fileFormat``
        ``json`` (default), ``csv``, ``text`` or ``tfile``.
    ``schema``, ``inferSchema``
        The data schema for JSON and CSV. A DDL ``schema`` takes precedence over inference from a sample of the
        files. With neither, the only data column is ``value``.
    ``partitionTimeZone``
        The time zone used to derive ``dt`` and ``hour`` from file modification times. Defaults to the session's.
    ``tableName``
        The table name in SQL.
    ``hadoop.<key>``
        A Hadoop file system setting that applies only to this table.
    ``directAccess``
        Whether tasks may use Arrow file systems to list the folder and stream very large files. Enabled by default.
        Disable it if only Hadoop has the credentials.
    ``keepTornFields``
        Whether to keep the partial results that Spark's parser sometimes recovers from a truncated JSON line.
        This also lets filters on data columns be pushed down to the parser. By default all fields of a
        truncated line are null.
    ``rewriteNumbers``
        Whether JSON numbers in string columns may be normalized, for example ``1.10`` to ``1.1``, which is
        slightly faster. By default top-level fields preserve their original digits.
    ``refreshable``
        Whether a read supports every file type that ``REFRESH TABLE`` might discover later, which is slower.
        Enabled by default only in :meth:`register`.
    ``watch``
        Whether to list the folder on every query execution, so that views never need a refresh. See
        :class:`~logmill.sources.watched.WatchedFolder`.
    ``withFilePath``
        Whether to append a ``file_path`` column with the source file's path relative to the folder.

    All other options are passed to Spark's reader. Read methods also accept per-read options.

    If ``catalog`` is given, the session config ``spark.sql.catalog.<catalog>.schema`` overrides the table's
    schema for any load made while it is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, Any] | None = None,
        *,
        store: LogStore | None = None,
        catalog: str | None = None,
        **named_options: Any,
    ):
        self.spark = spark
        self.catalog = catalog
        self.options = Options(
            options or {}, named_options, {"logDir": store and store.location}
        )
        self.store = store or (
            WatchedFolder if self.options.is_on("watch") else LogFolder
        )(spark, self.options.log_dir)
        self.file_format = self.options.file_format
        self.name = self.options.get("tableName", DEFAULT_TABLE_NAME)

    @classmethod
    def from_session(cls, spark: SparkSession, catalog: str) -> LogTable:
        """Create a table from the ``spark.sql.catalog.<catalog>.<option>`` session configs."""
        return cls(
            spark,
            get_conf_by_prefix(spark, _catalog_conf_prefix(catalog)),
            catalog=catalog,
        )

    @contextmanager
    def session_schema(self, schema: str) -> Iterator[None]:
        """Override this table's schema in the session config, as ``SET`` would, for loads inside the block."""
        if self.catalog is None:
            raise ValueError(
                "Only a table with a catalog name follows the session's settings"
            )
        key = f"{_catalog_conf_prefix(self.catalog)}schema"
        previous_schema = self.spark.conf.get(key, None)
        self.spark.conf.set(key, schema)
        try:
            yield
        finally:
            if previous_schema is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, previous_schema)

    def data_schema(self) -> StructType:
        """Return the data schema that a load would currently use."""
        return self._resolve_schema(self._current_options())

    def inferred_schema(self) -> StructType | None:
        """Infer the data schema from sampled files, ignoring any declared schema. Return ``None`` if there are no files."""
        schema = self.store.infer_schema(self.options)
        return None if schema is None else _validate_schema(schema)

    def load(self, scope: Scope = ALL_FILES, **read_options: Any) -> DataFrame:
        """Load the table with its data columns followed by ``dt``, ``hour`` and ``app_id``."""
        path_exprs = (
            ["path AS file_path"]
            if self.options.for_read(read_options).is_on("withFilePath")
            else []
        )
        return self.records(scope, **read_options).selectExpr(
            "record.*", *PARTITION_COLUMNS, *path_exprs
        )

    def records(
        self,
        scope: Scope = ALL_FILES,
        line_filter: Column | None = None,
        **read_options: Any,
    ) -> DataFrame:
        """Return the data columns as a ``record`` struct, along with each row's source file and byte range.

        ``line_filter`` is a predicate on the raw ``line`` column. Lines that do not match are not parsed.
        """
        options = self._current_options()
        return self.store.records(
            options.for_read(read_options),
            scope,
            self._resolve_schema(options),
            line_filter,
        )

    def lines(
        self, scope: Scope = ALL_FILES, numbered: bool = False, **read_options: Any
    ) -> DataFrame:
        """Return each raw ``line`` with its source metadata and, if ``numbered``, its ``line_no`` within the file."""
        options = self.options.for_read(read_options)
        if numbered:
            return self.store.numbered_lines(options, scope)
        return self.store.lines(options, scope).drop("line_no")

    def ordered_lines(self, scope: Scope = ALL_FILES) -> DataFrame:
        """Return lines with a ``line_no`` that is consecutive only within each byte range, avoiding an extra pass."""
        return self.store.ordered_lines(self.options, scope)

    def all_files(self) -> DataFrame:
        """Return ``path``, ``size_bytes`` and ``modified_at`` for every file in the folder, including non-log files."""
        return self.store.listing(self.options, ALL_FILES).select(
            "path", "size_bytes", "modified_at"
        )

    def files(self, scope: Scope = ALL_FILES, **read_options: Any) -> DataFrame:
        """List the log files, including empty ones, without reading their contents."""
        files_df = self.store.files(self.options.for_read(read_options), scope)
        return files_df.select("path", *PARTITION_COLUMNS, "size_bytes", "modified_at")

    def skipped_files(self) -> DataFrame:
        """List the non-log files with the ``reason`` each one is skipped."""
        reason = skip_reason(F.col("path")).alias("reason")
        return (
            self.all_files()
            .select("path", reason, "size_bytes", "modified_at")
            .dropna(subset="reason")
        )

    def damaged_files(self, scope: Scope = ALL_FILES) -> DataFrame:
        """List the log files that cannot be fully decoded, with the failure ``reason``."""
        files_df, root_uri = self.store.contents(self.options, scope)
        corrupt_df = find_corrupt_files(
            files_df.withColumn("content", F.col("content").cast("binary")),
            self.options,
            root_uri,
        )
        return corrupt_df.select("path", *PARTITION_COLUMNS, "size_bytes", "reason")

    def partitions(
        self, scope: Scope = ALL_FILES, ordered: bool = True, **read_options: Any
    ) -> DataFrame:
        """List the partitions that contain files, even empty files. See :meth:`Scope.of_spec` for partial specs."""
        values_df = (
            self.files(scope, **read_options).select(*PARTITION_COLUMNS).distinct()
        )
        partition_name = F.concat_ws(
            "/",
            *(F.concat(F.lit(f"{column}="), column) for column in PARTITION_COLUMNS),
        )
        partitions_df = values_df.select(
            partition_name.alias("partition"), *PARTITION_COLUMNS
        )
        return partitions_df.orderBy(*PARTITION_COLUMNS) if ordered else partitions_df

    def register(
        self, scope: Scope = ALL_FILES, refreshable: bool = True, **read_options: Any
    ) -> DataFrame:
        """Register and return a temp view under the table's name, using its current files and schema."""
        self.load(
            scope, refreshable=refreshable, **read_options
        ).createOrReplaceTempView(quote_identifier(self.name))
        return self.spark.table(quote_identifier(self.name))

    def sql(self, statement: str, scope: Scope = ALL_FILES) -> DataFrame:
        """Register the table with its current files and schema, then run a SQL statement."""
        self.register(scope, refreshable=False)
        return self.spark.sql(statement)

    def output_path(self, output: str | None, prefix: str) -> str:
        """Return ``output`` after validating that it is outside the log folder, or a scratch path if it is ``None``."""
        if output is None:
            return new_scratch_path(self.spark, prefix)
        log_dir = FileSystem(
            self.spark, self.store.location, self.options.hadoop_options
        ).qualified
        if f"{FileSystem(self.spark, output).qualified}/".startswith(
            f"{log_dir.rstrip('/')}/"
        ):
            raise ValueError(
                f"The log folder is read-only, so {output} cannot be written"
            )
        return output

    def _current_options(self) -> Options:
        """Return the options with any schema override set in the session since the table was defined."""
        if self.catalog is None:
            return self.options
        overrides = get_conf_by_prefix(
            self.spark, _catalog_conf_prefix(self.catalog)
        ).items() - set(self.options.items())
        schemas = {value for key, value in overrides if key.lower() == "schema"}
        if len(schemas) > 1:
            raise ValueError(
                f"Conflicting run-time schemas for catalog '{self.catalog}': {sorted(schemas)}"
            )
        return Options(self.options, {"schema": next(iter(schemas), None)})

    def _resolve_schema(self, options: Options) -> StructType:
        is_structured = self.file_format in STRUCTURED_FORMATS
        declared_schema = options.declared_schema
        if declared_schema is not None and not is_structured:
            raise ValueError(
                f"A declared schema is only supported for json and csv, not for {self.file_format}"
            )
        if declared_schema is not None:
            return _validate_schema(declared_schema)
        inferred_schema = (
            self.inferred_schema()
            if is_structured and options.is_on("inferSchema")
            else None
        )
        return DEFAULT_SCHEMA if inferred_schema is None else inferred_schema


def _validate_schema(schema: StructType) -> StructType:
    reserved_columns = sorted(
        {name for name in schema.names if name.lower() in PARTITION_COLUMNS}
    )
    if reserved_columns:
        raise ValueError(
            f"The data schema uses reserved partition columns: {', '.join(reserved_columns)}"
        )
    return schema


def _catalog_conf_prefix(catalog: str) -> str:
    return f"spark.sql.catalog.{catalog}."
