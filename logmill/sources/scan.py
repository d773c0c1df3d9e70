"""Scans a live log directory using a Spark file source.

Each row's path and modification time are derived from the source's ``_metadata`` column. Spark evaluates any filter
on them against its file listing, so non-matching files are pruned regardless of the form of the predicate. However,
it also re-evaluates these expressions for every row, so they must be cheap.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.session import OPEN_COST_KEY, MAX_PARTITION_BYTES_KEY, session_with_conf
from logmill.sources.options import Options
from logmill.storage.filesystem import FileSystem, escape_glob

_METADATA_DDL = (
    "STRUCT<file_path: STRING, file_size: BIGINT, file_modification_time: TIMESTAMP,"
    " file_block_start: BIGINT, file_block_length: BIGINT>"
)
_ONE_TASK_PER_FILE = {MAX_PARTITION_BYTES_KEY: "256g", OPEN_COST_KEY: "256g"}


@dataclass(frozen=True, eq=False)
class FileSource:
    """A Spark file source and its scan configuration.

    Attributes:
        name: The source's format name.
        schema: The read schema.
        output: The single output column derived from the source columns, as a Column or SQL expression.
        row_filter: A predicate on the output column, evaluated before any predicates on file metadata.
        splits_files: Whether a large file may be split across tasks. Streaming reads always allow splitting.
    """

    name: str
    schema: StructType | str
    output: Column | str
    row_filter: Column | None = None
    splits_files: bool = True

    def scan(
        self,
        spark: SparkSession,
        options: Options,
        entry_glob: str | None,
        streaming: bool,
    ) -> DataFrame:
        """Read the output column and file metadata from the top-level entries matching the glob (all if ``None``)."""
        root = FileSystem(spark, options.log_dir, options.hadoop_options)
        pattern = "/".join(filter(None, [escape_glob(root.qualified), entry_glob]))
        session = (
            spark if streaming else session_with_conf(spark, self._settings(options))
        )
        reader = (
            options.reader(session, streaming).format(self.name).schema(self.schema)
        )
        try:
            source_df = reader.option("recursiveFileLookup", True).load(pattern)
        except AnalysisException as error:
            if streaming or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._no_rows(spark, root)
        result_df = self._with_file_facts(
            source_df, source_df.metadataColumn("_metadata"), root
        )
        if session is not spark:
            # A union uses the session of its left input, while each scan keeps its own session's config.
            result_df = self._no_rows(spark, root).union(result_df)
        return (
            result_df if self.row_filter is None else result_df.filter(self.row_filter)
        )

    def _settings(self, options: Options) -> Mapping[str, str]:
        """Return the session config. Splitting has no read option, and only session config keeps key case in tasks."""
        return options.hadoop_options | (
            {} if self.splits_files else _ONE_TASK_PER_FILE
        )

    def _no_rows(self, spark: SparkSession, root: FileSystem) -> DataFrame:
        return self._with_file_facts(
            spark.createDataFrame([], self.schema).limit(0),
            F.lit(None).cast(_METADATA_DDL),
            root,
        )

    def _with_file_facts(
        self, df: DataFrame, metadata: Column, root: FileSystem
    ) -> DataFrame:
        return df.select(
            F.expr(self.output) if isinstance(self.output, str) else self.output,
            _relative_path(metadata["file_path"], root.listed_uri).alias("path"),
            metadata["file_size"].alias("size_bytes"),
            metadata["file_modification_time"].alias("modified_at"),
            metadata["file_block_start"].alias("block_start"),
            metadata["file_block_length"].alias("block_length"),
        )


TEXT_FILES = FileSource("text", "value STRING", "value AS line")
BINARY_FILES = FileSource(
    "binaryFile",
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
    "content",
)


def may_have_matching_files(
    scan: DataFrame, condition: Column, options: Options
) -> bool:
    """Return whether the scan has listed a matching file or might list one later. Does not trigger a Spark job."""
    if scan.isStreaming or options.is_on("refreshable"):
        return True
    return scan.filter(condition).select().rdd.getNumPartitions() > 0


def _relative_path(file_uri: Column, root_uri: str) -> Column:
    """Extract the path relative to the root from a percent-encoded URI, treating plus signs as literal."""
    encoded = F.substr(file_uri, F.lit(len(root_uri.rstrip("/")) + 2))
    return F.when(
        file_uri.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)
