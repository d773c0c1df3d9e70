"""Recursive file listing that includes the empty and hidden files omitted by Spark's file index.

Both listers return ``path``, ``size_bytes``, ``modified_at`` and ``app_id`` per file, and no rows for a missing folder.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import paths
from logmill.session import register_pickle_by_value
from logmill.storage.filesystem import FileSystem
from logmill.storage.scratch import AppendOnlyTable

register_pickle_by_value(__name__)

ENTRIES_AT_ONCE = 100_000

_ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ms": pa.int64(),
    }
)
_ENTRIES_DDL = "ARRAY<STRUCT<path: STRING, is_folder: BOOLEAN, size_bytes: BIGINT, modified_ms: BIGINT>>"


class DistributedLister:
    """Lists files under an Arrow URI on the executors, on every query execution.

    Folders are shuffled between directory levels. Each folder is listed by a column expression, so Spark pushes
    ``app_id`` filters below it and never lists the folders of other applications.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def first_level(self) -> DataFrame:
        """List the files and folders directly under the root."""
        root_df = self._spark.sql(
            "SELECT '' AS path, true AS is_folder, 0L AS size_bytes, 0L AS modified_ms"
        )
        return _with_app_id(self._descend(root_df, recursive=False))

    def files(self, app_filter: Column) -> DataFrame:
        """List the files of the applications matching a predicate on ``app_id``."""
        entries_df = self.first_level().filter(app_filter)
        num_partitions = self._spark.sparkContext.defaultParallelism
        for recursive in (False, True):
            entries_df = self._descend(
                entries_df.repartition(num_partitions, "path"), recursive
            )
        return _as_files(entries_df)

    def _descend(self, entries_df: DataFrame, recursive: bool) -> DataFrame:
        """Expand each folder row into its entries, leaving file rows unchanged."""
        root = self._root

        def list_folders(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            filesystem, base_path = fs.FileSystem.from_uri(root)
            for folders in batches:
                listings = (
                    _list_entries(
                        filesystem, f"{base_path.rstrip('/')}/", folder, recursive
                    )
                    for folder in folders.to_pylist()
                )
                yield pa.array(listings, pa.list_(_ENTRY_TYPE))

        child_entries = F.arrow_udf(list_folders, _ENTRIES_DDL)(
            F.when(F.col("is_folder"), F.col("path"))
        )
        listed_df = entries_df.withColumn("inside", child_entries).withColumn(
            "own", F.array(F.struct(*_ENTRY_TYPE.names))
        )
        return (
            listed_df.drop(*_ENTRY_TYPE.names)
            .select("*", F.inline(F.coalesce("inside", "own")))
            .drop("inside", "own")
        )


class HadoopLister:
    """Lists files through Hadoop on the driver, for folders that tasks cannot access directly.

    Much slower than distributed listing, but equally complete. Entries are written to a scratch table in batches,
    so the listing does not have to fit in memory.
    """

    def __init__(self, spark: SparkSession, root: FileSystem):
        self._spark, self._root = spark, root

    def first_level(self) -> DataFrame:
        """List the files and folders directly under the root."""
        return _with_app_id(self._stored(self._root.entries("")))

    def files(self, app_filter: Column) -> DataFrame:
        """List the files of the applications matching a predicate on ``app_id``."""
        matching_entries = (
            self.first_level()
            .filter(app_filter)
            .select(*_ENTRY_TYPE.names)
            .toLocalIterator()
        )
        return _as_files(
            _with_app_id(self._stored(self._below(map(tuple, matching_entries))))
        )

    def _below(self, entries: Iterator[tuple]) -> Iterator[tuple]:
        for entry in entries:
            path, is_folder, *_ = entry
            yield from self._below(self._root.entries(path)) if is_folder else [entry]

    def _stored(self, entries: Iterator[tuple]) -> DataFrame:
        def to_dataframe(batch: list[tuple]) -> DataFrame:
            return self._spark.createDataFrame(
                pa.Table.from_struct_array(pa.array(batch, _ENTRY_TYPE))
            )

        batches = iter(lambda: list(islice(entries, ENTRIES_AT_ONCE)), [])
        table = AppendOnlyTable(to_dataframe(next(batches, [])))
        for batch in batches:
            table.append(to_dataframe(batch))
        return table.read()


def _list_entries(
    system: fs.FileSystem, base_path: str, folder: str | None, recursive: bool
) -> list[tuple] | None:
    if folder is None:
        return None
    return [
        (
            info.path[len(base_path) :],
            not info.is_file,
            info.size or 0,
            (info.mtime_ns or 0) // 1_000_000,
        )
        for info in system.get_file_info(
            fs.FileSelector(
                base_path + folder, allow_not_found=True, recursive=recursive
            )
        )
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    ]


def _with_app_id(entries_df: DataFrame) -> DataFrame:
    # Append a slash to folders so that a codec suffix is not stripped, as it would be from a top-level file.
    app_id = paths.app_id(
        F.concat("path", F.when(F.col("is_folder"), "/").otherwise(""))
    )
    return entries_df.withColumn("app_id", F.coalesce(app_id, F.lit("")))


def _as_files(entries_df: DataFrame) -> DataFrame:
    files_df = entries_df.filter(~F.col("is_folder"))
    return files_df.select(
        "path",
        "size_bytes",
        F.timestamp_millis("modified_ms").alias("modified_at"),
        "app_id",
    )
