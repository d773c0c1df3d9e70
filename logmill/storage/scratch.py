"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from logmill.session import is_local
from logmill.storage.filesystem import FileSystem, escape_glob

SMALL_RESULT_MAX_ROWS = 1_000

# This process's scratch folder for each checkpoint directory. The None key represents the local disk.
_scratch_folders: dict[str | None, str] = {}
# The storage path of each DataFrame materialized by this process.
_scratch_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch space. Data written there is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_folders:
        parent_fs = FileSystem(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")
        _scratch_folders[checkpoint_dir] = parent_fs.make_temporary_folder("logmill")
    return f"{_scratch_folders[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so that it is computed only once.

    Unlike a checkpoint, this gives downstream queries column pruning and accurate size statistics for planning.
    In a loop, pass the previous iteration's result as ``replacing`` to :func:`release` it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(escape_glob(path))
    _scratch_table_paths[materialized_df] = path
    if replacing is not None:
        release(replacing)
    return materialized_df


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize up to :data:`SMALL_RESULT_MAX_ROWS` rows on the driver; use :func:`materialize` for larger results."""
    first_rows = df.limit(SMALL_RESULT_MAX_ROWS + 1).toArrow()
    return (
        materialize(df)
        if len(first_rows) > SMALL_RESULT_MAX_ROWS
        else df.sparkSession.createDataFrame(first_rows)
    )


def release(*dfs: DataFrame) -> None:
    """Delete the tables backing :func:`materialize` results, which must not be read again. Ignore other DataFrames."""
    for df in dfs:
        if path := _scratch_table_paths.pop(df, None):
            FileSystem(df.sparkSession, path).delete()


class AppendOnlyTable:
    """A scratch table that accumulates rows across loop iterations without rewriting earlier ones."""

    def __init__(self, initial_df: DataFrame):
        self._spark = initial_df.sparkSession
        self._schema = initial_df.schema
        self._path = new_scratch_path(self._spark, "rows")
        self.append(initial_df)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        df.select(*self._schema.names).write.mode("append").parquet(self._path)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(escape_glob(self._path))
