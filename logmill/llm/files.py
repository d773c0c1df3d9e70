"""Read and write custom file formats from Spark tasks through Arrow file systems."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from logmill.session import register_pickle_by_value
from logmill.storage.filesystem import FileSystem

register_pickle_by_value(__name__)


class SharedFolder:
    """A folder accessible from every executor. File names are relative to it."""

    def __init__(self, hadoop_uri: str):
        scheme, _, path = hadoop_uri.partition(":")
        self._uri = f"{'s3' if scheme == 's3a' else scheme}:{path}"
        self._connection = None

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, root = self._connect()
        return fs.open_input_file(f"{root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success. A retried task overwrites its earlier output."""
        fs, root = self._connect()
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{name}")

    def _connect(self) -> tuple[pyarrow.fs.FileSystem, str]:
        self._connection = self._connection or pyarrow.fs.FileSystem.from_uri(self._uri)
        return self._connection


def resolve_input_folder(spark: SparkSession, folder: str) -> SharedFolder:
    """Resolve an input path the same way Spark does."""
    return SharedFolder(FileSystem(spark, folder).uri)


def resolve_output_folder(spark: SparkSession, folder: str) -> SharedFolder:
    """Resolve an output path the same way Spark does. Reject a non-empty folder to avoid overwriting data."""
    fs = FileSystem(spark, folder)
    if fs.exists() and fs.children("."):
        raise FileExistsError(f"{folder} is not empty")
    return SharedFolder(fs.uri)
