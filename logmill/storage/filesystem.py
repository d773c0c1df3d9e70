"""Single-path operations on any file system accessible to Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping

from py4j.java_gateway import get_java_class
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"
_PARQUET_READER_CLASS = "org.apache.parquet.hadoop.ParquetFileReader"


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", name)


class FileSystem:
    """A Hadoop file system wrapper rooted at one folder. Names are relative to that folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hadoop_options: Mapping[str, str] | None = None,
    ):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in (hadoop_options or {}).items():
            hadoop_conf.set(key, value)
        self._jvm = spark._jvm
        self._settings = hadoop_conf
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(folder).getFileSystem(hadoop_conf)
        self._folder = self._fs.makeQualified(self._new_path(folder))

    @property
    def qualified(self) -> str:
        """The unescaped folder path, including scheme and authority."""
        return self._folder.toString()

    @property
    def listed_uri(self) -> str:
        """The folder URI as it appears at the start of Spark's ``_metadata.file_path``."""
        return self._new_path(self.qualified).toUri().toString()

    @property
    def uri(self) -> str:
        """The folder as a fully escaped URI."""
        return self._folder.toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._path(name))

    def matches(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches the glob pattern."""
        return bool(
            self._fs.globStatus(
                self._new_path(f"{escape_glob(self.qualified)}/{pattern}")
            )
        )

    def size(self, name: str = ".") -> int:
        """Return the size in bytes of a file, or the total size of all files under a folder."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def row_groups(self, up_to: int) -> int:
        """Count the row groups in a Parquet file or folder, stopping at ``up_to``."""
        files = self._fs.listFiles(self._folder, True)
        count = 0
        while count < up_to and files.hasNext():
            file_path = files.next().getPath()
            if file_path.getName().endswith(".parquet"):
                footer = getattr(self._jvm, _PARQUET_READER_CLASS).readFooter(
                    self._settings, file_path
                )
                count += footer.getBlocks().size()
        return min(count, up_to)

    def children(self, name: str) -> list[str]:
        """List the names of a folder's immediate children."""
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        ]

    def entries(self, name: str) -> Iterator[tuple[str, bool, int, int]]:
        """Yield ``(path, is_folder, size_bytes, modified_ms)`` for each entry in a folder, or nothing if it is missing."""
        # The local file system hides its checksum files, so use the raw file system to include them.
        has_checksums = get_java_class(
            getattr(self._jvm, _CHECKSUM_FS_CLASS)
        ).isInstance(self._fs)
        raw_fs = self._fs.getRawFileSystem() if has_checksums else self._fs
        try:
            statuses = raw_fs.listStatusIterator(self._path(name or "."))
            while statuses.hasNext():
                status = statuses.next()
                path = "/".join(filter(None, [name, status.getPath().getName()]))
                yield path, status.isDirectory(), status.getLen(), status.getModificationTime()
        except Py4JJavaError as error:
            if not _is_file_not_found(error):
                raise

    def copy(self, name: str, target: FileSystem) -> None:
        """Copy a file to the same relative path under ``target``, skipping it if it no longer exists."""
        try:
            copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
            copy(
                self._fs,
                self._path(name),
                target._fs,
                target._path(name),
                False,
                self._settings,
            )
        except Py4JJavaError as error:
            if not _is_file_not_found(error):
                raise

    def delete(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._folder, True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"{self.qualified}/{name} was created by another writer"
            )

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        return folder.toString()

    def _path(self, name: str):
        return (
            self._new_path(f"{self.qualified.rstrip('/')}/{name}")
            if name != "."
            else self._folder
        )


def _is_file_not_found(error: Py4JJavaError) -> bool:
    return error.java_exception.getClass().getName() == "java.io.FileNotFoundException"
