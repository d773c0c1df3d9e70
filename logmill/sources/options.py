"""Options for a log table or a single read. Names are case-insensitive and values are strings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.errors import DateTimeException
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

FILE_FORMATS = ("csv", "json", "text", "tfile")
STRUCTURED_FORMATS = ("json", "csv")
MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")
DEFAULT_TABLE_NAME = "spark_log_file"

_HADOOP_PREFIX = "hadoop."
_TABLE_OPTIONS = {
    "logdir",
    "fileformat",
    "tablename",
    "schema",
    "inferschema",
    "partitiontimezone",
    "directaccess",
    "keeptornfields",
    "rewritenumbers",
    "refreshable",
    "watch",
    "withfilepath",
}

# By default, Spark's file streams ignore files over a week older than the newest one, but logs can arrive that late.
_UNLIMITED_FILE_AGE = "36500d"


class Options(Mapping[str, str]):
    """An immutable mapping of options. Later sources override earlier ones, and ``None`` values are ignored."""

    def __init__(self, *sources: Mapping[str, Any]):
        self._entries = {
            name.lower(): (name, _to_option_string(value))
            for source in sources
            for name, value in source.items()
            if value is not None
        }

    def __getitem__(self, name: str) -> str:
        return self._entries[name.lower()][1]

    def __iter__(self) -> Iterator[str]:
        return (name for name, _ in self._entries.values())

    def __len__(self) -> int:
        return len(self._entries)

    def is_on(self, name: str, default: bool = False) -> bool:
        """Return whether a boolean option is enabled."""
        return self.get(name, str(default)).lower() == "true"

    @property
    def log_dir(self) -> str:
        """The log directory to read."""
        if not self.get("logDir"):
            raise ValueError("logDir is required: name the folder that holds the logs")
        return self["logDir"]

    @property
    def file_format(self) -> str:
        """The file format, one of :data:`FILE_FORMATS`."""
        name = self.get("fileFormat", "json")
        if name.lower() not in FILE_FORMATS:
            raise ValueError(
                f"Unsupported fileFormat '{name}'. Supported formats: {', '.join(FILE_FORMATS)}"
            )
        return name.lower()

    @property
    def mode(self) -> str:
        """The parse mode for handling malformed records, one of :data:`MODES`."""
        name = self.get("mode", "PERMISSIVE")
        if name.upper() not in MODES:
            raise ValueError(
                f"Unsupported mode '{name}'. Supported modes: {', '.join(MODES)}"
            )
        return name.upper()

    @property
    def declared_schema(self) -> StructType | None:
        """The parsed ``schema`` option, or ``None`` if it is unset or blank."""
        ddl = self.get("schema", "").strip()
        return StructType.fromDDL(ddl) if ddl else None

    @property
    def reads_whole_files(self) -> bool:
        """Whether each file is read as a whole rather than line by line."""
        return self.is_on("wholetext" if self.file_format == "text" else "multiLine")

    @property
    def has_header(self) -> bool:
        """Whether each file starts with a CSV header."""
        return self.file_format == "csv" and self.is_on("header")

    @property
    def hadoop_options(self) -> dict[str, str]:
        """The ``hadoop.<key>`` options with the prefix stripped and the key's case preserved."""
        prefix_len = len(_HADOOP_PREFIX)
        return {
            name[prefix_len:]: value
            for name, value in self.items()
            if name[:prefix_len].lower() == _HADOOP_PREFIX
        }

    @property
    def parser_options(self) -> dict[str, str]:
        """The options passed through to Spark, such as ``header`` or ``timestampFormat``."""
        return {
            name: value
            for key, (name, value) in self._entries.items()
            if key not in _TABLE_OPTIONS and not key.startswith(_HADOOP_PREFIX)
        }

    def reader(
        self, spark: SparkSession, streaming: bool = False
    ) -> DataFrameReader | DataStreamReader:
        """Create a Spark reader with these options. Spark also passes them to the file system for this read only."""
        reader = (
            spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
            if streaming
            else spark.read
        )
        return reader.options(**self.parser_options | self.hadoop_options)

    def time_zone(self, spark: SparkSession) -> str:
        """Return the time zone for ``dt`` and ``hour``: ``partitionTimeZone`` if set, otherwise the session's."""
        zone = self.get("partitionTimeZone")
        if zone is None:
            return spark.conf.get("spark.sql.session.timeZone")
        if zone != "UTC":
            try:
                spark.sql("VALUES (TIMESTAMP 'epoch')").select(
                    F.from_utc_timestamp("col1", zone)
                ).collect()
            except DateTimeException as error:
                raise ValueError(f"Invalid partitionTimeZone '{zone}'") from error
        return zone

    def for_read(self, read_options: Mapping[str, Any]) -> Options:
        """Return these options merged with per-read overrides, rejecting any that change the table's identity."""
        if not read_options:
            return self
        merged = Options(self, read_options)
        table_identity = self._identity()
        merged_identity = merged._identity()
        for name in table_identity:
            if table_identity[name] != merged_identity[name]:
                raise ValueError(
                    f"Read option '{name}' cannot override the table's value with '{merged[name]}'"
                )
        return merged

    def _identity(self) -> dict[str, Any]:
        return {
            "logDir": self.get("logDir"),
            "fileFormat": self.file_format,
            "inferSchema": self.is_on("inferSchema"),
            "schema": self.declared_schema,
        }


def _to_option_string(value: Any) -> str:
    if isinstance(value, StructType):
        return value.toDDL()
    return str(value).lower() if isinstance(value, bool) else str(value)
