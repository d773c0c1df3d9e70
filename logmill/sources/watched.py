"""A live log folder that is listed on every query execution rather than when the query is defined."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.sources import json_lines
from logmill.sources.decoding import decode_files, decode_json, distribute_splits
from logmill.sources.direct import to_arrow_uri
from logmill.sources.options import Options
from logmill.sources.parsing import parse_remaining_json
from logmill.sources.scope import Scope
from logmill.sources.store import LogStore, with_whole_file_range
from logmill.sources.walk import DistributedLister


@dataclass(frozen=True)
class WatchedFolder(LogStore):
    """A log store that lists, opens and decodes files in tasks, so a DataFrame or view always reflects the current files.

    Filters on ``app_id`` prune folders before they are listed, and filters on ``dt`` or ``hour`` prune files before
    they are opened. The trade-off is that all text passes through Python and tasks need direct file system access.
    Well-formed JSON lines are also parsed in Python if :mod:`~logmill.sources.json_lines` supports the schema.
    """

    def listing(self, options: Options, scope: Scope) -> DataFrame:
        return DistributedLister(self.spark, self._direct_root(options)).files(
            scope.app_condition()
        )

    def contents(self, options: Options, scope: Scope) -> tuple[DataFrame, str]:
        files_df = with_whole_file_range(self.files(options, scope)).withColumn(
            "content", F.lit(None).cast("binary")
        )
        return files_df, self._direct_root(options)

    def lines(self, options: Options, scope: Scope) -> DataFrame:
        if "encoding" in options or (
            options.file_format == "csv" and options.reads_whole_files
        ):
            raise ValueError(
                "A watched folder cannot be read in another encoding or as multi-line CSV"
            )
        files_df, root_uri = self.contents(options, scope)
        return decode_files(
            distribute_splits(files_df, options, root_uri), options, root_uri
        )

    def records(
        self,
        options: Options,
        scope: Scope,
        schema: StructType,
        line_filter: Column | None,
    ) -> DataFrame:
        if line_filter is not None or not json_lines.can_parse(options, schema):
            return super().records(options, scope, schema, line_filter)
        files_df, root_uri = self.contents(options, scope)
        decoded_df = decode_json(
            distribute_splits(files_df, options, root_uri), options, schema, root_uri
        )
        return parse_remaining_json(decoded_df, options, schema)

    def _direct_root(self, options: Options) -> str:
        root_uri = to_arrow_uri(self._root(options).uri, options)
        if root_uri is None:
            raise ValueError(
                f"{self.location} cannot be watched, because tasks have no direct access to it"
            )
        return root_uri
