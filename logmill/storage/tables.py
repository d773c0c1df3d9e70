"""Result tables with atomic commits, so that a job can be interrupted at any point and safely rerun.

Overwriting Parquet in place deletes the old rows before the new ones are complete, and cannot commit a job's
progress together with its data. Instead, each write goes to a new folder and becomes visible once a small
versioned manifest references it::

    <table>/data/write=<id>/dt=2022-11-03/part-....parquet
    <table>/manifests/1.json

Data is never deleted; :meth:`StoredTable.obsolete_folders` lists what a retention job can remove. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logmill.storage.filesystem import FileSystem, escape_glob
from logmill.storage.partitioning import BY_DAY, Partitioning
from logmill.storage.scratch import materialize, release

_log = logging.getLogger(__name__)


class StoredTable:
    """A partitioned Parquet table. All writers must specify the same partitioning; readers can omit it."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning = BY_DAY
    ):
        self._spark = spark
        self._partitioning = partitioning
        self._files = FileSystem(spark, path)
        self._version = self._latest_version()
        self._manifest = {
            "partition_by": partitioning.column,
            "partitions": {},
            "progress": {},
        }
        if self._version:
            self._manifest = json.loads(
                self._files.read_text(_manifest_name(self._version))
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._version > 0

    @property
    def progress(self) -> Mapping[str, Any]:
        """The writer's progress metadata as of the latest commit."""
        return self._manifest["progress"]

    def folders(self, partitions: Iterable[Any] | None = None) -> list[str]:
        """List the current Parquet folders of the given partitions (all by default)."""
        current_partitions = self._manifest["partitions"]
        partition_values = (
            current_partitions
            if partitions is None
            else current_partitions.keys() & set(map(str, partitions))
        )
        return [
            f"{self._files.qualified}/{current_partitions[value]}"
            for value in sorted(partition_values)
        ]

    def obsolete_folders(self) -> list[str]:
        """List the partition folders that were replaced or never committed."""
        all_folders = (
            f"{self._files.qualified}/{folder}"
            for write_dir in (
                self._files.children("data") if self._files.exists("data") else ()
            )
            for folder in self._partitions_in(f"data/{write_dir}").values()
        )
        return sorted(set(all_folders) - set(self.folders()))

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current version of the given partitions (all by default). Later writes do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(
                f"No table has been written to {self._files.qualified}"
            )
        reader = self._spark.read.schema(StructType.fromJson(self._manifest["schema"]))
        reader = reader.option("basePath", f"{self._files.qualified}/data")
        columns = [field["name"] for field in self._manifest["schema"]["fields"]]
        return reader.parquet(*map(escape_glob, self.folders(partitions))).select(
            *columns
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Any] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions (the whole table by default) and record ``progress`` in the same commit."""
        partition_column = self._manifest["partition_by"]
        if partition_column != self._partitioning.column:
            raise ValueError(
                f"{self._files.qualified} is partitioned by {partition_column}, not {self._partitioning.column}"
            )
        write_dir = f"data/write=w{uuid.uuid4().hex}"
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced_df = self._partitioning.assign(df).hint(
            "rebalance", partition_column
        )
        rebalanced_df.write.partitionBy(partition_column).parquet(
            f"{self._files.qualified}/{write_dir}"
        )

        current_partitions = self._manifest["partitions"]
        replaced_partitions = (
            current_partitions if partitions is None else set(map(str, partitions))
        )
        retained_partitions = {
            value: folder
            for value, folder in current_partitions.items()
            if value not in replaced_partitions
        }
        manifest = {
            "partition_by": partition_column,
            "schema": df.schema.jsonValue(),
            "partitions": retained_partitions | self._partitions_in(write_dir),
            "progress": {**self.progress, **(progress or {})},
        }
        self._files.publish_text(
            _manifest_name(self._version + 1), json.dumps(manifest)
        )
        self._version, self._manifest = self._version + 1, manifest
        num_written = len(manifest["partitions"]) - len(retained_partitions)
        _log.info(
            "Committed version %d of %s: %d partitions written",
            self._version,
            self._files.qualified,
            num_written,
        )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert rows into the table, rewriting only the affected partitions.

        ``combine`` reduces a DataFrame with the table's schema to one row per key. It is applied to the updates,
        and then to their union with the existing rows, so it must be associative.
        """
        updates_df = combine(updates_df)
        if not self._manifest["partitions"]:
            self.replace(updates_df, progress=progress)
            return
        updates_df = materialize(updates_df)
        affected_partitions = self._partitioning.values_in(updates_df)
        self.replace(
            combine(self.read(affected_partitions).unionByName(updates_df)),
            affected_partitions,
            progress,
        )
        release(updates_df)

    def derive_from(
        self, source: StoredTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Recompute the partitions that have changed in a source table with the same partitioning."""
        processed_partitions = self.progress.get("source", {})
        source_partitions = source._manifest["partitions"]
        changed_partitions = {
            value
            for value, _ in processed_partitions.items() ^ source_partitions.items()
        }
        if changed_partitions or not self.exists:
            self.replace(
                transform(source.read(changed_partitions)),
                changed_partitions,
                {"source": source_partitions},
            )

    def _partitions_in(self, write_dir: str) -> dict[str, str]:
        prefix = f"{self._manifest['partition_by']}="
        names = (
            name for name in self._files.children(write_dir) if name.startswith(prefix)
        )
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _manifest_name(version: int) -> str:
    return f"manifests/{version}.json"
