"""Streaming sources that pass micro-batches to monitoring jobs as static DataFrames.

In a snapshot, a line is valid only once its file appears in the listing, and the two tables may arrive in any order.
Both are therefore streamed, and events from unlisted files are buffered in a table until a later batch lists them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.joins import lookup_join
from logmill.sources.events import read_events
from logmill.sources.home import EVENT_LOGS, open_logs
from logmill.sources.snapshots import LineSnapshot
from logmill.storage.partitioning import Partitioning
from logmill.storage.scratch import materialize, release
from logmill.storage.tables import StoredTable

# Replaying a batch requires the previous batch's pending events, so the last two states are retained.
_BY_PARITY = Partitioning("parity")


@dataclass(frozen=True)
class Feed:
    """A stream with per-batch hooks: ``admit`` optionally selects the rows to process and ``shape`` transforms them."""

    stream: DataFrame
    admit: Callable[[DataFrame, int], DataFrame] | None = None
    shape: Callable[[DataFrame], DataFrame] = lambda df: df

    def shaped(self, transform: Callable[[DataFrame], DataFrame]) -> Feed:
        """Return a copy of this feed that uses ``transform`` as its batch transformation."""
        return replace(self, shape=transform)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the feed's output schema."""
        return self.shape(
            self.stream.sparkSession.createDataFrame([], self.stream.schema)
        )

    def catch_up(
        self, process_batch: Callable[[DataFrame, int], None], output: str
    ) -> None:
        """Process all data that has arrived since the last checkpoint under ``output``, then stop.

        After a restart, the last batch may be replayed with the same batch ID and rows.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            if self.admit is None:
                process_batch(self.shape(batch), batch_id)
                return
            materialized_batch = materialize(batch)
            process_batch(
                self.shape(self.admit(materialized_batch, batch_id)), batch_id
            )
            release(materialized_batch)

        writer = self.stream.writeStream.foreachBatch(handle_batch).option(
            "checkpointLocation", f"{output}/checkpoint"
        )
        writer.trigger(availableNow=True).start().awaitTermination()


def create_event_feed(
    spark: SparkSession,
    location: str,
    kinds: Sequence[str],
    fields: Sequence[str],
    output: str,
    **options: Any,
) -> Feed:
    """Create a feed that delivers each event of the given kinds, with its ``app_id``, in exactly one batch."""
    events = read_events(
        spark,
        location,
        kinds,
        fields,
        origin=["path", "app_id"],
        streaming=True,
        **options,
    )
    logs = open_logs(spark, location, EVENT_LOGS, streaming=True, **options)
    if not isinstance(logs.store, LineSnapshot):
        return Feed(events)
    # File listing rows are not events. They are included only to trigger a micro-batch.
    combined = events.unionByName(logs.files().select("path"), allowMissingColumns=True)
    return Feed(
        combined,
        partial(
            _admit_listed_events,
            location=location,
            options=options,
            waiting_path=f"{output}/waiting",
        ),
    )


def _admit_listed_events(
    batch: DataFrame, batch_id: int, location: str, options: dict, waiting_path: str
) -> DataFrame:
    """Buffer events from unlisted files and return the rest.

    Pending events are committed first, so a replay returns the same rows even if the listing has changed.
    """
    spark, parity = batch.sparkSession, batch_id % 2
    pending_table = StoredTable(spark, waiting_path, _BY_PARITY)
    events = batch.dropna(subset="event")
    if pending_table.folders([1 - parity]):
        events = events.unionByName(pending_table.read([1 - parity]).drop("parity"))
    if batch_id > pending_table.progress.get("batch_id", -1):
        listed_paths = (
            open_logs(spark, location, EVENT_LOGS, **options).files().select("path")
        )
        unlisted_events = lookup_join(
            events, listed_paths, ["path"], "left_anti"
        ).withColumn("parity", F.lit(parity))
        pending_table.replace(unlisted_events, [parity], {"batch_id": batch_id})
    if not pending_table.folders([parity]):
        return events
    return lookup_join(
        events,
        pending_table.read([parity]).select("path").distinct(),
        ["path"],
        "left_anti",
    )
