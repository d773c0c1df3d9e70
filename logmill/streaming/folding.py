"""Merge a stream into a stored table with exactly-once semantics.

Logs can arrive days late and must not be dropped, so no watermark could ever evict state from Spark's state store.
The stored table holds the state instead: each micro-batch is aggregated and merged into the affected partitions, and
the executors keep no state between batches.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from logmill.storage.filesystem import FileSystem
from logmill.storage.partitioning import Partitioning
from logmill.storage.tables import StoredTable
from logmill.streaming.feeds import Feed

_log = logging.getLogger(__name__)


def merge_into_table(
    feed: Feed,
    combine: Callable[[DataFrame], DataFrame],
    output: str,
    partitioning: Partitioning,
) -> StoredTable:
    """Merge new data into the table at ``<output>/table``; see :meth:`StoredTable.merge` for ``combine``.

    The batch ID is committed with the batch's rows, so a batch that Spark replays after a restart is skipped.
    """
    spark = feed.stream.sparkSession
    path = f"{output}/table"
    if StoredTable(spark, path).progress and not FileSystem(spark, output).exists(
        "checkpoint"
    ):
        raise FileNotFoundError(
            f"{output} has lost its checkpoint, so it is unknown which logs its table holds"
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch.sparkSession, path, partitioning)
        if batch_id > table.progress.get("batch_id", -1):
            table.merge(batch, combine, {"batch_id": batch_id})
        else:
            _log.info("Skipping batch %d, which %s already holds", batch_id, path)

    feed.catch_up(merge_batch, output)
    table = StoredTable(spark, path, partitioning)
    if not table.exists:
        table.merge(feed.no_rows(), combine)
    return table
