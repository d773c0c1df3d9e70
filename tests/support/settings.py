"""Settings that make Spark and the library treat small inputs as they would treat larger ones."""

from unittest.mock import patch

from logmill.sources import snapshots

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def force_snapshot_repartitioning():
    """Within the block, every snapshot is worth many tasks, and texts of a few lines count as long."""
    return patch.multiple(
        snapshots, BYTES_PER_TASK=1, LONG_TEXT_BYTES=200, LINES_PER_RUN=7
    )


def disable_listing_broadcast():
    """Within the block, no listing is small enough to be broadcast."""
    return patch.multiple(
        snapshots, BROADCAST_LISTING_BYTES=0, BROADCAST_LISTING_FILES=0
    )
