"""Distinguish true record boundaries from false positives without scanning a file sequentially.

A file is split into ranges, each with *candidates*: offsets where a record appears to start, each pointing to its
successor. A candidate is a true boundary if and only if it is reachable from offset 0. Reachability is computed by
pointer jumping, which doubles the distance each pointer covers per iteration: first within each range using arrays,
then across ranges using joins. A file of ``n`` ranges needs ``log2(n)`` rounds of joins over about one row per range.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.session import register_pickle_by_value
from logmill.storage.scratch import materialize

register_pickle_by_value(__name__)

_LINK_COLUMNS = ("file", "start", "entry", "end")


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each of a range's sorted candidates, return the first offset on its chain that is not in ``offsets``."""
    pointers = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def mark_reachable(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> np.ndarray:
    """Return a boolean mask of a range's sorted candidates that are reachable from ``entry``."""
    pointers = _successor_indices(offsets, successors)
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return reachable


def find_range_entries(candidates: DataFrame, max_ranges: int) -> DataFrame:
    """Find the ``entry`` offset where the chain from offset 0 of each ``file`` enters the range at ``start``.

    ``candidates`` has one row per range, with ``offsets`` and their :func:`find_chain_exits` results as ``ends``.
    ``max_ranges`` is an upper bound on the number of ranges per file. A range contained in a single record has no
    entry. ``end`` is the offset where the file's chain terminates, which is the file size unless the file is corrupt.
    """
    links = candidates.select(
        "file", "start", F.inline(F.arrays_zip("offsets", "ends"))
    ).toDF(*_LINK_COLUMNS)
    entries = candidates.select(
        "file", F.explode(F.array_union("ends", F.array(F.lit(0)))).alias("entry")
    )
    nodes = links.join(entries.distinct(), ["file", "entry"], "left_semi").withColumn(
        "reached", F.col("entry") == 0
    )
    checkpoint = None
    for _ in range((max_ranges - 1).bit_length()):
        nodes = checkpoint = materialize(nodes, replacing=checkpoint)
        next_hops = nodes.select(
            "file", F.col("entry").alias("end"), F.col("end").alias("further")
        )
        reachable = nodes.filter("reached").select(
            "file", F.col("end").alias("entry"), F.lit(True).alias("arrived")
        )
        nodes = nodes.join(next_hops, ["file", "end"], "left").join(
            reachable.distinct(), ["file", "entry"], "left"
        )
        updates = {
            "end": F.coalesce("further", "end"),
            "reached": F.coalesce("arrived", "reached"),
        }
        nodes = nodes.withColumns(updates).select(*_LINK_COLUMNS, "reached")
    return nodes.filter("reached").select(*_LINK_COLUMNS)


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor, or its own index if the successor is not in ``offsets``."""
    indices = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))
