"""Connected components using the alternating large-star and small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations is logarithmic in a component's size, regardless of its diameter. Before each
shuffle, every task also contracts the edges in its own partition, like a map-side combiner.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.operators.joins import lookup_join
from logmill.session import register_pickle_by_value
from logmill.storage.scratch import materialize

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Given edges ``(node, other)``, label each ``node`` with the smallest node in its ``component``.

    The root (smallest node) of each component is omitted from the result.
    """
    edges = edges.toDF("node", "other")
    materialized = None
    while True:
        deduped = edges.where(F.col("node") != F.col("other")).distinct()
        contracted = deduped.mapInPandas(
            lambda batches: _contract_partition(batches, links_per_chunk),
            deduped.schema,
        )
        materialized = materialize(contracted, replacing=materialized)
        if _is_star_forest(materialized):
            return materialized.toDF("node", "component")
        edges = _small_star(_large_star(materialized))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("other", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("uses")
    )
    return degrees.where(F.col("points") & (F.col("uses") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest out-neighbour, if there is one."""
    min_targets = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("smallest")
    )
    joined = lookup_join(edges, min_targets, ["other"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its out-neighbours to the smallest of those neighbours."""
    min_targets = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    return min_targets.union(
        lookup_join(edges, min_targets, ["node"]).select("other", "smallest")
    ).toDF("node", "other")


def _contract_partition(
    batches: Iterator[pd.DataFrame], links_per_chunk: int
) -> Iterator[pd.DataFrame]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += len(batch)
        if edge_count >= links_per_chunk:
            yield to_star_forest(pd.concat(chunk))
            chunk, edge_count = [], 0
    if chunk:
        yield to_star_forest(pd.concat(chunk))


def to_star_forest(edges: pd.DataFrame) -> pd.DataFrame:
    """Rewrite the edges so that each non-root node points directly to the smallest node in its component."""
    codes, nodes = pd.factorize(pd.concat([edges["node"], edges["other"]]), sort=True)
    endpoints = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"node": nodes[non_roots], "other": nodes[root[non_roots]]})
