"""Longest paths in many DAGs whose node ids are in topological order.

One join per level would need as many iterations as the deepest path has edges. Instead, each graph is partitioned
into blocks of consecutive node ids, and a task resolves whole blocks of any depth, level by level, vectorized across
many graphs. A node is deferred to the next iteration only if it depends on an unresolved node in an earlier block.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.operators.joins import lookup_join
from logmill.session import register_pickle_by_value
from logmill.storage.scratch import AppendOnlyTable, materialize, release

register_pickle_by_value(__name__)

NODES_PER_BLOCK = 131_072

_RESULT_SCHEMA = "graph STRING, node BIGINT, weight BIGINT, length BIGINT, depth BIGINT, best_parent BIGINT"
_PARENT_SELECT_EXPRS = (
    "graph",
    "node AS parent",
    "length AS parent_length",
    "depth AS parent_depth",
)
_EDGE_BATCH_SIZE = 200_000
_NULL_SENTINEL = np.iinfo(np.int64).max


def longest_paths(
    nodes: DataFrame, edges: DataFrame, nodes_per_block: int = NODES_PER_BLOCK
) -> DataFrame:
    """Compute the longest path to each node, given nodes ``(graph, node, weight)`` and edges ``(graph, node, parent)``.

    ``length`` is the maximum total weight of a path ending at the node, and ``best_parent`` is the smallest
    parent on such a path. ``depth`` is the maximum number of nodes on any path to the node. An edge is ignored
    unless its parent exists in ``nodes`` and has a smaller id than its child.
    """
    nodes = nodes.toDF("graph", "node", "weight").withColumn(
        "node", F.col("node").cast("bigint")
    )
    edges = edges.toDF("graph", "node", "parent").where(F.col("parent") < F.col("node"))
    edges = edges.withColumns(
        {name: F.col(name).cast("bigint") for name in ("node", "parent")}
    ).distinct()
    edges = lookup_join(
        edges,
        nodes.select("graph", F.col("node").alias("parent")),
        ["graph", "parent"],
        "left_semi",
    )
    pending = nodes.join(edges, ["graph", "node"], "left")
    null_bigint = F.lit(None).cast("bigint")
    block = floor_to_multiple(F.col("node"), nodes_per_block)
    blocks = pending.withColumns(
        {"block": block, "parent_length": null_bigint, "parent_depth": null_bigint}
    )

    results = _walk(blocks)
    if (unresolved := results.where(F.col("length").isNull())).isEmpty():
        return results
    resolved = AppendOnlyTable(results.dropna(subset="length"))
    while not unresolved.isEmpty():
        pending = materialize(
            pending.join(unresolved, ["graph", "node"], "left_semi"), replacing=pending
        )
        parents = resolved.read().selectExpr(*_PARENT_SELECT_EXPRS)
        blocks = lookup_join(
            _merge_sparse_blocks(pending, unresolved, nodes_per_block),
            parents,
            ["graph", "parent"],
            "left",
        )
        results = _walk(blocks, replacing=results)
        resolved.append(results.dropna(subset="length"))
        unresolved = results.where(F.col("length").isNull())
    release(pending, results)
    return resolved.read()


def _walk(blocks: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    sorted_edges = blocks.repartition("graph", "block").sortWithinPartitions(
        "graph", "node"
    )
    return materialize(
        sorted_edges.mapInArrow(_process_edge_batches, _RESULT_SCHEMA), replacing
    )


def _merge_sparse_blocks(
    edges: DataFrame, nodes: DataFrame, nodes_per_block: int
) -> DataFrame:
    """Merge sparse id ranges so that the iteration count depends on graph size rather than on id distribution."""
    id_range = floor_to_multiple(F.col("node"), nodes_per_block).alias("range")
    nodes_before = F.sum("count").over(
        Window.partitionBy("graph").orderBy("range")
    ) - F.col("count")
    ranges = (
        nodes.groupBy("graph", id_range)
        .count()
        .withColumn("block", floor_to_multiple(nodes_before, nodes_per_block))
    )
    return lookup_join(edges.select("*", id_range), ranges, ["graph", "range"]).drop(
        "range", "count"
    )


def _process_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the sorted edges on block boundaries and compute path lengths for each batch."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if len(buffer) >= _EDGE_BATCH_SIZE and (
            last_block_start := np.flatnonzero(
                _mark_group_starts(buffer, "graph", "block")
            )[-1]
        ):
            yield _compute_path_lengths(buffer[:last_block_start])
            buffer = buffer[last_block_start:]
    if buffer:
        yield _compute_path_lengths(buffer)


def _mark_group_starts(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of the given columns."""
    column_codes = (
        batch[name].dictionary_encode().indices.to_numpy() for name in columns
    )
    return np.any([np.diff(codes, prepend=-1) != 0 for codes in column_codes], axis=0)


def _compute_path_lengths(edges: pa.RecordBatch) -> pa.RecordBatch:
    def get_column(name: str, fill_value: int = 0) -> np.ndarray:
        return edges[name].fill_null(fill_value).to_numpy()

    is_node_start = _mark_group_starts(edges, "graph", "node")
    graphs = np.cumsum(_mark_group_starts(edges, "graph"))
    children = np.cumsum(is_node_start) - 1
    parent_ids = get_column("parent", _NULL_SENTINEL)
    weights = get_column("weight")[is_node_start]
    nodes = pd.MultiIndex.from_arrays(
        [graphs[is_node_start], get_column("node")[is_node_start]]
    )
    parents = nodes.get_indexer(pd.MultiIndex.from_arrays([graphs, parent_ids]))
    by_parent = np.argsort(parents)
    out_offsets = parents[by_parent].searchsorted(np.arange(len(nodes) + 1))

    # Seed the frontier with rows that have no parent or whose parent was resolved in an earlier iteration.
    parent_lengths = get_column("parent_length").copy()
    parent_depths = get_column("parent_depth").copy()
    frontier = np.flatnonzero((parent_depths > 0) | (parent_ids == _NULL_SENTINEL))
    in_degrees = np.bincount(children)
    max_lengths = np.full(len(nodes), -_NULL_SENTINEL)
    max_depths = np.zeros(len(nodes), np.int64)
    while len(frontier):
        targets = children[frontier]
        np.maximum.at(max_lengths, targets, parent_lengths[frontier])
        np.maximum.at(max_depths, targets, parent_depths[frontier])
        np.subtract.at(in_degrees, targets, 1)
        ready = np.unique(targets[in_degrees[targets] == 0])
        out_degrees = out_offsets[ready + 1] - out_offsets[ready]
        frontier = by_parent[
            np.repeat(out_offsets[ready + 1] - out_degrees.cumsum(), out_degrees)
            + np.arange(out_degrees.sum())
        ]
        sources = parents[frontier]
        parent_lengths[frontier], parent_depths[frontier] = (
            max_lengths[sources] + weights[sources],
            max_depths[sources] + 1,
        )

    candidate_parents = np.where(
        parent_lengths == max_lengths[children], parent_ids, _NULL_SENTINEL
    )
    best_parents = np.minimum.reduceat(candidate_parents, np.flatnonzero(is_node_start))
    is_unresolved = in_degrees > 0
    result = edges.select(["graph", "node", "weight"]).filter(is_node_start)
    for name, values in (
        ("length", max_lengths + weights),
        ("depth", max_depths + 1),
        ("best_parent", best_parents),
    ):
        result = result.append_column(
            name, pa.array(values, mask=is_unresolved | (values == _NULL_SENTINEL))
        )
    return result
