"""Tests that graph operators match reference algorithms on chains, hubs and random graphs."""

import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pytest

from logmill.operators.components import connected_components
from logmill.operators.longest_paths import longest_paths
from logmill.operators.reachability import shortest_hops
from logmill.storage.scratch import new_scratch_path
from tests.support.results import to_multiset, collect_row_multiset


def distances_from(start, edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys(), hops + 1
    return distances


@pytest.mark.parametrize("links_per_chunk", [8, 100_000])
def test_connected_components_with_long_chain_hub_and_random_edges(
    frame, configure, links_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_chunk})
    rng = random.Random(4)
    chain_edges = list(pairwise(f"c{i}" for i in rng.sample(range(100), 100)))
    hub_edges = [("m", f"spoke{i}") for i in range(60)]
    random_edges = [
        (f"l{rng.randrange(60)}", f"l{rng.randrange(60)}") for _ in range(30)
    ]
    edges = [
        *chain_edges,
        *hub_edges,
        *hub_edges,
        *random_edges,
        ("self", "self"),
        ("\N{GRINNING FACE}", "\N{FULLWIDTH LATIN SMALL LETTER Z}"),
    ]

    undirected_edges = [*edges, *((neighbor, node) for node, neighbor in edges)]
    component_by_node = {
        node: min(distances_from(node, undirected_edges))
        for node, _ in undirected_edges
    }
    result_df = connected_components(
        frame(edges, "a STRING, b STRING"), links_per_chunk
    )
    assert collect_row_multiset(result_df) == to_multiset(
        pair for pair in component_by_node.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    ("chain_length", "cheap_candidates"), [(70, 1_000_000), (5, 0)]
)
def test_shortest_hops_with_chains_shortcuts_and_cycles(
    frame, chain_length, cheap_candidates
):
    rng = random.Random(5)
    dense_edges = [(-rng.randint(1, 12), -rng.randint(1, 12)) for _ in range(50)]
    edges = [
        *pairwise(range(chain_length)),
        (0, 3),
        (0, 3),
        (2, 1),
        (4, 4),
        *dense_edges,
    ]
    expected = {
        (source, target, hops)
        for source, _ in edges
        for target, hops in distances_from(source, edges).items()
        if hops
    }
    result_df = shortest_hops(
        frame([*edges, (None, 1)], "a INT, b INT"), cheap_candidates
    )
    assert collect_row_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("nodes_per_block", "spacing"), [(1000, 1), (16, 1), (16, 1_000_000)]
)
def test_longest_paths_within_and_across_blocks(frame, nodes_per_block, spacing):
    rng = random.Random(6)
    weights = {
        (graph, i * spacing): rng.choice([0, 5, 5, 9])
        for graph in "ab"
        for i in range(-3, 37)
    }
    edges = [(graph, node, node - spacing) for graph, node in weights if graph == "a"]
    edges += [
        (graph, node, rng.randrange(-6, 40) * spacing) for graph, node in [*weights] * 2
    ]

    expected = {}
    for (graph, node), weight in sorted(weights.items()):
        parents = sorted(
            {
                parent
                for *child, parent in edges
                if child == [graph, node] and (graph, parent) in expected
            }
        )
        parent = max(
            parents, key=lambda parent: expected[graph, parent][0], default=None
        )
        depth = 1 + max((expected[graph, parent][1] for parent in parents), default=0)
        expected[graph, node] = (
            weight + (expected[graph, parent][0] if parents else 0),
            depth,
            parent,
        )

    nodes_df = frame(
        [(*key, weight) for key, weight in weights.items()],
        "graph STRING, node INT, weight BIGINT",
    )
    result_df = longest_paths(
        nodes_df,
        frame([*edges, ("a", 0, None)], "graph STRING, node INT, parent INT"),
        nodes_per_block,
    )
    assert collect_row_multiset(result_df) == to_multiset(
        (*key, weight, *expected[key]) for key, weight in weights.items()
    )


@pytest.mark.parametrize(
    "search",
    [shortest_hops, lambda edges_df: connected_components(edges_df, links_per_chunk=1)],
)
def test_iterative_search_leaves_one_scratch_table(spark, frame, configure, search):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.iterdir())
    search(frame(list(pairwise(range(9))), "a INT, b INT"))
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
