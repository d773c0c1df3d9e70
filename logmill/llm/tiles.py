"""Executor-side steps of the Jaccard join: sketch texts and verify each tile's candidate pairs on full n-gram sets."""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from logmill.llm.batches import chunk_texts, batch_by_size
from logmill.llm.minhash import Banding, intersection_sizes, ngram_sets
from logmill.operators.components import to_star_forest
from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = "struct<fingerprint: binary, size: bigint, buckets: array<bigint>>"
SUMMARY_SCHEMA = "doc_id long, other long, links long"
PAIRS_SCHEMA = "doc_id long, other_id long, jaccard double"

_EDGE_BATCH_SIZE = 100_000
_EDGE_DTYPE = np.dtype(
    [("ids", np.int64, 2), ("copies", np.int64, 2), ("jaccard", np.float64)]
)


class _TileMember(NamedTuple):
    low: int
    high: int
    block: int
    doc_id: int
    copies: int
    buckets: np.ndarray
    grams: np.ndarray


def sketch(texts: pa.Array, n: int, banding: Banding) -> pa.Array:
    """Return the 128-bit fingerprint, size and LSH band hashes of each text's n-gram set."""
    ngrams, bounds = ngram_sets(texts, n)
    fingerprints = pa.array(
        [
            xxhash.xxh3_128_digest(ngram_set)
            for ngram_set in np.split(ngrams, bounds[1:-1])
        ],
        pa.binary(),
    )
    offsets = np.arange(len(bounds), dtype=np.int32) * banding.bands
    buckets = pa.ListArray.from_arrays(offsets, banding.buckets(ngrams, bounds).ravel())
    return pa.StructArray.from_arrays(
        [fingerprints, np.diff(bounds), buckets], ["fingerprint", "size", "buckets"]
    )


def jaccard_similarities(texts: pa.Array, other_texts: pa.Array, n: int) -> pa.Array:
    """Return the element-wise n-gram Jaccard similarity of two text arrays."""

    def jaccard(left: np.ndarray, right: np.ndarray) -> float:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (len(left) + len(right) - overlap)

    return pa.array(map(jaccard, _sets(texts, n), _sets(other_texts, n)), pa.float64())


def verified_links(
    batches: Iterator[pa.RecordBatch], n: int, threshold: float
) -> Iterator[np.ndarray]:
    """Return a partition's verified edges in arrays of bounded size. The partition must be sorted by tile."""
    tiles = groupby(_members(batches, n), attrgetter("low", "high"))
    edges = (
        _find_tile_edges(
            list({member.doc_id: member for member in tile}.values()), threshold
        )
        for _, tile in tiles
    )
    return map(np.concatenate, batch_by_size(filter(len, edges), len, _EDGE_BATCH_SIZE))


def summarize(links: np.ndarray) -> pa.RecordBatch:
    """Aggregate edges into one row per linked document.

    Each row holds the smallest id in the document's connected component and its neighbour count, including duplicates.
    """
    neighbour_counts = (
        pd.Series(links["copies"][:, ::-1].ravel()).groupby(links["ids"].ravel()).sum()
    )
    star_forest = to_star_forest(pd.DataFrame(links["ids"], columns=["node", "other"]))
    ids = neighbour_counts.index.to_numpy()
    component_ids = ids.copy()
    component_ids[ids.searchsorted(star_forest["node"])] = star_forest["other"]
    return pa.record_batch(
        {"doc_id": ids, "other": component_ids, "links": neighbour_counts.to_numpy()}
    )


def as_pairs(links: np.ndarray) -> pa.RecordBatch:
    """Return one row per edge, with the smaller id as ``doc_id``."""
    ids = links["ids"]
    return pa.record_batch(
        {
            "doc_id": ids.min(axis=1),
            "other_id": ids.max(axis=1),
            "jaccard": links["jaccard"].copy(),
        }
    )


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    for chunk in chunk_texts(texts):
        ngrams, bounds = ngram_sets(texts[chunk], n)
        yield from np.split(ngrams, bounds[1:-1])


def _members(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[_TileMember]:
    for batch in filter(len, batches):
        int_columns = (
            batch[name].to_numpy().tolist()
            for name in ("low", "high", "block", "doc_id", "copies")
        )
        buckets = batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
        yield from map(_TileMember, *int_columns, buckets, _sets(batch["text"], n))


def _find_tile_edges(members: list[_TileMember], threshold: float) -> np.ndarray:
    """Return the verified edges between a tile's two blocks, or within the single block of a diagonal tile."""
    lows, highs, blocks, ids, copies, buckets = map(np.array, list(zip(*members))[:-1])
    left = np.flatnonzero(blocks == lows)
    right = np.flatnonzero(blocks == highs)
    is_diagonal = lows[0] == highs[0]
    is_candidate = (buckets[left, None] == buckets[None, right]).any(axis=2)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if is_diagonal else is_candidate
    )
    if not len(rows):
        return np.empty(0, _EDGE_DTYPE)

    left_sets = [members[index].grams for index in left]
    right_sets = left_sets if is_diagonal else [members[index].grams for index in right]
    overlap = intersection_sizes(left_sets, right_sets)[rows, columns]
    pairs = np.column_stack([left[rows], right[columns]])
    jaccard = overlap / (
        np.array([len(member.grams) for member in members])[pairs].sum(axis=1) - overlap
    )
    pairs = pairs[jaccard >= threshold]
    jaccard = jaccard[jaccard >= threshold]
    edges = np.empty(len(pairs), _EDGE_DTYPE)
    edges["ids"], edges["copies"], edges["jaccard"] = ids[pairs], copies[pairs], jaccard
    return edges
