"""Exact top-k inner product search between a block of queries and a block of candidates, using branch and bound.

Based on de Vries et al., "Efficient k-NN search on vertically decomposed data" (2002). Candidates are stored by
dimension, and scores are accumulated a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions contribute
at most the product of the two vectors' suffix norms. Pairs whose upper bound is below the query's k-th best score are
pruned. Once few pairs remain, the scan switches to a sparse representation and scores only those pairs.

Candidates are processed in slabs that fit in the CPU cache. Each slab uses the k-th best scores from earlier slabs as
its initial pruning thresholds.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 64
# Below this fraction of unpruned pairs, scoring them individually is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 0.05
_INT64_INFO = np.iinfo(np.int64)
_MIN_SCORE_SENTINEL = -np.finfo(float).max


class VerticalIndex:
    """Columnar index of integer vectors ``[vector, dimension]`` and their ids, with highest-norm dimensions first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        columns = vectors.T.astype(float)
        self._dimensions = np.array_split(
            np.argsort(-(columns**2).sum(axis=1), kind="stable"), _DIMENSION_BLOCKS
        )
        self._blocks = [columns[dimensions] for dimensions in self._dimensions]
        self._remaining = _suffix_norms(self._blocks)

    def contenders(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        exclude_own: bool,
        floor: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield query indices, candidate ids and scores that include each query's top ``k`` at or above ``floor``."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            excluded = (query_ids[batch, None] == self._ids) & exclude_own
            rows, columns = self.survivors(queries[batch], k, excluded, floor[batch])
            scores = self._exact_scores(queries[batch], rows, columns)
            yield _select_top_k(np.stack([start + rows, self._ids[columns], scores]), k)

    def survivors(
        self,
        queries: np.ndarray,
        k: int,
        excluded: np.ndarray,
        floor: np.ndarray | float = _MIN_SCORE_SENTINEL,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs left after pruning, sorted by query."""
        blocks = [
            queries.T[dimensions].astype(float) for dimensions in self._dimensions
        ]
        suffix_norms = _suffix_norms(blocks)
        # Bounds are computed in floating point, so use a tolerance well above any rounding error.
        tolerance = 1e-9 * suffix_norms[0] * self._remaining[0].max()
        steps = iter(range(_DIMENSION_BLOCKS))

        partial_scores = np.where(excluded, -np.inf, 0.0)
        floor = floor - tolerance
        has_floor = np.all(floor > _MIN_SCORE_SENTINEL)
        for step in steps:
            partial_scores += blocks[step].T @ self._blocks[step]
            if step == _DIMENSION_BLOCKS - 1 or (step % 2 and not has_floor):
                floor = np.maximum(
                    floor,
                    self._kth_score_of_leaders(partial_scores, blocks, step, k)
                    - tolerance,
                )
            active_mask = (
                partial_scores
                + np.outer(suffix_norms[step + 1], self._remaining[step + 1])
                >= floor[:, None]
            )
            if active_mask.mean() < _SPARSE_THRESHOLD:
                break

        rows, columns = np.nonzero(active_mask)
        scores = partial_scores[rows, columns]
        for step in steps:
            scores += np.einsum(
                "dp,dp->p", blocks[step][:, rows], self._blocks[step][:, columns]
            )
            keep_mask = (
                scores
                + suffix_norms[step + 1][rows] * self._remaining[step + 1][columns]
                >= floor[rows]
            )
            rows = rows[keep_mask]
            columns = columns[keep_mask]
            scores = scores[keep_mask]
        return rows, columns

    def _kth_score_of_leaders(
        self, partial_scores: np.ndarray, blocks: list[np.ndarray], step: int, k: int
    ) -> np.ndarray:
        """Fully score the current top candidates and return their k-th best, a lower bound on the overall k-th best."""
        if len(self._ids) <= k:
            return np.full(len(partial_scores), -np.inf)
        count = min(4 * k, len(self._ids))
        top_indices = np.argpartition(partial_scores, -count, axis=1)[:, -count:]
        scores = np.take_along_axis(partial_scores, top_indices, axis=1)
        for query_block, candidate_block in zip(
            blocks[step + 1 :], self._blocks[step + 1 :]
        ):
            scores += np.einsum(
                "dq,dql->ql", query_block, candidate_block[:, top_indices]
            )
        return np.partition(scores, -k, axis=1)[:, -k]

    def _exact_scores(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        may_overflow = (
            np.linalg.norm(queries.astype(float), axis=1).max()
            * self._remaining[0].max()
            > _INT64_INFO.max / 2
        )
        dtype = object if may_overflow else np.int64
        by_query = np.split(columns, rows.searchsorted(np.arange(1, len(queries))))
        scores = [
            self._vectors[idx].astype(dtype) @ query.astype(dtype)
            for query, idx in zip(queries, by_query)
        ]
        return (
            np.concatenate(scores)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )


def search_slabs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    slabs: Iterable[VerticalIndex],
    k: int,
    exclude_own: bool,
) -> list[np.ndarray]:
    """Return query ids, candidate ids and scores for each query's top ``k`` across slabs. Ties favor smaller ids."""
    top_k = np.empty((3, 0), np.int64)
    floor = np.full(len(queries), _MIN_SCORE_SENTINEL)
    for slab in slabs:
        top_k = _select_top_k(
            np.hstack(
                [top_k, *slab.contenders(query_ids, queries, k, exclude_own, floor)]
            ),
            k,
        )
        rows, _, scores = top_k[:, _rank_within_groups(top_k[0]) == k - 1]
        floor[rows] = scores
    return [query_ids[top_k[0]], *top_k[1:]]


def _select_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` hits per query in rank order. ``hits`` stacks query indices, candidate ids and scores."""
    rows, ids, scores = hits
    sorted_hits = hits[:, np.lexsort((ids, ~scores, rows))]
    return sorted_hits[:, _rank_within_groups(sorted_hits[0]) < k]


def _rank_within_groups(sorted_rows: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_rows)) - sorted_rows.searchsorted(sorted_rows)


def _suffix_norms(blocks: list[np.ndarray]) -> np.ndarray:
    """Return each vector's L2 norm over the dimensions from each block onward, followed by a row of zeros."""
    squared_norms = np.array(
        [(block**2).sum(axis=0) for block in blocks] + [np.zeros(blocks[0].shape[1])]
    )
    return np.sqrt(squared_norms[::-1].cumsum(axis=0)[::-1])
