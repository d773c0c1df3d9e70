"""Tests that branch-and-bound top-k search matches brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from logmill.llm.bounded_scan import VerticalIndex, search_slabs
from logmill.llm.jobs import nearest_vectors
from logmill.llm.search import quantize, top_k
from logmill.llm.statements import NEAREST_VECTORS_SQL
from tests.support.results import assert_matches_sql

VECTORS_SCHEMA = "vec_id LONG, vector ARRAY<LONG>, score STRING, block STRING"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread", [1, 1000, 2**28])
@pytest.mark.parametrize("slabs", [1, 4, 170])
def test_single_block_search_is_exact_with_ties_and_beyond_float_precision(
    spread, slabs
):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (500, 20))
    rows = list(enumerate(vectors.tolist()))
    slabs_by_id_desc = [
        VerticalIndex(ids, vectors[ids])
        for ids in np.array_split(np.arange(500)[::-1], slabs)
    ]
    actual = search_slabs(
        np.arange(70), vectors[:70], slabs_by_id_desc, 5, exclude_own=True
    )
    assert list(zip(*actual)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:70], rows, 5)
    ]


def test_bounds_prune_most_pairs():
    vectors = (
        np.random.default_rng(0).normal(size=(4000, 64)) * 1000 * 0.9 ** np.arange(64)
    ).astype(np.int64)
    rows, _ = VerticalIndex(np.arange(4000), vectors).survivors(
        vectors[:20], 10, np.zeros((20, 4000), bool)
    )
    assert 200 <= len(rows) < 400


def test_scores_from_earlier_slabs_prune_entire_low_scoring_slab():
    vectors = np.random.default_rng(0).integers(-9, 10, (300, 16))
    low_norm_slab = VerticalIndex(np.arange(300), vectors)
    high_norm_slab = VerticalIndex(np.arange(300, 600), vectors * 100)
    _, ids, scores = search_slabs(
        np.arange(5), vectors[:5], [high_norm_slab, low_norm_slab], 3, exclude_own=False
    )
    rows, _ = low_norm_slab.survivors(
        vectors[:5], 3, np.zeros((5, 300), bool), floor=scores[2::3]
    )
    assert len(ids) == 15 and ids.min() >= 300 and len(rows) == 0


def test_scores_saturate_on_int64_overflow():
    vectors = np.array([[2**62, 2**62], [-(2**62), 0], [1, -1]])
    *_, scores = search_slabs(
        np.array([0]),
        vectors[:1],
        [VerticalIndex(np.arange(3), vectors)],
        3,
        exclude_own=False,
    )
    assert scores.tolist() == [2**63 - 1, 0, -(2**63)]


def test_multi_block_search_handles_duplicates_and_invalid_rows(frame):
    candidates = list(
        enumerate(np.random.default_rng(1).integers(-9, 10, (200, 6)).tolist())
    )
    candidates += [(vec_id, [9] * 6) for vec_id in range(200, 300)] + [
        (300, []),
        (301, [50]),
        (302, [0] * 6),
        (303, [-99] * 6),
    ] * 2
    queries = candidates[:304:7] + candidates[300:301]
    invalid_rows = [(None, [99] * 6), (400, None), (401, [99, None])]
    result_df = top_k(
        frame(queries + invalid_rows, VECTORS_SCHEMA),
        frame(candidates + invalid_rows, VECTORS_SCHEMA),
        4,
        block_components=400,
    )
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k(queries, candidates, 4)
    )


def test_top_k_with_fewer_than_k_candidates(frame):
    vectors_df = frame([(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    assert sorted(top_k(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == top_k(vectors_df.limit(1), vectors_df.limit(1)).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(frame):
    vectors = [[0.5, -0.0001], [math.nan], [1.0, -math.inf], [None], None]
    result_df = frame([(vector,) for vector in vectors], "v ARRAY<FLOAT>").select(
        quantize("v", 1024)
    )
    assert [value for (value,) in result_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]


def test_job_matches_reference_sql(spark, small_home):
    assert_matches_sql(
        nearest_vectors(spark, small_home), small_home, NEAREST_VECTORS_SQL
    )
