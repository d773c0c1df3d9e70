"""Tests that the MinHash LSH join finds the same similar pairs as a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logmill.llm.jaccard import JaccardJoin
from logmill.llm.jobs import near_duplicates, read_table
from logmill.llm.minhash import Banding, ngram_sets
from tests.llm.prose import prose, tokenize_words
from tests.support.results import collect_sorted_column, to_multiset


def get_shingles(text):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[start : start + 5]) or (text or "")
        for start in range(max(len(words) - 4, 1))
    )


def brute_force_similar_pairs(rows):
    shingle_sets = sorted((doc_id, get_shingles(text)) for doc_id, text in rows)
    pairs = (
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def brute_force_clusters(rows):
    edges = brute_force_similar_pairs(rows)
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for id_a, id_b, _ in edges:
        merged = clusters[id_a] | clusters[id_b]
        clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), sum(doc_id in edge[:2] for edge in edges))
        for doc_id in clusters
    )


def mutate_text(text, seed, n_changes):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"x{rng.random()}"[:8].replace(".", "")
    return " ".join(words)


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding.for_recall(0.8, 0.9, 128) == Banding(bands=13, rows=8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        text for seed in range(400) for text in (prose(seed, 104), f"{prose(seed, 84)}")
    ]
    buckets = Banding(24, 5).buckets(*ngram_sets(pa.array(texts), 5))
    assert np.mean(buckets[::2] == buckets[1::2]) == pytest.approx(0.8**5, abs=0.02)


def test_dense_clusters_chains_and_edge_cases_match_brute_force_across_blocks(
    documents,
):
    base_text = prose(0, 120)
    long_text = prose(1, 100_000)
    chain_words = prose(2, 400).split()
    texts = [mutate_text(base_text, seed, seed % 4) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose(3, 60)} {prose(seed, 25)}" for seed in range(100, 130)]
    texts += [
        prose(4, 104),
        prose(4, 84),
        prose(4, 83),
        long_text,
        f"{prose(5, 5000)} {long_text}",
    ]
    texts += [
        None,
        "",
        "?!",
        "?!",
        "...",
        "One two",
        "one, TWO!",
        "two one",
        "one two three",
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    join = JaccardJoin(documents(rows).repartition(3), block_documents=8)
    expected = brute_force_clusters(rows)
    assert sorted(join.classes().collect()) == expected
    assert collect_sorted_column(join.one_of_each_class(), "doc_id") == sorted(
        {cluster_id for _, cluster_id, _ in expected}
    )

    representatives = dict(join.membership().collect())
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    assert representatives == {
        doc_id: min(other for other in shingles if shingles[other] == shingles[doc_id])
        for doc_id in shingles
    }
    distinct_rows = [
        (doc_id, text) for doc_id, text in rows if representatives[doc_id] == doc_id
    ]
    assert to_multiset(join.pairs().collect()) == to_multiset(
        brute_force_similar_pairs(distinct_rows)
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(documents, monkeypatch):
    def assert_no_candidates(batches, **_):
        assert not any(map(len, batches))
        return []

    monkeypatch.setattr("logmill.llm.jaccard.verified_links", assert_no_candidates)
    text = prose(0, 100)
    join = JaccardJoin(
        documents([(doc_id, f"{text} {doc_id // 2}") for doc_id in range(3000)])
    )
    assert sorted(join.classes().collect()) == [
        (doc_id, 0, 2999) for doc_id in range(3000)
    ]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(documents):
    text = prose(0, 200)
    docs = documents(
        [
            (7, text),
            (7, text),
            (8, mutate_text(text, 0, 1)),
            (9, "other"),
            (9, "text"),
            (None, "no id"),
        ]
    )
    join = JaccardJoin(docs)
    assert sorted(join.classes().collect()) == [(7, 7, 1), (8, 7, 1), (9, 9, 0)]
    deduped = join.one_of_each_class()
    assert deduped.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduped.collect()) == [7, 9] and set(
        deduped.collect()
    ) < set(docs.collect())


def test_handles_empty_table(documents):
    assert JaccardJoin(documents([])).one_of_each_class().collect() == []


def test_near_duplicates_job_matches_brute_force(spark, small_home):
    rows = read_table(spark, small_home, "documents").select("doc_id", "text").collect()
    assert sorted(near_duplicates(spark, small_home).collect()) == brute_force_clusters(
        rows
    )
