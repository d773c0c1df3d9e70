"""Tests for soft domain classification, fitting sampling rates to domain targets, and resampling at those rates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmill.llm.domains import train_domain_classifier
from logmill.llm.jobs import balance_domains, domain_mixture, read_table
from logmill.llm.mixing import fit_mixture
from tests.llm.prose import prose
from tests.support.results import to_multiset, get_plan_node_names

MEMBERSHIPS_SCHEMA = "doc_id LONG, n_tokens LONG, posteriors ARRAY<DOUBLE>, rate STRING"


def test_posteriors_depend_on_text_and_are_soft_for_mixed_documents(documents, frame):
    law, code = "lex us ita", "def int ()"
    rows = [
        (doc_id, prose(doc_id, 80, code if doc_id % 2 else law)) for doc_id in range(20)
    ]
    rows += [
        (20, f"{prose(0, 10, law)} {prose(0, 10, code)}"),
        (21, None),
        (22, " "),
        (None, prose(1, 200_000, law)),
    ]
    docs = documents([*rows, rows[19]])
    labels = [(doc_id, "code" if doc_id % 2 else "law") for doc_id in range(10)] + [
        (11, None),
        (99, "lost"),
        (0, "law"),
    ]
    classifier = train_domain_classifier(
        docs, frame(labels, "doc_id LONG, topic STRING"), "topic"
    )
    scored = classifier.posteriors(docs)
    actual = {row.doc_id: (row.n_tokens, row.posteriors) for row in scored.collect()}
    assert classifier.domains == ("code", "law")
    assert actual[18] == (80, pytest.approx([0, 1], abs=0.01)) and actual[19] == (
        160,
        pytest.approx([1, 0], abs=0.01),
    )
    assert actual[20] == (20, pytest.approx([0.5, 0.5], abs=0.3))
    assert actual[21] == actual[22] == (0, [0.5, 0.5]) and actual[None] == (
        200_000,
        pytest.approx([0, 1]),
    )
    assert not [
        name
        for name in get_plan_node_names(scored)
        if "Python" in name or "Arrow" in name
    ]


def test_overlapping_domains_meet_targets_within_rate_bounds(frame):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([1.5, 0.4, 0.3], 400)
    rows = [
        (doc_id, int(token_counts[doc_id]), posteriors[doc_id].tolist(), "")
        for doc_id in range(400)
    ]
    memberships = frame([*rows, (400, None, None, "")], MEMBERSHIPS_SCHEMA)
    mixture = fit_mixture(
        memberships, "abc", {"a": 3, "b": 4, "c": 3}, total_tokens=40_000, max_rate=3.0
    )
    rates = np.array([row.rate for row in mixture.rates.orderBy("doc_id").collect()])[
        :400
    ]
    assert mixture.converged and rates.min() == 0 and rates.max() <= 3
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [12_000, 16_000, 12_000], rel=1e-3
    )


def test_infeasible_target_is_approximated_and_reported_as_not_converged(frame):
    memberships = frame(
        [(1, 100, [1.0, 0.0], ""), (2, 10, [0.0, 1.0], "")], MEMBERSHIPS_SCHEMA
    )
    mixture = fit_mixture(
        memberships, "ab", {"a": 1, "b": 1}, total_tokens=100, max_rate=2.0
    )
    assert not mixture.converged and mixture.expected == pytest.approx(
        {"a": 50, "b": 20}, rel=1e-3
    )
    assert fit_mixture(memberships, "ab", {"a": 1, "b": 1}, max_rate=2.0).targets == {
        "a": 20,
        "b": 20,
    }
    with pytest.raises(ValueError, match="unknown domains"):
        fit_mixture(memberships, "ab", {"z": 1})


def test_resampling_duplicates_and_drops_entire_rows(documents, frame):
    memberships = frame(
        [(1, 5, [1.0, 0.0], ""), (None, 5, [1.0, 0.0], ""), (3, 5, [0.0, 1.0], "")],
        MEMBERSHIPS_SCHEMA,
    )
    docs = documents([(1, "twice"), (None, None), (3, "never")])
    sampled = fit_mixture(
        memberships, "ab", {"a": 1}, total_tokens=20, tolerance=1e-6
    ).draw(docs)
    assert sampled.dtypes == docs.dtypes and to_multiset(
        sampled.collect()
    ) == to_multiset(docs.collect()[:2] * 2)


@pytest.mark.parametrize("rows", [[], [(1, "no label anywhere", None)]])
def test_balancing_without_labels_leaves_documents_unchanged(frame, rows):
    docs = frame(rows, "doc_id LONG, text STRING, topic STRING")
    assert balance_domains(docs, "topic").draw(docs).collect() == rows


def test_domain_mixture_job_matches_target_weights_on_true_languages(
    spark, medium_home
):
    weights = {"en": 0.25, "de": 0.25, "fr": 0.3, "es": 0.2}
    mixed = domain_mixture(spark, medium_home, weights=weights).join(
        read_table(spark, medium_home, "documents"), "doc_id"
    )
    assert mixed.filter("domain = lang").count() > 950
    token_counts = dict(
        mixed.groupBy("lang").agg(F.sum(F.col("copies") * F.col("n_tokens"))).collect()
    )
    assert {
        lang: count / sum(token_counts.values()) for lang, count in token_counts.items()
    } == pytest.approx(weights, abs=0.03)
