"""Tests that quality rules are learned, stay sparse, and evaluate the same in Spark as in training."""

import math

import numpy as np
import pytest

from logmill.llm.jobs import quality_scores, read_table
from logmill.llm.quality import score_quality, text_statistics, train_quality_rules
from logmill.llm.rules import Condition, RuleEnsemble, fit_rule_ensemble
from tests.llm.prose import prose
from tests.support.results import get_plan_node_names

LABELS_SCHEMA = "doc_id LONG, quality INT, text STRING"


def test_probability_is_sigmoid_of_summed_rule_weights(frame):
    rule = Condition("x", True, 1.0), Condition("y", False, 5.0)
    model = RuleEnsemble(-1.0, {rule: 3.0, rule[:1]: -0.5})
    df = frame([(1.0, 0.0), (2.0, 5.0), (2.0, 6.0), (None, None)], "x DOUBLE, y DOUBLE")
    expected = [1 / (1 + math.exp(-logit)) for logit in (-1, 1.5, -1.5, -1)]
    assert [
        value for (value,) in df.select(model.probability()).collect()
    ] == pytest.approx(expected)
    assert str(model) == "-1.00\n+3.00 if x > 1 and y <= 5\n-0.50 if x > 1"


def test_fit_recovers_conjunction_with_few_rules(frame):
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.6) & (features[:, 2] <= 0.5)).astype(float)
    model = fit_rule_ensemble(features[:2000], "abcd", labels[:2000], penalty=0.01)
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {(cond.feature, cond.above) for cond in top_rule} == {
        ("a", True),
        ("c", False),
    } and len(model.weights) < 12
    predictions_df = frame(
        features[2000:].tolist(), "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    ).select(model.probability() > 0.5)
    assert np.mean(np.ravel(predictions_df.collect()) == labels[2000:]) > 0.98
    assert fit_rule_ensemble(features, "abcd", labels, penalty=1.0).weights == {}


def test_text_statistics_for_short_text(frame):
    (row,) = text_statistics(
        frame([(1, "Ab, 12 #!\nx\nx")], "key INT, text STRING"), "key"
    ).collect()
    expected = (
        math.log(6),
        13 / 5,
        math.log(8 / 3),
        0.8,
        math.log(5, 6),
        1 / 3,
        1 / 13,
        2 / 13,
        1 / 13,
        0.2,
        0.2,
    )
    assert row[1:] == pytest.approx(expected)


def test_scores_edge_case_rows_in_jvm_without_shuffle(documents, frame):
    def low_quality_text(seed, num_words):
        return prose(seed, num_words).replace(" ", "### ")

    training_rows = [
        (doc_id, (prose if doc_id % 3 else low_quality_text)(doc_id, 50))
        for doc_id in range(60)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0), "") for doc_id in range(60)] + [
        (1, None, ""),
        (777, 0, ""),
        (None, 1, ""),
    ]
    rules = train_quality_rules(documents(training_rows), frame(labels, LABELS_SCHEMA))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, prose(70, 50)),
        (3, prose(70, 50)),
        (None, low_quality_text(71, 200_000)),
    ]
    scored_df = score_quality(documents(edge_cases), rules)
    scores = [row.score for row in scored_df.collect()]
    assert (
        0 <= scores[0] == scores[1] <= 1
        and scores[2] == scores[3] > 0.9
        and scores[4] < 0.1
    )
    assert not [
        name
        for name in get_plan_node_names(scored_df)
        if "Python" in name or "Exchange" in name
    ]


def test_training_without_labels_gives_neutral_scores(documents, frame):
    rules = train_quality_rules(documents([]), frame([], LABELS_SCHEMA))
    assert score_quality(documents([(1, "text")]), rules).collect() == [(1, 0.5)]
    assert score_quality(documents([]), rules).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, medium_home):
    scores_df = quality_scores(spark, medium_home)
    rows = (
        scores_df.filter("held_out")
        .join(read_table(spark, medium_home, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.8
        )
