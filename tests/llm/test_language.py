"""Tests for GRU language identification: training, full-document inference and edge-case inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmill.llm.gru import (
    PADDING,
    Network,
    predict_position_probabilities,
    loss_and_gradient,
    init_network,
)
from logmill.llm.jobs import document_languages, read_table
from logmill.llm.language import filter_by_language, train_language_model
from tests.llm.prose import prose
from tests.support.results import collect_sorted_column

# Three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ung ver ei tz", "cc": "жи во да ну ка"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 30, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled", None), rows[0]]
    return train_language_model(
        spark.createDataFrame(rows, "text STRING, lang STRING"), steps=60
    )


def identify(model, docs):
    predictions = docs.select("doc_id", model.identify(F.col("text")).alias("answer"))
    return {row.doc_id: row.answer for row in predictions.collect()}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(param.astype(float) for param in init_network(3, 2, rng)))
    windows = np.array([[1, 2], [2, 3], [1, 1], [3, PADDING]], np.int16)
    batch = windows, rng.integers(2, size=windows.shape), rng.random(windows.shape)
    _, gradients = loss_and_gradient(network, *batch)
    for name, weights, gradient in zip(network._fields, network, gradients):
        epsilon = rng.normal(size=weights.shape) * 1e-6
        loss_plus, loss_minus = (
            loss_and_gradient(network._replace(**{name: weights + delta}), *batch)[0]
            for delta in (epsilon, -epsilon)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * epsilon).sum(), rel=1e-4
        ), name


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = init_network(4, 3, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]], np.int16).T
    mid_probs = predict_position_probabilities(network, windows)[1]
    assert not np.allclose(mid_probs[:, 0], mid_probs[:, 1]) and not np.allclose(
        mid_probs[:, 0], mid_probs[:, 2]
    )
    padded = np.vstack([windows, np.full((5, 3), PADDING, np.int16)])
    assert np.allclose(
        predict_position_probabilities(network, padded)[1], mid_probs, atol=1e-5
    )


def test_identifies_language_of_unseen_texts(model, documents):
    predictions = identify(
        model,
        documents(
            list(
                enumerate(prose(99, 12, syllables) for syllables in SYLLABLES.values())
            )
        ),
    )
    assert (
        [predictions[doc_id].lang for doc_id in range(3)]
        == list(SYLLABLES)
        == list(model.languages)
    )
    assert all(
        pred.score > 0.8 and sum(pred.probabilities) == pytest.approx(1)
        for pred in predictions.values()
    )


def test_long_text_is_scored_without_truncation(model, documents):
    prefix = prose(1, 30_000, SYLLABLES["aa"])
    body = prose(2, 90_000, SYLLABLES["bb"])
    (pred,) = identify(model, documents([(1, f"{prefix} {body}")])).values()
    letter_counts = [len(part.replace(" ", "")) for part in (prefix, body)]
    assert pred.lang == "bb" and pred.score == pytest.approx(
        letter_counts[1] / sum(letter_counts), abs=0.05
    )


def test_texts_without_letters_are_undetermined(model, documents):
    predictions = identify(model, documents([(1, None), (2, ""), (None, "12 + 3 €😀")]))
    assert [(pred.lang, pred.score) for pred in predictions.values()] == [
        ("und", 0.0)
    ] * 3


def test_filter_drops_low_confidence_and_excluded_languages(model, documents):
    text_aa, text_bb = (prose(5, 40, SYLLABLES[lang]) for lang in ("aa", "bb"))
    docs = documents(
        [
            (1, text_aa),
            (1, text_aa),
            (2, text_bb),
            (3, f"{text_aa} {text_bb}"),
            (4, "42"),
            (5, None),
        ]
    )
    filtered = filter_by_language(docs, model, min_score=0.8)
    assert filtered.columns == docs.columns and collect_sorted_column(
        filtered, "doc_id"
    ) == [1, 1, 2]
    assert collect_sorted_column(
        filter_by_language(docs, model, min_score=0.8, languages=["bb"]), "doc_id"
    ) == [2]


def test_model_trained_on_empty_corpus_predicts_undetermined(frame, documents):
    model = train_language_model(frame([], "text STRING, lang STRING"))
    assert identify(model, documents([(1, "words")])) == {1: ("und", 0.0, [])}
    assert identify(model, documents([])) == {}


def test_document_languages_job_is_accurate_on_held_out_set(spark, medium_home):
    predictions = document_languages(spark, medium_home).join(
        read_table(spark, medium_home, "documents"), "doc_id"
    )
    rows = predictions.select(
        "held_out", "score", F.expr("lang = lang_pred AS right")
    ).collect()
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.right for row in rows if row.held_out]) > 0.97
