"""Language identification with a bidirectional RNN whose per-byte predictions are mean-pooled per document.

Texts are split into consecutive windows for batched inference, so one very long text is processed as
fast as many short ones, without truncation. Scoring is a projection and needs no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.batches import (
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    to_utf8_buffer,
)
from logmill.llm.gru import (
    PADDING,
    Network,
    predict_position_probabilities,
    init_network,
    train,
)
from logmill.llm.sampling import deterministic_uniform
from logmill.operators.joins import lookup_join
from logmill.session import register_pickle_by_value
from logmill.storage.scratch import materialize_small

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000
EXCERPT_CHARACTERS = 400
WINDOW_BYTES = 128

_WINDOW_BATCH_SIZE = 1536
_TRAINING_WINDOWS, _TRAINING_WINDOW_BYTES = 64, 48
# Digits, punctuation and spaces provide context but have zero weight.
_BYTE_VOTE_WEIGHTS = np.array(
    [chr(byte).isalpha() or byte > 127 for byte in range(256)] + [False], np.float32
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang``, its ``score`` in [0, 1] and per-language ``probabilities``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties are broken by language sort order.
        """
        return map_texts(
            text,
            self._identify,
            "struct<lang: string, score: double, probabilities: array<double>>",
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        n_languages = len(self.languages)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        pooled = (
            self._pool(texts) * has_letter[:, None]
            if n_languages
            else np.zeros((len(texts), 0))
        )
        scores = np.column_stack([np.zeros(len(texts)), pooled])
        predicted_languages = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        probabilities = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * n_languages, pooled.ravel()
        )
        columns = {
            "lang": predicted_languages,
            "score": scores.max(axis=1),
            "probabilities": probabilities,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _pool(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1], WINDOW_BYTES
            )
            weighted_probs = (
                predict_position_probabilities(self.network, windows)
                * _BYTE_VOTE_WEIGHTS[windows][:, None, :]
            )
            np.add.at(
                totals,
                text_indices[batch],
                weighted_probs.sum(axis=0, dtype=np.float64).T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-30)


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    max_examples: int = MAX_EXAMPLES,
    hidden_units: int | None = None,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train on excerpts of at most ``max_examples`` documents, roughly balanced across languages.

    Each excerpt is :data:`EXCERPT_CHARACTERS` characters from a random offset. Unlabelled rows and excerpts without
    letters are skipped; if none remain, the model has no languages. Only the text and language columns are read.
    ``hidden_units`` is per direction and defaults to two per language, with a minimum of eight. Increase ``steps``
    for more than a handful of languages.
    """
    examples = _sample_excerpts(docs, text_column, language_column, max_examples, seed)
    languages, labels = np.unique([row.lang for row in examples], return_inverse=True)
    rng = np.random.default_rng(seed)
    network = init_network(
        hidden_units or max(8, 2 * len(languages)), len(languages), rng
    )
    if examples:
        train(
            network,
            _training_batches(pa.array([row.excerpt for row in examples]), labels, rng),
            steps,
        )
    return LanguageModel(tuple(languages.tolist()), network)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all the model's) with a score of at least ``min_score``.

    All columns are preserved. Texts that are null, empty or contain no letters are dropped. The filter depends only
    on the text, so duplicate rows get the same result.
    """
    prediction = model.identify(F.col(text_column))
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return docs.filter(
        prediction.lang.isin(allowed_languages) & (prediction.score >= min_score)
    )


def _sample_excerpts(
    docs: DataFrame,
    text_column: str,
    language_column: str,
    max_examples: int,
    seed: int,
) -> list:
    """Collect a sample sorted by language. Scaling each draw by its language's row count balances the classes."""
    source_columns = {"lang": language_column, "text": text_column}
    texts = docs.select(
        *(
            F.col(column).cast("string").alias(name)
            for name, column in source_columns.items()
        )
    )
    language_counts = materialize_small(texts.groupBy("lang").count())
    max_offset = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0))
    excerpt = F.substring(
        "text",
        (deterministic_uniform("text", seed=seed + 1) * max_offset).cast("int") + 1,
        EXCERPT_CHARACTERS,
    )
    excerpts = texts.dropna().select(
        "lang",
        excerpt.alias("excerpt"),
        deterministic_uniform("text", seed=seed).alias("draw"),
    )
    valid_excerpts = lookup_join(
        excerpts.filter(F.col("excerpt").rlike(r"\p{L}")), language_counts, ["lang"]
    )
    # Prefilter so tasks emit only about twice the required rows, and deduplicate so repeated texts count once.
    sort_key = F.col("draw") * F.col("count")
    candidates = valid_excerpts.filter(
        sort_key < 2 * max_examples / max(language_counts.count(), 1)
    ).distinct()
    return sorted(
        candidates.orderBy(sort_key, "lang")
        .limit(max_examples)
        .select("lang", "excerpt")
        .collect()
    )


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of random windows indefinitely, sampling languages uniformly. Excerpts must be sorted by label."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(excerpts))
    label_offsets = sizes_to_offsets(np.bincount(labels))
    while True:
        batch_labels = rng.integers(len(label_offsets) - 1, size=_TRAINING_WINDOWS)
        excerpt_indices = rng.integers(
            label_offsets[batch_labels], label_offsets[batch_labels + 1]
        )
        text_starts = offsets[excerpt_indices]
        text_ends = offsets[excerpt_indices + 1]
        starts = np.maximum(
            rng.integers(text_starts - _TRAINING_WINDOW_BYTES // 2, text_ends),
            text_starts,
        )
        windows = _extract_windows(data, starts, text_ends, _TRAINING_WINDOW_BYTES)
        weights = _BYTE_VOTE_WEIGHTS[windows]
        yield windows, np.broadcast_to(batch_labels, windows.shape), weights / max(
            weights.sum(), 1
        )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
