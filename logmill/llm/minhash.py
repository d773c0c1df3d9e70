"""Vectorized word n-gram hashing, MinHash LSH banding and exact set intersection sizes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from logmill.llm.batches import sizes_to_offsets, concat_ranges
from logmill.llm.words import SPACE, TokenizedTexts
from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# An odd number close to 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that still achieve ``recall`` at ``threshold``, minimising false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hash functions cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return bucket hashes, indexed ``[set, band]``, for the non-empty sets delimited by ``offsets``.

        Each band is seeded separately so that bands do not share buckets.
        """
        keys = (ngrams >> 32).astype(np.uint32)
        multipliers = (
            _mix_hashes(
                np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        hashes = np.repeat(
            _mix_hashes(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None],
            len(offsets) - 1,
            axis=1,
        )
        for row in multipliers.reshape(self.rows, self.bands):
            hashes = _mix_hashes(
                hashes
                + np.stack(
                    [np.minimum.reduceat(keys * factor, offsets[:-1]) for factor in row]
                )
            )
        return hashes.T.view(np.int64)


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word n-gram hashes as a flat array, plus per-text offsets.

    A text with fewer than ``n`` words yields one n-gram. A text with no words yields a hash of its raw content, so
    it only matches identical texts.
    """
    words = TokenizedTexts(texts)
    word_counts = words.counts
    # Zero-pad each text so that short texts still form a full n-gram.
    padded_offsets = sizes_to_offsets(word_counts + n)
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = _word_hashes(words)
    for text_index in np.flatnonzero(word_counts == 0).tolist():
        padded[padded_offsets[text_index]] = xxhash.xxh3_64_intdigest(
            (texts[text_index].as_py() or "").encode()
        )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(n):
        rolling_hashes *= _MIX_MULTIPLIERS[0]
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    sizes = np.maximum(word_counts - n + 1, 1)
    ngrams = _mix_hashes(rolling_hashes[concat_ranges(padded_offsets[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)
    for text_ngrams in np.split(ngrams, offsets[1:-1]):
        text_ngrams.sort()
    is_first = ngrams != np.roll(ngrams, 1)
    is_first[offsets[:-1]] = True
    return ngrams[is_first], sizes_to_offsets(is_first)[offsets]


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying their incidence matrices."""
    sets = left if right is left else [*left, *right]
    members = np.concatenate(sets)
    order = members.argsort()
    members = members[order]
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_first = np.concatenate([[True], members[1:] != members[:-1]])
    is_shared = ~(is_first & np.roll(is_first, -1))
    columns = np.cumsum(is_first[is_shared]) - 1
    set_indices = set_indices[is_shared]

    sizes = np.zeros((len(left), len(right)))
    n_columns = int(columns.max(initial=-1)) + 1
    block_width = max(_MATRIX_CELLS // len(sets), 1)
    for block_start in range(0, n_columns, block_width):
        block = slice(*columns.searchsorted([block_start, block_start + block_width]))
        incidence = np.zeros(
            (len(sets), min(block_width, n_columns - block_start)), np.float32
        )
        incidence[set_indices[block], columns[block] - block_start] = 1
        sizes += incidence[: len(left)] @ incidence[-len(right) :].T
    if right is left:
        np.fill_diagonal(sizes, list(map(len, left)))
    return sizes


def _word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Compute each word's polynomial hash: sum ``byte * base**position``, then divide by the power at its start."""
    terms = _powers(_HASH_BASE, len(words.folded))
    terms *= words.folded ^ SPACE
    inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(words.folded))
    return _mix_hashes(
        np.add.reduceat(terms, words.starts) * inverse_powers[words.starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    return np.outer(
        np.cumprod(np.full(count // len(low_powers) + 1, low_powers[-1])), low_powers
    ).ravel()[:count]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)
