"""Vectorized word tokenization for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. This rule can be applied
byte by byte to UTF-8, and produces the same tokens in every locale and Unicode version.
"""

import numpy as np
import pyarrow as pa

from logmill.llm.batches import to_utf8_buffer
from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def split_words(text: str | None) -> list[bytes]:
    """Split a single text into normalized words. Return an empty list for None."""
    return (text or "").encode().translate(_NORMALIZATION_TABLE).split()


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``folded`` holds the lowercased texts, each followed by a space, with every non-word byte replaced by
    a space. Word ``w`` is ``folded[starts[w]:ends[w]]``. Text ``t`` begins at byte ``text_starts[t]`` and contains
    the words from ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = to_utf8_buffer(texts)
        self.folded = np.frombuffer(
            np.insert(data, offsets[1:], SPACE)
            .tobytes()
            .translate(_NORMALIZATION_TABLE),
            np.uint8,
        )
        self.text_starts = offsets + np.arange(len(offsets))
        word_boundaries = np.flatnonzero(np.diff(self.folded != SPACE, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def joined(self) -> bytes:
        """Concatenate all words, each followed by exactly one space."""
        keep_mask = self.folded != SPACE
        keep_mask[self.ends] = True
        return self.folded[keep_mask].tobytes()

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``folded`` to code-point offsets within the corresponding original texts."""
        continuations = np.flatnonzero(self.folded & 0xC0 == 0x80)
        text_starts = self.text_starts[text_indices]
        return (
            positions
            - text_starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(text_starts)
            )
        )
