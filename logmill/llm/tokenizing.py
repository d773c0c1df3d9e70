"""Encode texts as token ids with a ``tokenizers`` file, caching the encoding of each distinct word.

A byte-level BPE tokenizer pre-tokenizes text into words, numbers, punctuation and whitespace, and never merges across
those boundaries. This module splits texts only at positions guaranteed to be such boundaries. Each worker caches the
ids of the resulting pieces and calls the library only on cache misses, which produces identical ids many times faster.
Texts are not split for any other type of tokenizer.
"""

import json
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logmill.llm.batches import batch_by_size, to_utf8_buffer
from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120
_CHARACTERS_PER_CALL = 100_000
_WORDS_PER_LINE = 64

# The symbol that represents a space in a byte-level vocabulary.
_SPACE_SYMBOL = "\u0120"
# Possible first and second-to-last bytes of a non-ASCII whitespace character in UTF-8.
_SPACE_FIRST_BYTES = b"\xc2\xe1\xe2\xe3"
_SPACE_PENULTIMATE_BYTES = b"\xc2\x80\x81\x9a\xa0"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


class Encoder:
    """A caching encoder that adds no special tokens and disables any truncation or padding in the tokenizer file."""

    def __init__(
        self,
        tokenizer_json: str,
        specials_as_text: bool = False,
        cache_bytes: int = CACHE_BYTES,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._has_space = np.zeros(self.largest_id + 1, bool)
        self._has_space[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE_SYMBOL)
            ]
        ] = True
        config = json.loads(tokenizer_json)
        self._splits_words = _splits_words(config)
        added_token_chars = {
            character
            for token in config["added_tokens"]
            for character in token["content"]
        }
        self._marks = "".join(
            sorted(set(string.punctuation) - added_token_chars)
        ).encode()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self._cache_bytes = cache_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Null texts produce no tokens."""
        data, bounds = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            is_boundary[:-1] = self._word_starts(data)
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(split_offsets), pa.py_buffer(data)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, *buffers
        ).dictionary_encode()
        encoded = self._encode_distinct(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, piece_bounds = to_utf8_buffer(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return ids.view("<u4"), piece_bounds[split_offsets.searchsorted(bounds)] // 4

    def _encode_distinct(self, pieces: list[str]) -> list[bytes]:
        if self._known_bytes > self._cache_bytes:
            # Frequent words tend to be cached early, so evict the most recently added half.
            while self._known_bytes > self._cache_bytes // 2:
                self._known_bytes -= _CACHE_ENTRY_BYTES + sum(
                    map(len, self._known.popitem())
                )
        encoded = list(map(self._known.get, pieces))
        word_misses, other_misses = [], []
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            is_word = (
                self._splits_words
                and pieces[index][0] == " "
                and pieces[index][1:].isalpha()
            )
            (word_misses if is_word else other_misses).append(index)
        for misses, encode in (
            (word_misses, self._encode_words),
            (other_misses, self._encode_each),
        ):
            for indices in batch_by_size(
                misses, lambda index: len(pieces[index]), _CHARACTERS_PER_CALL
            ):
                batch = [pieces[index] for index in indices]
                for index, piece, ids in zip(
                    indices, batch, encode(batch), strict=True
                ):
                    encoded[index] = self._known[piece] = ids
                    self._known_bytes += _CACHE_ENTRY_BYTES + len(piece) + len(ids)
        return encoded

    def _encode_each(self, pieces: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Concatenate and encode space-prefixed words, then split the ids back into words at space-prefixed tokens."""
        lines = [
            "".join(words[start : start + _WORDS_PER_LINE])
            for start in range(0, len(words), _WORDS_PER_LINE)
        ]
        ids = b"".join(self._encode_each(lines))
        word_offsets = np.flatnonzero(self._has_space[np.frombuffer(ids, "<u4")]) * 4
        return [
            ids[start:stop]
            for start, stop in pairwise([*word_offsets.tolist(), len(ids)])
        ]

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag safe split points: whitespace after non-whitespace, punctuation after alphanumerics, and line starts."""
        content = data.tobytes()

        def is_in(byte_set: bytes) -> np.ndarray:
            return np.frombuffer(
                content.translate(bytes(byte in byte_set for byte in range(256))), bool
            )

        ends_visible = is_in(_VISIBLE_ASCII) | (
            (data > 127) & ~np.roll(is_in(_SPACE_PENULTIMATE_BYTES), 1)
        )
        begins_visible = is_in(
            _VISIBLE_ASCII
            + bytes(range(0xC0, 0x100)).translate(None, _SPACE_FIRST_BYTES)
        )
        spaces = is_in(b" \n") & np.roll(ends_visible, 1)
        punctuation = is_in(self._marks) & np.roll(
            is_in((string.ascii_letters + string.digits).encode()), 1
        )
        return (
            spaces
            | punctuation
            | (begins_visible & np.roll(spaces & (data == ord("\n")), 1))
        )


def _splits_words(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer that encodes each word independently of its context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_context_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
    )
    return is_byte_level and not alters_text and not has_context_sensitive_tokens
