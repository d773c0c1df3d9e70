"""Synthetic text generation and a reference word tokenizer for validating the vectorized implementation."""

import random
import re
import string

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def word_matches(text):
    return list(_WORD_PATTERN.finditer((text or "").translate(_ASCII_LOWERCASE_TABLE)))


def tokenize_words(text):
    return [match[0] for match in word_matches(text)]


def prose(seed, words, syllables="ka lo mi ne ru sa ti vo be du"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )
