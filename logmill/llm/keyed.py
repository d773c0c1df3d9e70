"""Column expressions for keyed pseudorandom choices and format-preserving text replacement."""

import hashlib
import string
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Classes of interchangeable characters: digits, plus each script's vowels and consonants in lower and upper case.
_LOWER_ALPHABETS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "çñčšžłř",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщй",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
ALPHABETS = (string.digits, *_LOWER_ALPHABETS, *map(str.upper, _LOWER_ALPHABETS))
HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")


def hmac_sha256(spark: SparkSession, key: bytes, message: Column) -> Column:
    """Compute the 32-byte HMAC-SHA256 (RFC 2104) of ``message``.

    The key is passed through a scalar subquery because a literal would leak into query plans and the event log.
    """
    key_block = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    padded_keys = (bytes(byte ^ pad for byte in key_block) for pad in (0x36, 0x5C))
    inner_key, outer_key = (
        spark.sql("SELECT * FROM VALUES (?)", [padded]).scalar()
        for padded in padded_keys
    )
    return F.unhex(
        F.sha2(
            F.concat(
                outer_key,
                F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256)),
            ),
            256,
        )
    )


def draw(seed: Column, salt: Column | int, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``. Vary ``salt`` to draw multiple values from one seed."""
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(upper_bound)).cast("int")


def seeded_choice(seed: Column, salt: Column | int, options: Sequence[str]) -> Column:
    """Deterministically choose one of ``options``, which must not contain spaces."""
    return F.get(F.split(F.lit(" ".join(options)), " "), draw(seed, salt, len(options)))


def scramble(
    text: Column, seed: Column, alphabets: Sequence[str] = ALPHABETS
) -> Column:
    """Replace each character with one from the same alphabet, preserving unlisted characters such as punctuation."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = F.get(
            F.filter(
                F.split(F.lit(" ".join(alphabets)), " "), lambda x: x.contains(char)
            ),
            0,
        )
        return F.coalesce(
            F.substr(alphabet, draw(seed, index, F.length(alphabet)) + 1, F.lit(1)),
            char,
        )

    return F.array_join(F.transform(split_characters(text), replace_char), "")


def split_characters(text: Column) -> Column:
    """Split ``text`` into an array of strings, one per code point."""
    return F.array_remove(F.split(text, ""), "")


def in_case_of(text: Column, model: Column) -> Column:
    """Uppercase ``text`` at each position where ``model`` has an uppercase letter."""

    def match_case(char: Column, index: Column) -> Column:
        return F.when(
            F.substr(model, index + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(char)
        ).otherwise(char)

    return F.array_join(F.transform(split_characters(text), match_case), "")


def without_layout(text: Column) -> Column:
    """Strip all characters except ASCII letters and digits."""
    return F.regexp_replace(text, "[^0-9A-Za-z]", "")


def in_layout_of(text: Column, model: Column) -> Column:
    """Fill the alphanumeric positions of the template ``model`` from ``text``, appending any remaining characters."""

    def fill_position(char: Column, index: Column) -> Column:
        text_position = F.length(without_layout(F.left(model, index + 1)))
        return F.when(without_layout(char) == "", char).otherwise(
            F.substr(text, text_position, F.lit(1))
        )

    formatted = F.array_join(F.transform(split_characters(model), fill_position), "")
    return F.concat(formatted, F.substr(text, F.length(without_layout(model)) + 1))
