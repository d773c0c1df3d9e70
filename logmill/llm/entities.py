"""PII entity kinds: detection patterns, mention normalisation and surrogate generation."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.llm import names
from logmill.llm.keyed import (
    HEX_ALPHABETS,
    split_characters,
    draw,
    in_case_of,
    in_layout_of,
    scramble,
    without_layout,
)

# Word characters in the Latin, Greek and Cyrillic scripts. Text in other scripts may be directly adjacent to an entity.
WORD_CHARS = r"\w\u00c0-\u052f"
# A standalone lower-case word never starts an entity. Checking this first skips the entity patterns for most words.
PLAIN_WORD_PATTERN = r"[a-z\u00df-\u00ff]*+[,.]?+\s(?![:=])"
_NAME_PATTERN = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}+"
_FORMAT_PRESERVING_ATTEMPTS = 8

# One PII format, as a sequence of (entity kind, regex) segments. A kind of None marks text that is left unchanged.
EntityPattern = Sequence[tuple[str | None, str]]


def build_entity_patterns(
    female_names: Sequence[str], male_names: Sequence[str]
) -> list[EntityPattern]:
    """Return all PII patterns in priority order. If several match at the same position, the first is used."""

    def any_of(words: Sequence[str]) -> str:
        return rf"(?=\p{{Lu}})(?:{'|'.join(words) or '(?!)'})"

    def title_segment(titles: Sequence[str]) -> tuple[None, str]:
        return (
            None,
            rf"{any_of(titles)}\.? (?:{any_of(names.NEUTRAL_TITLES)}\.? ){{0,2}}+",
        )

    family_name_segments = (None, " "), ("family_name", _NAME_PATTERN)
    all_titles = (*names.FEMALE_TITLES, *names.MALE_TITLES, *names.NEUTRAL_TITLES)
    unlisted_name = (
        rf"(?!{any_of([*female_names, *male_names])} \p{{Lu}}){_NAME_PATTERN}"
    )
    credential_key = r"(?=[\w-]{3,40}+[\"']? ?[:=])[\w-]{0,32}?(?i:token|secret|password|passwd|[_-]key|apikey)"
    return [
        [
            (
                "email",
                rf"[{WORD_CHARS}][{WORD_CHARS}.%+-]{{0,127}}+@(?:[{WORD_CHARS}-]{{1,63}}+\.){{1,8}}[^\P{{L}}\u0530-\uffff]{{2,24}}",
            )
        ],
        [
            (None, "AKIA|ASIA|gh[pousr]_|xox[abp]-|sk_live_"),
            ("secret", r"[0-9A-Za-z][0-9A-Za-z-]{15,}+"),
        ],
        [
            (None, rf"{credential_key}[\"']? ?[:=] ?[\"']?"),
            ("secret", r"(?=[A-Za-z]*+[^A-Za-z\s.,])[^\s\"',;]{8,}+"),
        ],
        [("iban", r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?\d{1,3})?")],
        [("card", r"\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}")],
        [("national_id", r"\d{3}-\d{2}-\d{4}")],
        [
            (
                "ipv4",
                rf"(?=\d)(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
            )
        ],
        [
            (
                "ipv6",
                rf"(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?:{_HEXTET_PATTERN}:){{2,6}}(?::{_HEXTET_PATTERN}){{1,5}}",
            )
        ],
        [
            (None, r"\+(?:\d{1,3}[ .-]|\d)"),
            ("phone", r"(?=(?:[ .()-]{0,2}\d){7})\(?\d{1,12}\)?(?:[ .-]\d{2,8}){0,4}"),
        ],
        [("phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}")],
        [
            title_segment(names.FEMALE_TITLES),
            ("female_name", _NAME_PATTERN),
            *family_name_segments,
        ],
        [
            title_segment(names.MALE_TITLES),
            ("male_name", _NAME_PATTERN),
            *family_name_segments,
        ],
        [
            title_segment(all_titles),
            ("family_name", unlisted_name),
            *family_name_segments,
        ],
        [title_segment(all_titles), ("family_name", unlisted_name)],
        [("female_name", any_of(female_names)), *family_name_segments],
        [("male_name", any_of(male_names)), *family_name_segments],
    ]


@dataclass(frozen=True)
class EntityKind:
    """Column expression builders for one entity kind.

    ``identity`` returns the canonical value shared by all mentions of an entity, or null for a false positive.
    ``invent`` generates a surrogate from a value, a seed and an attempt number. Later attempts may change the format,
    so a surrogate is found even if all values of that format are taken. ``dress`` formats it to match a mention.
    """

    identity: Callable[[Column], Column]
    invent: Callable[[Column, Column, Column], Column]
    dress: Callable[[Column, Column], Column] = lambda surrogate, mention: surrogate


def _retry_padding(character: str, attempt: Column) -> Column:
    return F.repeat(
        F.lit(character),
        F.greatest(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, F.lit(0)),
    )


def _generate_email(address: Column, seed: Column, attempt: Column) -> Column:
    tld = F.regexp_extract(address, r"\.[^.]*$", 0)
    without_tld = F.left(address, F.length(address) - F.length(tld))
    return F.concat(
        scramble(F.concat(_retry_padding("x", attempt), without_tld), seed), tld
    )


def _generate_secret(secret: Column, seed: Column, attempt: Column) -> Column:
    secret = F.concat(secret, _retry_padding("0", attempt))
    return F.when(
        secret.rlike(r"^\p{XDigit}+$"), scramble(secret, seed, HEX_ALPHABETS)
    ).otherwise(scramble(secret, seed))


def _generate_number(digits: Column, seed: Column, attempt: Column) -> Column:
    """Generate surrogate digits. A leading 0 is kept as a dialling prefix; other numbers never start with 0 or 1."""
    first_digit = F.when(digits.startswith("0"), "0").otherwise(
        (draw(seed, -1, 7) + 2).cast("string")
    )
    return F.concat(
        first_digit,
        scramble(
            F.concat(F.substr(digits, F.lit(2)), _retry_padding("0", attempt)),
            seed,
            [string.digits],
        ),
    )


def _luhn_remainder(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(index % 2 == 0, digit).otherwise(doubled)) - ord("0")

    terms = F.transform(split_characters(F.reverse(digits)), luhn_term)
    return F.pmod(
        F.aggregate(terms, F.lit(0), lambda total, term: total + term), F.lit(10)
    )


def _parse_card_number(mention: Column) -> Column:
    return F.when(
        _luhn_remainder(without_layout(mention)) == 0, without_layout(mention)
    )


def _generate_card_number(digits: Column, seed: Column, attempt: Column) -> Column:
    """Generate a card number of the same network and length that passes the Luhn check."""
    middle_digits = F.substr(digits, F.lit(2), F.length(digits) - 2)
    payload = F.concat(
        F.left(digits, F.lit(1)), scramble(middle_digits, seed, [string.digits])
    )
    return F.concat(
        payload,
        F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
            "string"
        ),
    )


def _iban_remainder(account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.instr(F.lit(string.digits + string.ascii_uppercase), character) - 1
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(
        split_characters(
            F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
        ),
        F.lit(0),
        update_remainder,
    )


def _parse_iban(mention: Column) -> Column:
    return F.when(
        _iban_remainder(without_layout(mention)) == 1, without_layout(mention)
    )


def _generate_iban(account: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country_code = F.left(account, F.lit(2))
    bban = scramble(F.substr(account, F.lit(5)), seed)
    check_digits = 98 - _iban_remainder(F.concat(country_code, F.lit("00"), bban))
    return F.concat(country_code, F.lpad(check_digits.cast("string"), 2, "0"), bban)


def _generate_ipv4(address: Column, seed: Column, attempt: Column) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        width = F.when(attempt < _FORMAT_PRESERVING_ATTEMPTS, F.length(original))
        min_value = F.when(width == 3, 100).when(width == 2, 10).otherwise(1)
        max_value = F.when(width == 1, 9).when(width == 2, 99).otherwise(254)
        return (min_value + draw(seed, index, max_value - min_value + 1)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _identity(mention: Column) -> Column:
    return mention


ENTITY_KINDS = {
    "email": EntityKind(F.lower, _generate_email, in_case_of),
    "secret": EntityKind(_identity, _generate_secret),
    "iban": EntityKind(_parse_iban, _generate_iban, in_layout_of),
    "card": EntityKind(_parse_card_number, _generate_card_number, in_layout_of),
    "national_id": EntityKind(without_layout, _generate_number, in_layout_of),
    "phone": EntityKind(without_layout, _generate_number, in_layout_of),
    "ipv4": EntityKind(_identity, _generate_ipv4),
    "ipv6": EntityKind(
        F.lower,
        lambda address, seed, attempt: scramble(address, seed, HEX_ALPHABETS),
        in_case_of,
    ),
    "female_name": EntityKind(_identity, partial(names.invent_given_name, True)),
    "male_name": EntityKind(_identity, partial(names.invent_given_name, False)),
    "family_name": EntityKind(
        names.family_of, names.invent_family_name, names.in_gender_of
    ),
}


def dispatch_by_kind(
    kind: Column, build_expression: Callable[[EntityKind], Column]
) -> Column:
    """Return the expression for the entity kind named in the ``kind`` column, or null for an unknown kind."""
    return F.coalesce(
        *(
            F.when(kind == name, build_expression(entity_kind))
            for name, entity_kind in ENTITY_KINDS.items()
        )
    )
