"""Tests that surrogates mask PII but preserve format and coreference. All names, numbers and keys are synthetic."""

import hmac
import re

import pytest
from pyspark.sql import functions as F

from logmill.llm.jobs import read_table, surrogate_texts
from logmill.llm.keyed import hmac_sha256
from logmill.llm.names import FEMALE_NAMES, MALE_NAMES
from logmill.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.prose import prose
from tests.support.results import get_plan_node_names

KEY = b"made up for the test"
# Each case is (text before, entity, text after, entity kind, regex the surrogate must match).
PII_FORMAT_CASES = [
    (
        "Write to ",
        "Jo.Bek7@Example.org",
        ".",
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{6}\.org",
    ),
    ("邮件", "иван@почта.рф", "谢谢", "email", r"[а-яё]{4}@[а-яё]{5}\.рф"),
    ("call +1 ", "(415) 555-0132", ", please", "phone", r"\([2-9]\d\d\) \d{3}-\d{4}"),
    ("+49 ", "30 1234567", "", "phone", r"\d\d \d{7}"),
    ("", "4111 1111 1111 1111", "!", "card", r"4\d{3}( \d{4}){3}"),
    ("IBAN ", "DE89 3704 0044 0532 0130 00", "", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    (
        "\ufdd0\ufdd1 ssn ",
        "078-05-1120",
        " \ufdd0\ufdd2$1",
        "national_id",
        r"\d{3}-\d\d-\d{4}",
    ),
    ("😀 from ", "192.0.2.17", ".", "ipv4", r"[12]\d\d\.\d\.\d\.\d\d"),
    ("[", "2001:db8::ff00:42", "]", "ipv6", r"\d{4}:[a-f]{2}\d::[a-f]{2}\d\d:\d\d"),
    ('api_token = "', "0123abcd0123abcd", '"', "secret", r"(\d{4}[a-f]{4}){2}"),
    ("AKIA", "MADEUPMADEUP1234", "", "secret", r"[A-Z]{12}\d{4}"),
]
PII_FREE_TEXTS = [
    None,
    "",
    "Version 1.2.3.4.5 of 2024-01-02, order 4111111111111112, 999.1.1.1, a@b, the password: forgotten.",
]
PERSON_NAMES_TEXT = "Maria Okafor met Mr. Peter Lindqvist. Ms. Okafor thanked Peter. Анна Иванова и Иван Иванов. Νίκος Παππάς."
FORMAT_VARIANTS_TEXT = (
    "+1 (415) 555-0132, 415.555.0132, jo.bek7@example.org, 4111111111111111"
)
LONG_TEXT = f"{prose(1, 200_000)} {'a@example.org ' * 2000}"
TEXTS = ["".join(case[:3]) for case in PII_FORMAT_CASES] + [
    *PII_FREE_TEXTS,
    PERSON_NAMES_TEXT,
    FORMAT_VARIANTS_TEXT,
    LONG_TEXT,
]


@pytest.fixture(scope="module")
def replaced(spark):
    docs_df = spark.createDataFrame(enumerate(TEXTS), "doc_id LONG, text STRING")
    return {
        TEXTS[row.doc_id]: row for row in replace_personal_data(docs_df, KEY).collect()
    }


def extract_surrogates(row):
    return [row.text[span.start : span.end] for span in row.spans]


@pytest.mark.parametrize(
    ("before", "entity", "after", "kind", "shape"), PII_FORMAT_CASES
)
def test_surrogates_preserve_format_and_surrounding_text(
    replaced, before, entity, after, kind, shape
):
    row = replaced[before + entity + after]
    (surrogate,) = extract_surrogates(row)
    assert row.text == before + surrogate + after and row.spans[0].kind == kind
    assert surrogate != entity and re.fullmatch(shape, surrogate)


def test_card_and_iban_surrogates_have_valid_checksums(replaced):
    card, iban = (
        extract_surrogates(replaced[TEXTS[index]])[0].replace(" ", "")
        for index in (4, 5)
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    names = extract_surrogates(replaced[PERSON_NAMES_TEXT])
    (
        maria,
        okafor,
        peter,
        lindqvist,
        *repeat_mentions,
        anna,
        ivanova,
        ivan,
        ivanov,
        nikos,
        pappas,
    ) = names
    assert (
        repeat_mentions == [okafor, peter]
        and okafor != lindqvist
        and ivanova == f"{ivanov}а"
    )
    assert {maria, anna} <= set(FEMALE_NAMES) and {peter, ivan, nikos} <= set(
        MALE_NAMES
    )
    assert re.fullmatch("[А-я]+", anna + ivan + ivanov) and re.fullmatch(
        "[Ά-ώ]+ς", nikos + pappas
    )
    assert not set(names) & set(re.findall(r"\w+", PERSON_NAMES_TEXT))


def test_surrogates_are_consistent_across_documents_and_formats(replaced):
    phone, dotted_phone, email, card = extract_surrogates(
        replaced[FORMAT_VARIANTS_TEXT]
    )
    expected = [extract_surrogates(replaced[TEXTS[index]])[0] for index in (2, 0, 4)]
    assert [phone, email, card] == [
        expected[0],
        expected[1].lower(),
        expected[2].replace(" ", ""),
    ]
    assert dotted_phone == ".".join(re.findall(r"\d+", phone))


def test_pii_free_text_is_unchanged_and_long_text_is_fully_scanned(replaced):
    assert [replaced[text][1:] for text in PII_FREE_TEXTS] == [
        (text, []) for text in PII_FREE_TEXTS
    ]
    (surrogate,) = set(extract_surrogates(replaced[LONG_TEXT]))
    assert (
        replaced[LONG_TEXT].text
        == LONG_TEXT.replace("a@example.org", surrogate)
        != LONG_TEXT
    )


def test_surrogates_do_not_collide_in_small_value_space(frame):
    entities = [("female_name", name) for name in FEMALE_NAMES] + [
        ("phone", str(number)) for number in range(20, 70)
    ]
    assignments = assign_surrogates(
        frame(entities, "kind STRING, value STRING"), KEY
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(entities)
    assert len(
        {row.surrogate for row in assignments} - {value for _, value in entities}
    ) == len(entities)


def test_replacement_depends_on_key_and_preserves_duplicate_and_null_ids(
    replaced, documents
):
    docs_df = documents([(1, TEXTS[0]), (1, TEXTS[0]), (None, TEXTS[0]), (1, "clean")])
    same_key_rows, other_key_rows = (
        replace_personal_data(docs_df, key).select("doc_id", "text").collect()
        for key in (KEY, b"other")
    )
    expected = replaced[TEXTS[0]].text
    assert sorted(same_key_rows, key=str) == [
        (1, expected),
        (1, expected),
        (1, "clean"),
        (None, expected),
    ]
    assert expected not in {row.text for row in other_key_rows}
    assert replace_personal_data(documents([]), KEY).collect() == []


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_stdlib(spark, key):
    (digest,) = spark.range(1).select(hmac_sha256(spark, key, F.lit("é"))).first()
    assert digest == hmac.digest(key, "é".encode(), "sha256")


def test_query_plans_do_not_leak_key(spark, capsys):
    digests_df = spark.range(1).select(
        hmac_sha256(spark, KEY, F.col("id").cast("string")).alias("digest")
    )
    digests_df.collect()
    for mode in ("formatted", "extended"):
        digests_df.explain(mode)
    explain_output = capsys.readouterr().out.lower()
    assert "sha2" in explain_output
    assert not any(
        bytes(byte ^ pad for byte in KEY).hex() in explain_output
        for pad in (0, 0x36, 0x5C)
    )


def test_job_replaces_pii_and_secrets_without_python_udfs(spark, medium_home):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|AKIA\w{16}|\b[0-9a-f]{40}\b"
    )
    result_df = surrogate_texts(spark, medium_home)
    masked_texts = dict(result_df.select("doc_id", "text").collect())
    for doc_id, text in (
        read_table(spark, medium_home, "documents").select("doc_id", "text").collect()
    ):
        entities = pii_pattern.findall(text)
        assert not any(entity in masked_texts[doc_id] for entity in entities)
        assert entities or re.search(r"\d{16}", text) or masked_texts[doc_id] == text
    assert not [
        name
        for name in get_plan_node_names(result_df)
        if "Python" in name or "Arrow" in name
    ]
