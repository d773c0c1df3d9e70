"""Tests for detecting benchmark passages anywhere in a document and mapping them to offsets in the original text."""

import random

import pytest

from logmill.llm.decontamination import drop_contaminated, find_contamination
from logmill.llm.jobs import benchmark_overlap
from logmill.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.llm.prose import prose, word_matches, tokenize_words
from tests.support.results import assert_matches_sql, to_multiset, get_plan_node_names

ITEMS_SCHEMA = "item_id LONG, text STRING"


def brute_force_contamination(text, items, window):
    matches = word_matches(text)
    words = tokenize_words(text)
    hit_positions, matched_ids = set(), set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    span_starts, span_ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (first, last + 1, matches[first].start(), matches[last].end())
        for first, last in zip(span_starts, span_ends)
    ]
    return len(words), len(hit_positions), spans, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 60])
def test_matches_brute_force_with_single_or_multiple_automata(
    documents, frame, automaton_text_bytes
):
    rng = random.Random(1)

    def generate_text(n_words):
        tokens = ["a", "B", "b", "é", "É", "😀", "ab", "7"]
        return "".join(
            rng.choice(tokens) + rng.choice([" ", ", ", "\n", "_", "\0"])
            for _ in range(n_words)
        )

    items = [
        (9, generate_text(9)),
        (10, generate_text(7)),
        (10, generate_text(4)),
        (None, generate_text(3)),
        (2, "7 ab"),
        (3, None),
        (4, "?!"),
        (5, ""),
    ]
    rows = [(doc_id, generate_text(rng.randint(0, 40))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, "7, AB"),
        (202, "7"),
        (203, "ab"),
        rows[5],
        (5, "77 ab 7 abc 7 ab"),
    ]
    result = find_contamination(
        documents(rows),
        frame(items, ITEMS_SCHEMA),
        window=3,
        automaton_text_bytes=automaton_text_bytes,
    )
    assert to_multiset(result.collect()) == to_multiset(
        (doc_id, *brute_force_contamination(text, items, 3)) for doc_id, text in rows
    )


def test_finds_question_and_answer_at_end_of_long_document(documents, frame):
    benchmark = frame(
        [("q1", "Which río is longest?", "The Nile")],
        "name STRING, question STRING, answer STRING",
    )
    text = f"{prose(1, 300_000)} ñ WHICH  río -- is\nlongest; hm, the nile!"
    (row,) = find_contamination(
        documents([(1, text)]),
        benchmark,
        fields=["question", "answer"],
        item_column="name",
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHICH  río -- is\nlongest",
        "the nile",
    ]
    assert (row.n_words, row.n_hit, row["items"]) == (300_008, 6, ["q1"])


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 100])
def test_drop_contaminated_preserves_clean_rows_without_shuffle(
    documents, frame, automaton_text_bytes
):
    item, other_item = prose(2, 14), prose(3, 14)
    nine_word_prefix = " ".join(item.split()[:9])
    docs = documents(
        [
            (1, f"x {item} y"),
            (2, nine_word_prefix),
            (2, nine_word_prefix),
            (3, None),
            (4, other_item),
        ]
    )
    clean_docs = drop_contaminated(
        docs,
        frame([(1, item), (2, other_item)], ITEMS_SCHEMA),
        automaton_text_bytes=automaton_text_bytes,
    )
    assert to_multiset(clean_docs.collect()) == to_multiset(
        docs.filter("doc_id IN (2, 3)").collect()
    )
    assert "Exchange" not in get_plan_node_names(clean_docs)


def test_handles_empty_tables(documents, frame):
    assert (
        find_contamination(documents([]), frame([(1, "a")], ITEMS_SCHEMA)).collect()
        == []
    )
    assert find_contamination(
        documents([(1, "a b")]), frame([], ITEMS_SCHEMA)
    ).collect() == [(1, 2, 0, [], [])]


def test_benchmark_overlap_matches_reference_sql(spark, small_home):
    assert_matches_sql(
        benchmark_overlap(spark, small_home), small_home, BENCHMARK_OVERLAP_SQL
    )
