"""Tests for each stage of the corpus pipeline, from raw documents to token records."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run_pipeline
from logmill.llm.jobs import read_table
from logmill.storage.scratch import materialize
from tests.llm.prose import prose
from tests.support.results import collect_sorted_column

DOCUMENTS_SCHEMA = (
    "doc_id LONG, text STRING, lang STRING, source STRING, score STRING, copies STRING"
)
# Two synthetic languages.
COMMON = "ka lo mi ne ru"
RARE = "sch ung ver ei tz"
REGULAR_DOCS = [
    (doc_id, prose(doc_id, 100, (COMMON, RARE)[doc_id % 2]), ("aa", "bb")[doc_id % 2])
    for doc_id in range(40)
]
NULL, EMPTY, REPEATED, LONG, UNLABELLED = range(100, 105)
EDGE_CASE_DOCS = [
    (NULL, None, "aa"),
    (EMPTY, "", None),
    *[(REPEATED, prose(REPEATED, 100, COMMON), "aa")] * 2,
    (LONG, prose(LONG, 150_000, COMMON), "aa"),
    (UNLABELLED, prose(UNLABELLED, 100, RARE), None),
    (None, prose(-999, 100, RARE), "bb"),
]

pytestmark = pytest.mark.usefixtures("tokenizer_file")


def write_corpus(frame, corpus_dir, docs, benchmark_items):
    frame(docs, DOCUMENTS_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    frame(benchmark_items, "item_id LONG, text STRING").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, frame, tmp_path):
    benchmark_text = prose(1000, 15, COMMON)
    clean = [(doc_id, prose(doc_id, 100, COMMON), "aa") for doc_id in range(160)]
    clean += [
        (doc_id, prose(doc_id, 100, RARE), "bb" if doc_id % 4 else None)
        for doc_id in range(160, 200)
    ]
    undetermined = [(200, None, "aa"), (201, "12 34", "aa")]
    duplicates = [(202, clean[0][1], "aa"), (203, f"{clean[1][1]} kalo", "aa")]
    contaminated = [(204, f"{prose(204, 80, COMMON)} {benchmark_text.upper()}", "aa")]
    corpus_dir = write_corpus(
        frame,
        tmp_path,
        clean + undetermined + duplicates + contaminated,
        [(1, benchmark_text)],
    )

    docs = read_table(spark, corpus_dir, "documents")
    ids_by_stage = []
    for name, stage in STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        assert name == STAGES[-1][0] or docs.dtypes == input_dtypes
        ids_by_stage.append(collect_sorted_column(docs, "doc_id"))
    assert ids_by_stage[:3] == [
        [*range(200), 202, 203, 204],
        [*range(200), 204],
        list(range(200)),
    ]
    assert ids_by_stage[3] == ids_by_stage[4] == sorted(
        set(ids_by_stage[3])
    ) and ids_by_stage[3][-40:] == list(range(160, 200))
    assert len(ids_by_stage[3]) - 40 == pytest.approx(80, abs=15)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", [NULL, EMPTY]),
        ("near_duplicates", [EMPTY, REPEATED, None]),
        ("decontamination", []),
    ],
)
def test_filter_stages_handle_edge_cases(spark, frame, tmp_path, stage, dropped):
    corpus_dir = write_corpus(
        frame,
        tmp_path,
        REGULAR_DOCS + EDGE_CASE_DOCS,
        [(None, None), (1, ""), (1, "?!")],
    )
    docs = read_table(spark, corpus_dir, "documents")
    input_counts = Counter(docs.collect())
    output_counts = Counter(dict(STAGES)[stage](spark, docs, corpus_dir).collect())
    assert output_counts <= input_counts
    assert Counter(
        row.doc_id for row in (input_counts - output_counts).elements()
    ) == Counter(dropped)


def test_mixing_stage_handles_edge_cases(spark, frame):
    mixing_stage = dict(STAGES)["mixing"]
    docs = frame(REGULAR_DOCS + EDGE_CASE_DOCS, DOCUMENTS_SCHEMA)
    input_counts = Counter(docs.collect())
    output_counts = Counter(mixing_stage(spark, docs, "").collect())
    assert output_counts < input_counts and all(
        count == input_counts[row] for row, count in output_counts.items()
    )
    assert {UNLABELLED, None} <= {row.doc_id for row in output_counts}
    unlabelled_docs = frame([row[:2] for row in EDGE_CASE_DOCS], DOCUMENTS_SCHEMA)
    assert Counter(mixing_stage(spark, unlabelled_docs, "").collect()) == Counter(
        unlabelled_docs.collect()
    )


def test_token_records_stage_handles_edge_cases(spark, frame):
    records = (
        dict(STAGES)["token_records"](
            spark, frame(EDGE_CASE_DOCS, DOCUMENTS_SCHEMA), ""
        )
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in records] == [
        None,
        NULL,
        EMPTY,
        REPEATED,
        REPEATED,
        LONG,
        UNLABELLED,
    ]
    token_counts = [row.n_tokens for row in records]
    assert (
        token_counts[1:3] == [1, 1]
        and token_counts[3] == token_counts[4]
        and token_counts[5] > 150_000
    )
    assert [row.start for row in records] == [
        sum(token_counts[:i]) for i in range(len(token_counts))
    ]


def test_handles_empty_corpus(spark, frame, tmp_path):
    assert run_pipeline(spark, write_corpus(frame, tmp_path, [], [])).collect() == []
