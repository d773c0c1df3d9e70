"""Tests that WARC archives round-trip and that only records reachable from the start of a file are read."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import numpy as np
import pytest

from logmill.llm.chains import find_chain_exits, mark_reachable
from logmill.llm.jobs import warc_archives
from logmill.llm.statements import WARC_RECORDS_SQL
from logmill.llm.warc import read_warc, write_warc
from tests.llm.prose import prose
from tests.support.results import assert_matches_sql, to_multiset

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING, digest INT, refers_to INT"


def record(block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def test_pointer_jumping_within_a_range():
    offsets = np.array([0, 5, 10, 12, 20, 30])
    successors = np.array([10, 20, 20, 13, 30, 99])
    assert find_chain_exits(offsets, successors).tolist() == [99, 99, 99, 13, 99, 99]
    assert offsets[mark_reachable(offsets, successors, 0)].tolist() == [0, 10, 20, 30]


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_with_revisits_and_edge_case_pages(spark, frame, tmp_path, compress):
    # The pages are synthetic; one embeds complete WARC records in its body.
    embedded_records = (record(b"not a page") * 40).decode()
    long_page = prose(1, 20_000)
    responses = [
        (9, "copy é"),
        (3, None),
        (4, embedded_records),
        (5, long_page),
        (None, "copy é"),
        (6, "twice"),
        (6, "twice"),
    ]
    revisits = [(1, "copy é", 9), (8, "copy é", 9), (2, "", 3)]
    rows = [(*page, None) for page in responses] + revisits
    pages_df = frame(
        [
            (page_id, f"http://a/{page_id} \r\n\r\n" if page_id else None, html, 0, 0)
            for page_id, html, _ in rows
        ],
        PAGES_SCHEMA,
    )
    output_dir = str(tmp_path / "crawl [1] 5%")
    manifest_df = write_warc(
        pages_df,
        output_dir,
        compress=compress,
        captured_at=datetime(2024, 1, 2, tzinfo=UTC),
    )
    assert sum(row.records for row in manifest_df.collect()) == len(rows)

    def build_expected_row(page_id, html, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        url = f"http://a/{page_id}%20%0D%0A%0D%0A" if page_id else "about:blank"
        record_type, stored_payload = (
            ("revisit", b"") if refers_to else ("response", payload)
        )
        return (
            page_id,
            url,
            "2024-01-02T00:00:00Z",
            record_type,
            refers_to,
            len(payload),
            digest,
            stored_payload,
        )

    actual = read_warc(spark, output_dir, range_bytes=40_000).collect()
    columns = "page_id url captured_at record_type refers_to payload_bytes payload_digest payload".split()
    assert to_multiset(
        [row[column] for column in columns] for row in actual
    ) == to_multiset(build_expected_row(*row) for row in rows)
    page_id_by_record_id = {row.record_id: row.page_id for row in actual}
    assert all(
        page_id_by_record_id.get(row.refers_to_record) == row.refers_to
        for row in actual
    )


def test_small_payloads_are_not_written_as_revisits(spark, frame, tmp_path):
    pages_df = frame(
        [
            (page_id, "u", html, 0, 0)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
        PAGES_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    result_df = read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert dict(result_df.collect()) == {0: None, 1: None, 2: 3, 3: None}


def test_archives_nested_in_payloads_are_not_parsed_as_records(spark, tmp_path):
    def make_gzip_member(block):
        return gzip.compress(record(block), compresslevel=0, mtime=0)

    # The first payload's nested records end exactly where the outer one does, so their chain merges into the real one.
    plain_payloads = [
        (record(b"inner") * 9)[:-4],
        b"",
        b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n",
        record(record(b"x")),
        b"end",
    ]
    gzip_payloads = [make_gzip_member(b"inner") * 5, b"\x1f\x8b\x08", b"end"]
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, plain_payloads)))
    (tmp_path / "deep" / "b.warc.gz").write_bytes(
        b"".join(map(make_gzip_member, gzip_payloads))
    )
    result_df = read_warc(spark, str(tmp_path), range_bytes=100).orderBy(
        "file", "offset"
    )
    assert [
        row.payload for row in result_df.collect()
    ] == plain_payloads + gzip_payloads


@pytest.mark.parametrize(
    "content", [record(b"one") + record(b"two")[:-3], b"junk" + record(b"one")]
)
def test_read_fails_on_broken_record_chain(spark, tmp_path, content):
    # The archive is deliberately corrupt.
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(Exception, match="no whole WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_round_trip_with_empty_input(spark, frame, tmp_path):
    assert write_warc(frame([], PAGES_SCHEMA), str(tmp_path / "none")).collect() == []
    assert (
        read_warc(spark, str(tmp_path / "none")).collect()
        == read_warc(spark, str(tmp_path)).collect()
        == []
    )


def test_job_matches_reference_sql(spark, small_home):
    assert_matches_sql(warc_archives(spark, small_home), small_home, WARC_RECORDS_SQL)
