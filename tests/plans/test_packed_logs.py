"""Test compressed log and TFile jobs against the JVM readers. Some synthetic files are deliberately corrupted."""

import json
import re
import zlib
from contextlib import nullcontext
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from logmill.catalog import JOBS
from tests.support.files import (
    compress,
    decompress,
    to_json_lines,
    encode_tfile,
    decode_tfile,
)
from tests.support.homes import write_log_home
from tests.support.results import to_multiset, collect_row_multiset, select
from tests.support.settings import force_snapshot_repartitioning

EDGE_CASE_TEXT = [
    "\N{ZERO WIDTH NO-BREAK SPACE}"
    + to_json_lines({"Event": "naïve \N{GRINNING FACE}"})
    + ' \r\n{"Event":"spans flu',
    'shes","Job ID":7}\r{"Event":"mistyped","Job ID":"8"}\n{"Event":"torn\n'
    + to_json_lines({"Job ID": 1}) * 2,
]
EDGE_CASE_ENTRIES = [
    "",
    " ",
    "TIMED OUT",
    "a\r\n\ntimed out, timed out\rb\n",
    "timed\nout",
    "tımed out",
    "x\nTimed out",
] * 2


@pytest.fixture(scope="module", params=["cluster", "odd", "odd and dealt out"])
def home(request, spark, small_home, tmp_path_factory):
    with (
        force_snapshot_repartitioning()
        if "dealt out" in request.param
        else nullcontext()
    ):
        yield (
            small_home
            if request.param == "cluster"
            else write_edge_case_files(spark, tmp_path_factory.mktemp("packed"))
        )


def write_edge_case_files(spark, root):
    compressed_logs = {}
    for suffix in ("", ".gz", ".bz2", ".zstd", ".lz4", ".snappy", ".lzf"):
        payload = compress(spark, f"log{suffix}", *EDGE_CASE_TEXT)
        files = {
            "flat": payload,
            "eventlog_v2_r/events_1": payload,
            "_hidden": payload,
            "empty": b"",
            "deleted": None,
        }
        compressed_logs |= {
            f"{name}{suffix}": content
            for name, content in (files | {"damaged": b"?" * 40}).items()
        }
    aggregated_logs = {
        f"app/{codec}": encode_tfile(spark, root, EDGE_CASE_ENTRIES, codec, 16, 8)
        for codec in ("none", "gz")
    }
    aggregated_logs |= {
        "cut": aggregated_logs["app/gz"][:-1],
        "empty": b"",
        "deleted": None,
        "a.inprogress": b"?",
    }
    return write_log_home(
        root / "home",
        packed_event_logs=compressed_logs,
        aggregated_logs=aggregated_logs,
    )


def read_log_files(home, kind, table, decoder):
    """Yield ``(path, (dt, hour, app_id), decoded)`` per non-empty log file; ``decoded`` is ``None`` on failure."""
    sql = f"SELECT path, dt, hour, app_id, content FROM log_files JOIN {table} USING (path) WHERE kind = '{kind}'"
    for path, *partition, content in select(home, sql):
        try:
            if content:
                yield path, tuple(partition), decoder(path, content)
        except (OSError, EOFError, zlib.error, Py4JJavaError, PySparkException):
            yield path, tuple(partition), None


@pytest.fixture(scope="module")
def packed_files(spark, home):
    def decode_lines(path, content):
        if path.endswith(".lzf"):
            raise OSError("unsupported")
        return lines_of(decompress(spark, path, content).decode("utf-8-sig")) or None

    return list(read_log_files(home, "packed", "packed_event_logs", decode_lines))


@pytest.fixture(scope="module")
def tfiles(spark, home, tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("tfiles")
    return list(
        read_log_files(
            home,
            "aggregated",
            "aggregated_logs",
            lambda _, data: decode_tfile(spark, scratch_dir, data),
        )
    )


def lines_of(text):
    return [line.decode() for line in text.encode().splitlines()]


def collect_lines_by_suffix(files, *suffixes):
    return [
        (line, partition)
        for path, partition, lines in files
        if Path(path).suffix in suffixes
        for line in lines or []
    ]


def parse_event_and_job_id(line):
    try:
        record = dict(json.loads(line))
    except (ValueError, TypeError):
        return None, None
    return record.get("Event"), (
        record["Job ID"] if isinstance(record.get("Job ID"), int) else None
    )


@pytest.mark.parametrize(
    ("name", "suffixes"),
    [
        ("read_zstd_event_logs", [".zstd"]),
        ("read_lz4_snappy_event_logs", [".lz4", ".snappy"]),
    ],
)
def test_reads_compressed_event_logs(spark, home, packed_files, name, suffixes):
    expected = [
        (*parse_event_and_job_id(line), *partition)
        for line, partition in collect_lines_by_suffix(packed_files, *suffixes)
        if line.strip()
    ]
    assert expected and collect_row_multiset(JOBS[name](spark, home)) == to_multiset(
        expected
    )


def test_reads_gzip_and_bzip2_as_text(spark, home, packed_files):
    expected = [
        (line, *partition)
        for line, partition in collect_lines_by_suffix(packed_files, ".gz", ".bz2")
    ]
    assert expected and collect_row_multiset(
        JOBS["read_gzip_bzip2_logs"](spark, home)
    ) == to_multiset(expected)


def test_counts_lines_and_characters_per_readable_file(spark, home, packed_files):
    expected = [
        (path, *partition, len(lines), sum(map(len, lines)))
        for path, partition, lines in packed_files
        if lines
    ]
    assert collect_row_multiset(
        JOBS["read_skipping_corrupt_files"](spark, home)
    ) == to_multiset(expected)


def test_reads_tfile_entries(spark, home, tfiles):
    expected = [
        (value, path, *partition)
        for path, partition, values in tfiles
        for value in values or []
    ]
    assert expected and collect_row_multiset(
        JOBS["read_tfile_logs"](spark, home)
    ) == to_multiset(expected)


def test_search_returns_matches_with_context_lines_from_same_entry(spark, home, tfiles):
    expected = []
    for path, (_, _, app_id), values in tfiles:
        for lines in map(lines_of, values or []):
            context_windows = enumerate(
                zip([None, *lines], lines, [*lines[1:], None]), start=1
            )
            expected += [
                (app_id, path, line_no, *window)
                for line_no, window in context_windows
                if re.search("(?ai)timed out", window[1])
            ]
    assert expected and collect_row_multiset(
        JOBS["search_aggregated_logs"](spark, home)
    ) == to_multiset(expected)


def test_audit_reports_exactly_the_unreadable_files(spark, home, packed_files, tfiles):
    files_by_kind = {"packed_event_logs": packed_files, "aggregated_logs": tfiles}
    expected = [
        (kind, path)
        for kind, files in files_by_kind.items()
        for path, _, decoded in files
        if decoded is None
    ]
    audit_df = JOBS["damaged_files_audit"](spark, home).select("kind", "path")
    assert collect_row_multiset(
        audit_df.filter(audit_df.kind.isin(*files_by_kind))
    ) == to_multiset(expected)


@pytest.mark.parametrize("name", ["read_skipping_corrupt_files", "read_tfile_logs"])
def test_corrupt_file_fails_job_when_skip_corrupt_is_disabled(spark, tmp_path, name):
    corrupt_files = {"broken.lz4": b"?" * 40}
    home = write_log_home(
        tmp_path, packed_event_logs=corrupt_files, aggregated_logs=corrupt_files
    )
    with pytest.raises(Exception, match="Cannot read log file broken.lz4"):
        JOBS[name](spark, home, skip_corrupt=False).collect()
