"""Tests for partition pruning: partition filters skip file reads, and scopes skip directory listings."""

import pytest

from logmill import Scope
from logmill.catalog import JOBS
from logmill.sources.events import JOB_END
from tests.support.events import make_event
from tests.support.files import compress, to_json_lines, parse_utc, write_folder
from tests.support.results import (
    collect_sorted_column,
    get_file_scans,
    count_scanned_files,
)

FILES = {
    "app_early": (to_json_lines({"value": "early"}), parse_utc("2025-01-02 03:00")),
    "app_late": (to_json_lines({"value": "late"}), parse_utc("2025-01-04 15:00")),
    "eventlog_v2_job_1/events_1": (
        to_json_lines({"value": "one"}),
        parse_utc("2025-01-02 23:00"),
    ),
    "eventlog_v2_job_1/events_2": (
        to_json_lines({"value": "two"}),
        parse_utc("2025-01-03 00:00"),
    ),
}


@pytest.mark.parametrize(
    ("condition", "values"),
    [
        ("dt = '2025-01-02'", ["early", "one"]),
        ("HOUR = '00'", ["two"]),
        ("App_Id = 'job_1' AND dt = '2025-01-03' AND hour = '00'", ["two"]),
        ("dt IN ('2025-01-03', '2025-01-04', NULL)", ["late", "two"]),
        ("hour IN ('03', '15')", ["early", "late"]),
        ("app_id IN ('app_late', 'nobody')", ["late"]),
        ("app_id LIKE 'app%'", ["early", "late"]),
        ("dt LIKE '2025-01-04%' AND hour LIKE '1%'", ["late"]),
        ("dt > '2025-01-02' AND dt <= '2025-01-03'", ["two"]),
        ("hour >= '03' AND hour < '23'", ["early", "late"]),
        ("app_id > 'app_early' AND app_id < 'j'", ["late"]),
        ("app_id <> 'job_1' OR int(hour) < 1", ["early", "late", "two"]),
        ("NOT app_id LIKE '%a%'", ["one", "two"]),
        ("dt = '1999-01-01'", []),
    ],
)
def test_partition_filter_scans_only_matching_files(table_of, condition, values):
    df = table_of(FILES).load().filter(condition)
    assert count_scanned_files(df) == len(values)
    assert collect_sorted_column(df, "value") == values


def test_mixed_partition_and_data_filter_returns_all_matching_rows(table_of):
    df = table_of(FILES).load().filter("dt = '2025-01-04' OR value = 'one'")
    assert collect_sorted_column(df, "value") == ["late", "one"]


def test_data_filter_is_pushed_down_when_partial_records_are_allowed(table_of):
    df = table_of(FILES, keepTornFields=True).load().filter("value = 'one'")
    assert "EqualTo(value,one)" in get_file_scans(df)[0].metadata().apply(
        "PushedFilters"
    )
    assert collect_sorted_column(df, "app_id") == ["job_1"]


def test_partition_pruning_applies_to_large_zstd_files(spark, table_of, configure):
    content = compress(
        spark, "log.zstd", to_json_lines(*({"value": number} for number in range(500)))
    )
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    df = (
        table_of({"a.zstd": content, "b.zstd": content}, ignoreCorruptFiles=True)
        .load()
        .filter("app_id = 'a'")
    )
    assert (count_scanned_files(df), df.count()) == (1, 500)


@pytest.mark.parametrize(
    ("file_format", "name"),
    [("tfile", "broken"), ("json", "broken.lz4"), ("text", "broken.gz")],
)
def test_pruned_corrupt_file_is_never_decoded(table_of, file_format, name):
    # The content is synthetic and intentionally corrupt, so opening the file would fail the read.
    table = table_of(
        {name: (b"not what the name says", parse_utc("2025-01-01"))},
        fileFormat=file_format,
    )
    assert table.load(Scope(dt="2025-01-02")).collect() == []
    assert table.load().filter("dt = '2025-01-02'").collect() == []


@pytest.mark.parametrize("options", [{}, {"directAccess": False}, {"watch": True}])
def test_pruned_large_corrupt_file_does_not_fail_read(spark, table_of, options):
    # The large file is synthetic and intentionally corrupt.
    files = {
        "old.lz4": (b"?" * (5 << 20), parse_utc("2025-01-01")),
        "new.lz4": compress(spark, "new.lz4", "line"),
    }
    df = table_of(files, fileFormat="text", **options).load()
    assert collect_sorted_column(df.filter("dt = '2025-01-02'"), "value") == ["line"]
    with pytest.raises(Exception, match="Cannot read log file old.lz4"):
        df.collect()


@pytest.fixture
def applications(spark, table_of):
    paths = [
        "a",
        "a.gz",
        "eventlog_v2_a/events_1",
        "ab/log",
        "t[1]/log",
        "t1/log",
        "x,y",
        "x",
        "s*",
        "so",
    ]
    return table_of(
        {path: compress(spark, path, path) for path in paths}, fileFormat="text"
    )


@pytest.mark.parametrize(
    ("scope", "paths"),
    [
        (Scope(app_id=["a", "a"]), ["a", "a.gz", "eventlog_v2_a/events_1"]),
        (Scope(app_id=["t[1]", "x,y", "s*", "absent"]), ["s*", "t[1]/log", "x,y"]),
        (Scope(app_prefix="a"), ["a", "a.gz", "ab/log", "eventlog_v2_a/events_1"]),
        (Scope(app_prefix="t["), ["t[1]/log"]),
        (Scope(path=["t[1]/log", "a.gz", "absent"]), ["a.gz", "t[1]/log"]),
        (Scope(app_id=["ab/log", "", "..", "no:such"]), []),
        (Scope(app_id=[]), []),
        (
            Scope(app_where="app_id > 'ab' AND app_id <= 't[1]'"),
            ["s*", "so", "t1/log", "t[1]/log"],
        ),
        (
            Scope(app_where="app_id < 'ab'", app_prefix="a"),
            ["a", "a.gz", "eventlog_v2_a/events_1"],
        ),
        (Scope(app_where="app_id > 'z'"), []),
    ],
)
def test_out_of_scope_applications_are_not_listed(applications, scope, paths):
    df = applications.load(scope)
    assert len(df.inputFiles()) == len(paths)
    assert (
        collect_sorted_column(df, "value")
        == collect_sorted_column(applications.files(scope), "path")
        == paths
    )


def test_report_scans_only_files_in_scope(spark, tmp_path):
    failure_log = to_json_lines(make_event(JOB_END, job_id=1, job_result="JobFailed"))
    log_dir = write_folder(
        tmp_path,
        {
            f"app_{day}": (failure_log, parse_utc(f"2025-01-0{day}"))
            for day in range(1, 6)
        },
    )
    report_df = JOBS["failed_jobs"](
        spark, log_dir, scope=Scope(where="dt >= '2025-01-04'")
    )
    assert count_scanned_files(report_df) == 2
    assert collect_sorted_column(report_df, "app_id") == ["app_4", "app_5"]
