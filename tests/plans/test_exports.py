"""Test that export jobs are idempotent and recover from interruptions, using synthetic logs."""

import pytest

from logmill import Scope, StoredTable
from logmill.plans.exports.backfill import backfill_daily_reports
from logmill.plans.exports.tables import (
    export_task_table,
    quarantine_malformed_lines,
    refresh_app_totals,
)
from logmill.sources.events import JOB_END
from tests.support.events import make_event, task
from tests.support.faults import stopped_at_commit
from tests.support.files import to_json_lines, parse_utc, write_file, write_folder
from tests.support.homes import write_log_home
from tests.support.results import collect_row_multiset

JOB_FAILED_EVENT = make_event(
    JOB_END, job_id=1, job_result="JobFailed", job_error="lost"
)


@pytest.mark.parametrize("job", [quarantine_malformed_lines, export_task_table])
def test_export_is_idempotent_when_interrupted_or_rerun(spark, tmp_path, job):
    folder = write_folder(tmp_path / "logs", {"app": to_json_lines(task(1)) + "torn {"})
    output_path = str(tmp_path / "out")
    initial_rows = collect_row_multiset(job(spark, folder, output_path))
    with stopped_at_commit():
        job(spark, folder, output_path)
    assert initial_rows.total() == 1
    assert (
        collect_row_multiset(StoredTable(spark, output_path).read())
        == collect_row_multiset(job(spark, folder, output_path))
        == initial_rows
    )


@pytest.mark.parametrize(
    "job", [quarantine_malformed_lines, export_task_table, refresh_app_totals]
)
def test_rejects_output_path_inside_log_folder(spark, tmp_path, job):
    folder = write_folder(tmp_path, {"app": "{}"})
    with pytest.raises(ValueError, match="read-only"):
        job(spark, folder, f"{folder}/elsewhere/../out")
    assert [file.name for file in tmp_path.iterdir()] == ["app"]


def test_scoped_export_preserves_other_partitions_and_keeps_earliest_duplicate(
    spark, tmp_path
):
    logs = {
        "a/2": ([task(1), task(2)], parse_utc("2025-01-02")),
        "b": ([task(1)], parse_utc("2025-01-03")),
    }
    home = write_log_home(tmp_path / "home", logs)
    output_path = str(tmp_path / "tasks")
    export_task_table(spark, home, output_path)
    write_log_home(home, {"a/1": ([task(1), task(3)], parse_utc("2025-01-01"))})
    tasks_df = export_task_table(
        spark, home, output_path, Scope(dt="2025-01-01")
    ).selectExpr("app_id", "task_id", "day(dt)")
    assert sorted(tasks_df.collect()) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 1, 3),
    ]


def test_incremental_totals_match_full_refresh_as_files_change(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_path = str(tmp_path / "totals")

    def refresh():
        return sorted(
            refresh_app_totals(
                spark,
                str(log_dir),
                output_path,
                first_load_until=parse_utc("2025-01-02"),
            ).collect()
        )

    def write_log(path, day, *tasks):
        return write_file(log_dir, path, to_json_lines(*tasks), parse_utc(day))

    unchanged_file = write_log(
        "a/1", "2025-01-01", task(1, run_ms=5), task(2, failed=True)
    )
    write_log("b", "2025-01-02", task(1, run_ms=7))
    write_log("c/log", "2099-01-01", task(1))
    write_log("d.inprogress", "2025-01-01", task(1))
    assert (
        refresh()
        == refresh()
        == [("a", 2, 1, 5, 1, 1), ("b", 1, 0, 7, 2, 2), ("c", 1, 0, 0, 2, 2)]
    )

    # Blank the file but preserve its size and mtime. The refresh must skip it; rereading it would lose its tasks.
    write_file(
        log_dir, "a/1", " " * unchanged_file.stat().st_size, parse_utc("2025-01-01")
    )
    write_log("a/2", "2025-01-03", task(3, run_ms=1))
    write_log("b", "2025-01-04", task(1, run_ms=7))
    (log_dir / "c/log").rename(log_dir / "c/renamed")
    (log_dir / "d.inprogress").rename(log_dir / "d")
    with stopped_at_commit(table="totals"):
        refresh()
    assert refresh() == [
        ("a", 3, 1, 6, 1, 3),
        ("b", 1, 0, 7, 3, 3),
        ("c", 1, 0, 0, 3, 3),
        ("d", 1, 0, 0, 3, 3),
    ]


def test_totals_stay_exact_when_new_files_exceed_named_files_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("logmill.sources.scope.NAMED_FILES", 1)
    home = write_log_home(tmp_path / "home", {"old": [task(1)]})
    output_path = str(tmp_path / "totals")
    refresh_app_totals(spark, home, output_path)
    write_log_home(home, {"new": [task(1)], "newer": [task(1)]})
    assert [
        row.tasks for row in refresh_app_totals(spark, home, output_path).collect()
    ] == [1, 1, 1]


def test_backfill_resumes_after_interruption_and_recomputes_only_changed_days(
    spark, tmp_path
):
    logs = {
        "a": ([JOB_FAILED_EVENT, task(1, run_ms=5)], parse_utc("2025-01-01")),
        "b": ([JOB_FAILED_EVENT, JOB_FAILED_EVENT], parse_utc("2025-01-02")),
    }
    home = write_log_home(tmp_path / "home", logs)
    output_path = str(tmp_path / "reports")

    def backfill_and_count_failures():
        counts_df = backfill_daily_reports(
            spark, home, output_path, days_per_step=1
        ).filter("report = 'failed_jobs'")
        return dict(counts_df.select("dt", "row_count").collect())

    def get_report_table(report_name):
        return StoredTable(spark, f"{output_path}/{report_name}")

    with stopped_at_commit(table="row_counts", after=1):
        backfill_and_count_failures()
    first_day_folders = get_report_table("failed_jobs").folders(["2025-01-01"])
    assert backfill_and_count_failures() == {"2025-01-01": 1, "2025-01-02": 2}

    write_log_home(home, {"late": ([JOB_FAILED_EVENT], parse_utc("2025-01-02"))})
    assert backfill_and_count_failures() == {"2025-01-01": 1, "2025-01-02": 3}
    assert get_report_table("failed_jobs").folders(["2025-01-01"]) == first_day_folders
    assert get_report_table("failed_jobs").read().count() == 4
    assert get_report_table("skewed_stages").read().collect() == [
        ("2025-01-01", "a", 0, 5.0, 5)
    ]
