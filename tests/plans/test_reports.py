"""Test parameters and edge cases of the standard reports, using synthetic applications and errors."""

import pytest

from logmill import Scope
from logmill.plans.reports import jobs
from logmill.sources.events import ENVIRONMENT_UPDATE, JOB_END
from tests.support.events import make_event, task
from tests.support.files import to_json_lines, parse_utc, write_folder
from tests.support.results import collect_sorted_column

MIB = 2**20
ZERO_BYTE_METRICS = {
    "remote_read_bytes": 0,
    "local_read_bytes": 0,
    "shuffle_write_bytes": 0,
    "output_bytes": 0,
}


@pytest.fixture
def folder(tmp_path):
    environment_event = make_event(
        ENVIRONMENT_UPDATE, spark_properties={"team": "search"}
    )
    failure_events = [
        make_event(
            JOB_END, job_id=job_id, job_result="JobFailed", job_error="lost\r\nat x"
        )
        for job_id in (2, 1)
    ]
    task_events = [
        task(index, stage_id=index % 2, run_ms=ms)
        for index, ms in enumerate([10, 40, 20, 40, 90, None])
    ]
    return write_folder(
        tmp_path,
        {
            "eventlog_v2_a/events_1": (
                to_json_lines(environment_event, environment_event, *failure_events),
                parse_utc("2025-01-01"),
            ),
            "eventlog_v2_a/events_2": (
                to_json_lines(*task_events),
                parse_utc("2025-01-02"),
            ),
            "b": (to_json_lines(task(1, run_ms=1000)), parse_utc("2025-01-02")),
        },
    )


def test_limit_returns_first_rows_in_deterministic_order(spark, folder):
    assert jobs.failed_jobs(spark, folder, limit=1).collect() == [("a", 1, "lost\r")]
    assert jobs.skewed_stages(spark, folder, limit=2).collect() == [
        ("b", 0, 1000.0, 1000),
        ("a", 0, 55.0, 90),
    ]


def test_tag_filter_accepts_any_property_and_applies_before_limit(spark, folder):
    assert collect_sorted_column(
        jobs.tagged_apps(spark, folder, "team", "s_arch"), "app_id"
    ) == ["a"]
    assert jobs.skewed_stages_of_tagged_apps(
        spark, folder, "team", "se%", limit=1
    ).collect() == [("a", 0, 55.0, 90)]


def test_scope_filters_both_tags_and_tasks(spark, folder):
    assert (
        jobs.skewed_stages_of_tagged_apps(
            spark, folder, "team", "%", scope=Scope(dt="2025-01-02")
        ).collect()
        == []
    )


def test_throughput_rounds_half_up_and_excludes_small_and_unmeasured_stages(
    spark, tmp_path
):
    tasks = [
        task(1, stage_id=1, run_ms=200_000, input_bytes=201 * MIB, **ZERO_BYTE_METRICS),
        task(
            2, stage_id=2, run_ms=1000, input_bytes=201 * MIB - 1, **ZERO_BYTE_METRICS
        ),
        task(3, stage_id=3, run_ms=0, input_bytes=201 * MIB, **ZERO_BYTE_METRICS),
        task(4, stage_id=4, run_ms=1000, input_bytes=201 * MIB),
    ]
    report_df = jobs.stage_throughput(
        spark, write_folder(tmp_path, {"app": to_json_lines(*tasks)}), least_mib=201
    )
    assert report_df.collect() == [("app", 1, None, 1, 200.0, 201.0, 1.01)]
