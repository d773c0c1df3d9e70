"""Tests for the command-line interface, using synthetic logs."""

import pytest

from logmill.catalog import JOBS
from logmill.cli import main
from logmill.sources.events import JOB_END
from tests.support.events import make_event
from tests.support.files import to_json_lines, parse_utc, write_folder


@pytest.fixture
def folder(spark, tmp_path):
    failures = to_json_lines(
        *(
            make_event(JOB_END, job_id=job_id, job_result="JobFailed", job_error="lost")
            for job_id in (1, 2)
        )
    )
    return write_folder(
        tmp_path / "logs",
        {
            "old": (failures, parse_utc("2025-01-01")),
            "new": (failures, parse_utc("2025-01-02")),
        },
    )


def test_flags_set_job_parameters_and_partition_filters(spark, folder, tmp_path):
    main(
        [
            "failed_jobs",
            folder,
            "--limit",
            "1",
            "--dt",
            "2025-01-01",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("old", 1, "lost")]


def test_log_type_options_override_global_options(spark, folder, tmp_path):
    time_zone_options = [
        "event_logs.partitionTimeZone=-01:00",
        "partitionTimeZone=UTC",
        "metric_logs.partitionTimeZone=nowhere",
    ]
    main(
        [
            "job_durations",
            folder,
            "--dt",
            "2024-12-31",
            "--save",
            str(tmp_path / "out"),
            "--options",
            *time_zone_options,
        ]
    )
    assert {
        row.app_id for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {"old"}


def test_sql_runs_statements_in_order_and_shows_last_result(folder, capsys):
    statements = [
        "SET spark.sql.catalog.logs.schema=`Job ID` INT",
        "SELECT sum(`Job ID`) * 111 FROM history",
    ]
    main(["sql", folder, "--options", "tableName=history", "--statements", *statements])
    assert "666" in capsys.readouterr().out


def test_archive_can_be_queried_in_place_of_source_folder(folder, tmp_path, capsys):
    main(
        [
            "archive_logs",
            folder,
            str(tmp_path / "home"),
            "--app-id",
            "new",
            "--show",
            "0",
        ]
    )
    main(["show_partitions", str(tmp_path / "home")])
    output = capsys.readouterr().out
    assert "dt=2025-01-02/hour=00/app_id=new" in output and "old" not in output


def test_every_job_shows_docstring_in_help(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
