"""Tests that monitor results are independent of log arrival order, batching and restarts. All logs are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logmill import StoredTable
from logmill.catalog import JOBS
from logmill.sources.events import JOB_END
from logmill.streaming.jobs import (
    stream_error_bursts,
    stream_failed_jobs,
    stream_job_status,
)
from tests.support.events import make_event
from tests.support.faults import stopped_at_commit
from tests.support.files import compress, to_json_lines, parse_utc, write_file
from tests.support.homes import write_log_home
from tests.support.results import collect_sorted_column

MONITORS = [name for name in JOBS if name.startswith("stream_")]


def uncommit_last_batch(output_dir):
    """Delete the last checkpoint commit to simulate a crash after the batch's rows were stored."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_live_inventory_counts_empty_and_late_files_once(spark, tmp_path):
    def ingest(path, content):
        write_file(tmp_path / "logs", path, content)
        inventory_df = JOBS["stream_partition_inventory"](
            spark, str(tmp_path / "logs"), str(tmp_path / "out")
        )
        return inventory_df.select("app_id", "files", "bytes").collect()

    assert ingest("app/empty", "") == [("app", 1, 0)]
    assert ingest("app/late", "{}") == ingest("app/late", "{}") == [("app", 2, 2)]


def test_late_arriving_line_merges_two_error_bursts(spark, tmp_path):
    def ingest(path, modified_at, *times):
        write_file(
            tmp_path / "logs",
            path,
            "".join(f"25/01/02 {time} ERROR a: b\n" for time in times),
            parse_utc(modified_at),
        )
        return collect_sorted_column(
            stream_error_bursts(spark, str(tmp_path / "logs"), str(tmp_path / "out")),
            "error_lines",
        )

    assert ingest(
        "app/1", "2025-03-01", "10:00:00", "10:00:00", "10:02:00", "10:03:01"
    ) == [1, 1, 2]
    assert ingest("app/2", "2025-01-02", "10:01:00") == [1, 4]


def test_failed_job_alerts_skip_in_progress_and_duplicate_logs(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    failure_json = to_json_lines(
        make_event(JOB_END, job_id=1, job_result="JobFailed", job_error="lost\nat x")
    )

    def ingest(*paths):
        for path in paths:
            write_file(tmp_path / "logs", path, compress(spark, path, failure_json))
        return collect_sorted_column(
            stream_failed_jobs(spark, str(tmp_path / "logs"), str(tmp_path / "out")),
            "app_id",
        )

    assert ingest("a.zstd", "b.inprogress") == ["a"]
    assert ingest("a.gz", "b.lz4") == ["a", "b"]


def test_rejects_table_with_missing_checkpoint(spark, frame, tmp_path):
    StoredTable(spark, str(tmp_path / "out" / "table")).replace(
        frame([], "dt STRING, n INT"), progress={"batch_id": 0}
    )
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        stream_job_status(
            spark, write_log_home(tmp_path / "home"), str(tmp_path / "out")
        )


def test_job_status_recovers_from_crash_between_table_commits(spark, tmp_path):
    home = write_log_home(tmp_path / "home", {"app": [make_event(JOB_END, job_id=1)]})
    output_dir = str(tmp_path / "out")
    with stopped_at_commit(table="status"):
        stream_job_status(spark, home, output_dir)
    assert stream_job_status(spark, home, output_dir).collect() == [
        ("app", 0, 1, 0, None)
    ]
