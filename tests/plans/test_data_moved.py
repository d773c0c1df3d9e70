"""Test that jobs shuffle and materialize little more data than they return.

The logs are synthetic, and some are deliberately corrupted.
"""

from pathlib import Path

import pytest

from logmill.catalog import JOBS
from logmill.sources.events import read_distinct_tasks
from logmill.storage.scratch import new_scratch_path
from tests.plans.examples.texts import make_log_text
from tests.support.events import task
from tests.support.files import encode_tfile, write_folder
from tests.support.homes import write_log_home
from tests.support.results import get_plan_node_names, count_shuffled_rows


def test_task_deduplication_filters_before_shuffle_and_avoids_sort_for_numeric_columns(
    spark, tmp_path
):
    home = write_log_home(
        tmp_path,
        {
            "a": [
                task(task_id, failed=task_id == 7, run_ms=task_id)
                for task_id in range(100)
            ]
            * 2
        },
    )
    failures_df = read_distinct_tasks(
        spark, home, ["run_ms", "succeeded"], only_if="failed"
    )
    assert failures_df.collect() == [(0, 7, "a", 7, True)]
    assert count_shuffled_rows(failures_df) == 1 and "Sort" not in get_plan_node_names(
        failures_df
    )


@pytest.mark.parametrize("live", [False, True])
def test_assembles_error_records_across_batches_and_splits_without_materializing_other_lines(
    spark, tmp_path, configure, live
):
    info_lines = ["10:00:00 INFO a.B: fine", "\tat harmless"] * 500
    error_lines = [
        "10:00:01 ERROR a.B: boom",
        *(f"\tat frame{index}" for index in range(900)),
    ]
    files = {
        "a/log": make_log_text(*info_lines, *error_lines, *info_lines, *error_lines[:2])
    }
    location = (
        write_folder(tmp_path, files)
        if live
        else write_log_home(tmp_path, container_logs=files)
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
        }
    )
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    existing_tables = set(scratch_dir.iterdir())

    result_df = JOBS["assemble_error_records"](spark, location).select(
        "line_no", "record"
    )
    assert sorted(result_df.collect()) == [
        (1001, make_log_text(*error_lines)),
        (2902, make_log_text(*error_lines[:2])),
    ]
    assert (
        sum(
            spark.read.parquet(str(table)).count()
            for table in set(scratch_dir.iterdir()) - existing_tables
        )
        < 60
    )


def test_timeline_excludes_all_records_from_partially_corrupt_tfile(spark, tmp_path):
    entries = [
        make_log_text(f"10:00:0{second} INFO a.B: {'x' * 2000}", "\tat y")
        for second in range(3)
    ]
    valid_tfile = encode_tfile(spark, tmp_path, entries, chunk_size=4096)
    last_key_offset = valid_tfile.index(b"\x04key2")
    corrupt_tfile = (
        valid_tfile[:last_key_offset] + b"\xc0" + valid_tfile[last_key_offset + 1 :]
    )
    home = write_log_home(
        tmp_path / "home",
        aggregated_logs={"a": valid_tfile},
        restored_aggregated_logs={"b": corrupt_tfile, "c": valid_tfile},
    )
    timeline_df = JOBS["merge_application_logs"](spark, home).select(
        "app_id", "position", "gap_ms", "folder"
    )
    assert sorted(timeline_df.collect()) == [
        (app_id, position, gap_ms, folder)
        for app_id, folder in [
            ("a", "aggregated_logs"),
            ("c", "restored_aggregated_logs"),
        ]
        for position, gap_ms in [(1, None), (2, 1000), (3, 1000)]
    ]
