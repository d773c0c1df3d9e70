"""Test that sketch- and sample-based estimates stay within their stated error bounds, using synthetic logs."""

import random
from bisect import bisect_left, bisect_right

import pytest

from logmill.plans.reading.schemas import infer_event_log_schema
from logmill.plans.tasks.load import approx_run_time_percentiles
from logmill.plans.textlogs.volumes import approx_distinct_messages
from tests.support.events import task
from tests.support.homes import write_log_home


def test_run_time_percentiles_are_observed_values_within_rank_tolerance(
    spark, tmp_path
):
    rng = random.Random(8)
    run_times_by_type = {
        "ResultTask": sorted(round(rng.lognormvariate(8, 2)) for _ in range(12_000)),
        "ShuffleMapTask": [-1, *[5] * 300, 2**40],
        None: [7],
    }
    tasks = [
        task(1, task_type=task_type, run_ms=ms)
        for task_type, run_times in run_times_by_type.items()
        for ms in [*run_times, None, "slow"]
    ]
    rng.shuffle(tasks)
    home = write_log_home(
        tmp_path, {f"app{index}": tasks[index::3] for index in range(3)}
    )

    actual = {
        row.task_type: row for row in approx_run_time_percentiles(spark, home).collect()
    }
    assert actual.keys() == run_times_by_type.keys()
    for task_type, run_times in run_times_by_type.items():
        assert (
            actual[task_type].dt,
            actual[task_type].tasks,
            actual[task_type].max_runtime,
        ) == ("2025-01-02", len(run_times), run_times[-1])
        for percentile in (50, 75, 99):
            estimate = actual[task_type][f"p{percentile}"]
            assert estimate in run_times
            assert bisect_left(run_times, estimate) <= (percentile + 0.2) / 100 * len(
                run_times
            )
            assert bisect_right(run_times, estimate) >= (percentile - 0.2) / 100 * len(
                run_times
            )


def test_distinct_message_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    def make_log(level, messages):
        return "".join(
            f"25/01/02 10:00:00 {level} a.B: {message}\n\tat no.Head(Line)\n"
            for message in messages
        )

    files = {
        f"app{index}": make_log("INFO", range(index * 50, index * 50 + 100))
        for index in range(400)
    }
    files["odd"] = make_log("WARN", ["", " ", "a", "A", "é", "é"] * 9)
    result_df = (
        approx_distinct_messages(spark, write_log_home(tmp_path, container_logs=files))
        .drop("dt")
        .orderBy("level")
    )
    assert result_df.collect() == [
        ("INFO", 40_000, pytest.approx(20_050, rel=0.03), pytest.approx(400, rel=0.03)),
        ("WARN", 54, 6, 1),
    ]


def test_schema_inference_widens_fields_to_a_common_type(spark, tmp_path):
    first_record = {
        "whole": 1,
        "huge": 2**70,
        "number": 1,
        "flag": True,
        "nested": {"a": 1},
        "list": [1],
        "mixed": 1,
    }
    second_record = {
        "whole": None,
        "number": 0.5,
        "nested": {"b": "x"},
        "list": ["x"],
        "mixed": "x",
        "Mixed": False,
    }
    logs = {
        "a": [first_record, '{"torn": 1', "5", ""],
        "b": [second_record, {"void": None}],
        "c.inprogress": [{"skipped": 1}],
    }
    assert dict(
        infer_event_log_schema(spark, write_log_home(tmp_path, logs)).collect()
    ) == {
        "whole": "bigint",
        "huge": "bigint",
        "number": "double",
        "flag": "boolean",
        "nested": "struct",
        "list": "array",
        "mixed": "string",
        "Mixed": "boolean",
        "void": "string",
    }


def test_schema_inference_samples_100_files(spark, tmp_path):
    home = write_log_home(
        tmp_path, {f"app{index}": [{f"field{index}": 1}] for index in range(130)}
    )
    assert infer_event_log_schema(spark, home).count() == 100
