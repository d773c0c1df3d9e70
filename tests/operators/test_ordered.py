"""Tests that block-partitioned scans match a sequential scan per key, regardless of block boundaries."""

import random

import pytest
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.operators.ordered import (
    as_of_join,
    add_preceding_values,
    add_running_aggregate,
    sweep_intervals,
)
from tests.support.results import to_multiset, collect_row_multiset, count_rows_per_task

KEYS = ["hot", "hot", "hot", "cold", None]
BLOCK_WIDTHS = [1, 7, 10_000]

_RANDOM = random.Random(2)
SERIES = [
    (_RANDOM.choice(KEYS), ts, _RANDOM.choice([None, *range(-5, 6)]))
    for ts in sorted(_RANDOM.sample(range(-150, 150), 120))
]


@pytest.fixture
def series(frame):
    return frame(SERIES[::-1], "key STRING, at BIGINT, value BIGINT")


def make_block_kwargs(width):
    return {
        "keys": ["key"],
        "order": ["at"],
        "block": floor_to_multiple(F.col("at"), width),
    }


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
@pytest.mark.parametrize(("aggregate", "in_python"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates(series, aggregate, in_python, width):
    def aggregate_up_to(key, current_ts):
        values = [
            value
            for row_key, ts, value in SERIES
            if row_key == key and ts <= current_ts and value is not None
        ]
        return in_python(values) if values else None

    result_df = add_running_aggregate(
        series, aggregate, "value", "so_far", **make_block_kwargs(width)
    )
    assert collect_row_multiset(result_df) == to_multiset(
        (key, ts, value, aggregate_up_to(key, ts)) for key, ts, value in SERIES
    )


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_preceding_values_span_multiple_blocks(series, width):
    def get_preceding_timestamps(key, current_ts):
        return [ts for row_key, ts, _ in SERIES if row_key == key and ts < current_ts][
            -5:
        ]

    result_df = add_preceding_values(
        series, 5, "at", "earlier", **make_block_kwargs(width)
    )
    assert collect_row_multiset(result_df) == to_multiset(
        (key, ts, value, get_preceding_timestamps(key, ts)) for key, ts, value in SERIES
    )


def test_single_key_scan_is_spread_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).selectExpr("'hot' AS key", "id AS at")
    assert (
        max(
            count_rows_per_task(
                add_running_aggregate(
                    df, F.sum, "at", "total", **make_block_kwargs(100)
                )
            )
        )
        < 20_000 / 4
    )


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_sweep_counts_active_intervals(frame, width):
    intervals = [
        (key, ts, None if value is None else ts + 4 * value)
        for key, ts, value in SERIES * 2
    ]
    valid_intervals = [
        (key, start, end)
        for key, start, end in intervals
        if end is not None and end > start
    ]

    def build_expected_row(key, ts):
        key_intervals = [
            (start, end) for row_key, start, end in valid_intervals if row_key == key
        ]
        started = sum(start == ts for start, _ in key_intervals)
        ended = sum(end == ts for _, end in key_intervals)
        return (
            ts,
            key,
            started,
            started - ended,
            sum(start <= ts < end for start, end in key_intervals),
        )

    result_df = sweep_intervals(
        frame(intervals, "key STRING, since BIGINT, until BIGINT"),
        "since",
        "until",
        ["key"],
        width,
    )
    assert collect_row_multiset(result_df) == to_multiset(
        {
            build_expected_row(key, ts)
            for key, *endpoints in valid_intervals
            for ts in endpoints
        }
    )


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_as_of_join_picks_latest_record_and_breaks_ties_by_greatest_value(frame, width):
    rng = random.Random(3)
    queries = [
        (rng.choice([*KEYS, "unknown"]), rng.choice([None, *range(-5, 60)]))
        for _ in range(80)
    ]
    history = [
        (rng.choice(KEYS), rng.choice([None, *range(0, 50, 5)]), rng.randrange(4))
        for _ in range(40)
    ]

    def get_latest_record(key, as_of_ts):
        if key is None or as_of_ts is None:
            return None, None
        candidates = [
            (ts, level)
            for row_key, ts, level in history
            if row_key == key and ts is not None and ts <= as_of_ts
        ]
        return max(candidates, default=(None, None))

    queries_df = frame(queries, "key STRING, at BIGINT")
    history_df = frame(history, "key STRING, seen BIGINT, level INT")
    result_df = as_of_join(queries_df, history_df, ["key"], "at", "seen", width)
    assert collect_row_multiset(result_df) == to_multiset(
        (key, ts, *get_latest_record(key, ts)) for key, ts in queries
    )
