"""Tests that joins return the same rows as a nested-loop join and spread skewed keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logmill.operators.joins import many_to_many_join, lookup_join
from tests.support.results import collect_row_multiset, count_rows_per_task
from tests.support.settings import NO_BROADCAST_CONF, SMALL_SHUFFLE_CONF

ROWS = [("a", 1), ("a", 1), ("", 2), (None, 3), ("b", 4)]
LOOKUP_ROWS = [("a", "x"), (None, "y"), ("c", "z")]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("a", 1, "x"), ("a", 1, "x"), (None, 3, "y")]),
        (
            "left",
            [
                ("a", 1, "x"),
                ("a", 1, "x"),
                (None, 3, "y"),
                ("", 2, None),
                ("b", 4, None),
            ],
        ),
        ("left_semi", [("a", 1), ("a", 1), (None, 3)]),
        ("left_anti", [("", 2), ("b", 4)]),
    ],
)
def test_lookup_join_is_null_safe(frame, how, expected):
    joined_df = lookup_join(
        frame(ROWS, "key STRING, n INT"),
        frame(LOOKUP_ROWS, "key STRING, label STRING"),
        ["key"],
        how,
    )
    assert collect_row_multiset(joined_df) == Counter(expected)


def test_lookup_join_splits_skewed_key_when_lookup_is_aggregated_by_join_key(
    spark, configure
):
    configure({**NO_BROADCAST_CONF, **SMALL_SHUFFLE_CONF})
    skewed_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    rows_per_task = count_rows_per_task(
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )
    assert sum(rows_per_task) == 60_000
    assert max(rows_per_task) < 10_000


def test_many_to_many_join_returns_all_pairs_and_spreads_skewed_key_across_tasks(
    spark, configure
):
    configure(NO_BROADCAST_CONF)
    left_df = spark.range(300).select(
        F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    right_df = spark.range(250).select(
        F.when(F.col("id") < 50, 0).otherwise(F.col("id")).alias("key"), -F.col("id")
    )
    joined_df = many_to_many_join(left_df, right_df, "key", rows_per_shard=5)
    assert collect_row_multiset(joined_df) == collect_row_multiset(
        left_df.join(right_df, "key")
    )
    assert max(count_rows_per_task(joined_df)) < 200 * 50 / 3
