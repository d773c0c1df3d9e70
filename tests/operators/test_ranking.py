"""Tests that top-N rows and exact percentiles match the results of sorting in Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmill.operators.ranking import exact_percentile, top_rows
from tests.support.results import to_multiset, collect_row_multiset

_RANDOM = random.Random(1)
GROUPS = {
    "hot": [round(_RANDOM.lognormvariate(8, 3)) for _ in range(3000)],
    "signed": [_RANDOM.randint(-50, 50) for _ in range(200)],
    "constant": [7] * 100,
    "far apart": [0] * 30 + [2**52] * 30,
    "single": [5],
    None: [1, 2, 4, 8],
}


@pytest.fixture
def values(frame):
    rows = [
        (key, value) for key, group in GROUPS.items() for value in [*group, None]
    ] + [("only nulls", None)]
    return frame(rows, "key STRING, value BIGINT")


def expected(keys, fraction):
    return to_multiset(
        (key, len(GROUPS[key]), max(GROUPS[key]), np.quantile(GROUPS[key], fraction))
        for key in keys
    )


@pytest.mark.parametrize(
    ("fraction", "small_group_rows"),
    [(0.75, 10_000), (0.75, 50), (0.5, 0), (0.0, 3), (1.0, 3)],
)
def test_percentiles_are_exact_for_small_and_large_groups(
    values, fraction, small_group_rows
):
    result_df = exact_percentile(
        values, ["key"], "value", fraction, small_group_rows=small_group_rows
    )
    assert collect_row_multiset(result_df) == expected(GROUPS, fraction)


def test_percentile_is_exact_for_skewed_group_with_default_threshold(spark):
    skewed_df = spark.range(0, 1_000_000, 1, 24).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS key", "xxhash64(id) AS value"
    )
    result_df = exact_percentile(skewed_df, ["key"], "value", 0.75)
    assert collect_row_multiset(result_df) == collect_row_multiset(
        skewed_df.groupBy("key").agg(
            F.count("*"), F.max("value"), F.percentile("value", 0.75)
        )
    )


def test_percentile_is_computed_only_for_groups_matching_filter(values):
    result_df = exact_percentile(
        values,
        ["key"],
        "value",
        0.5,
        lambda groups_df: groups_df.filter("maximum < 9"),
        50,
    )
    assert collect_row_multiset(result_df) == expected(
        ["constant", "single", None], 0.5
    )


def test_top_rows_overall_per_group_and_without_a_limit(frame):
    df = frame(
        [("a", 1), ("a", 3), ("a", 3), ("a", 2), ("b", None), (None, 0)],
        "key STRING, n INT",
    )
    order_by = [F.desc("n"), "key"]
    assert top_rows(df, order_by, 3).collect() == [("a", 3), ("a", 3), ("a", 2)]
    assert collect_row_multiset(top_rows(df, order_by, 2, per=["key"])) == {
        ("a", 3): 2,
        ("b", None): 1,
        (None, 0): 1,
    }
    assert top_rows(df, order_by, None).count() == 6
