"""Tests that each job matches its reference SQL, if it has any, and handles empty input."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from logmill.catalog import JOBS
from logmill.plans.statements import load_statements
from logmill.session import session_with_conf
from tests.support.homes import restore_log_home, write_log_home
from tests.support.results import assert_matches_sql
from tests.support.settings import (
    NO_BROADCAST_CONF,
    force_snapshot_repartitioning,
    disable_listing_broadcast,
)

STATEMENTS = load_statements()

# Together, these jobs cover every read path for live log folders.
LIVE_FOLDER_JOBS = [
    *(
        name
        for name in STATEMENTS
        if JOBS[name].__module__.split(".")[2] in ("reading", "inventory")
    ),
    "failed_jobs",
    "skewed_stages_of_hour",
    "stage_throughput",
    "assemble_error_records",
    "quarantine_malformed_lines",
    "refresh_app_totals",
    "stream_failed_jobs",
    "stream_error_bursts",
]

# Physical operators for Cartesian products, nested loop joins and row-at-a-time Python UDFs.
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def odd_folders(spark, odd_home, tmp_path_factory):
    return restore_log_home(
        spark, odd_home, tmp_path_factory.mktemp("live") / "home [1] 50%"
    )


@pytest.fixture(scope="module")
def empty_home(tmp_path_factory):
    return write_log_home(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pacific(spark):
    return session_with_conf(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    return session_with_conf(spark, NO_BROADCAST_CONF)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_cluster_logs(spark, small_home, check):
    check(
        lambda name: assert_matches_sql(
            JOBS[name](spark, small_home), small_home, STATEMENTS[name]
        )
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_large_input_plans_match_sql_and_are_scalable(
    without_broadcasts, odd_home, check
):
    original_parquet = DataFrameWriter.parquet

    def assert_scalable_plan(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert [
            operator for operator in NON_SCALABLE_OPERATORS if operator in plan
        ] == []

    def write_with_plan_check(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    def assert_correct_and_scalable(name):
        result = JOBS[name](without_broadcasts, odd_home)
        assert_matches_sql(result, odd_home, STATEMENTS[name])
        assert_scalable_plan(result)

    with force_snapshot_repartitioning(), disable_listing_broadcast(), patch.object(
        DataFrameWriter, "parquet", write_with_plan_check
    ):
        check(assert_correct_and_scalable)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_logs_in_dst_time_zone(pacific, odd_home, check):
    check(
        lambda name: assert_matches_sql(
            JOBS[name](pacific, odd_home), odd_home, STATEMENTS[name]
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_input(spark, empty_home, check):
    def assert_handles_empty_input(name):
        result = JOBS[name](spark, empty_home)
        if name in STATEMENTS:
            assert_matches_sql(result, empty_home, STATEMENTS[name])
        else:
            assert result.collect() == []

    check(assert_handles_empty_input)
