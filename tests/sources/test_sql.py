"""Tests for querying the log table with SQL. All applications and errors are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from logmill import LogTable
from logmill.sources.events import JOB_END
from tests.support.events import make_event, task
from tests.support.files import (
    compress,
    to_json_lines,
    encode_tfile,
    parse_utc,
    write_file,
)
from tests.support.results import (
    collect_sorted_column,
    collect_executed_plan_nodes,
    count_scanned_files,
)

JOB_FAILURE_EVENT = make_event(
    JOB_END,
    job_id=3,
    job_result="JobFailed",
    job_error="out of paper\n\tat Printer.run",
)


@pytest.fixture
def table(table_of, configure):
    configure({"spark.sql.catalog.logs.schema": "Event STRING"})
    files = {
        "a": (to_json_lines(JOB_FAILURE_EVENT), parse_utc("2025-01-02 03:00")),
        "b,c": (to_json_lines(task(1)), parse_utc("2025-01-03 04:00")),
    }
    return table_of(files, catalog="logs")


def test_table_name_is_configurable_and_case_insensitive(table, table_of):
    assert collect_sorted_column(
        table.sql("SELECT app_id FROM SPARK_LOG_FILE"), "app_id"
    ) == ["a", "b,c"]
    assert table_of({}, tableName="History").sql("SELECT * FROM history").count() == 2


def test_set_statement_applies_schema_to_next_query(table):
    table.sql(
        """SET spark.sql.catalog.logs.schema=
          `Event` STRING, `Job ID` LONG,
          `Job Result` STRUCT<`Result`: STRING, `Exception`: STRUCT<`Message`: STRING>>;"""
    )
    failures_df = table.sql(
        r"""SELECT app_id, `Job ID`, split_part(`Job Result`.Exception.Message, '\n', 1)
        FROM spark_log_file WHERE dt = '2025-01-02' AND `Job Result`.Result = 'JobFailed'"""
    )
    assert count_scanned_files(failures_df) == 1
    assert failures_df.collect() == [("a", 3, "out of paper")]


def test_each_query_discovers_new_files(table, tmp_path):
    assert table.sql("SELECT * FROM spark_log_file").count() == 2
    write_file(tmp_path / "logs", "new", "{}")
    assert table.sql("SELECT * FROM spark_log_file").count() == 3


def test_refreshed_view_applies_read_rules_to_new_files(spark, table, tmp_path):
    table.register()
    for name in ("framed.lz4", "running.inprogress"):
        write_file(tmp_path / "logs", name, compress(spark, name, "{}"))
    spark.sql("REFRESH TABLE spark_log_file")
    assert collect_sorted_column(spark.table("spark_log_file"), "app_id") == [
        "a",
        "b,c",
        "framed",
    ]


def test_watched_view_tracks_folder_creation_and_added_and_deleted_files(
    spark, tmp_path
):
    def query_values():
        return collect_sorted_column(spark.sql("SELECT value FROM watched"), "value")

    LogTable(
        spark, logDir=str(tmp_path / "logs"), tableName="watched", watch=True
    ).register()
    assert query_values() == []
    names = ["a", "b/deep/log.gz", "c.lz4", "eventlog_v2_d/events_1.zstd"]
    for name in (*names, "running.inprogress"):
        write_file(
            tmp_path / "logs",
            name,
            compress(spark, name, to_json_lines({"value": name})),
        )
    assert query_values() == names
    (tmp_path / "logs" / "a").unlink()
    assert query_values() == names[1:]


def test_app_id_range_prunes_folder_listing_in_watched_view(spark, table_of):
    table_of(
        {f"{app}/{log}": "{}" for app in "abcd" for log in "123"}, watch=True
    ).register()
    df = spark.sql(
        "SELECT app_id FROM spark_log_file WHERE app_id > 'a' AND app_id <= 'b'"
    )
    listing_counts = [
        node.metrics().apply("numOutputRows").value()
        for node in collect_executed_plan_nodes(df)
        if node.nodeName() == "Generate"
    ]
    assert collect_sorted_column(df, "app_id") == ["b"] * 3 and max(listing_counts) == 4


def test_view_reports_file_path_for_each_tfile(spark, table_of, tmp_path):
    names = [f"app/node{number}" for number in range(12)]
    table = table_of(
        {name: encode_tfile(spark, tmp_path, [name]) for name in names},
        fileFormat="tfile",
        withFilePath=True,
    )
    assert dict(
        table.sql("SELECT value, file_path FROM spark_log_file").collect()
    ) == dict(zip(names, names))


def test_table_is_read_only(table):
    with pytest.raises(AnalysisException):
        table.sql("INSERT INTO spark_log_file VALUES ('x', '2025-01-01', '00', 'app')")
