"""Tests for atomic updates to stored tables."""

import pytest
from pyspark.sql import functions as F

from logmill import StoredTable
from logmill.storage.filesystem import escape_glob
from logmill.storage.partitioning import by_application
from tests.support.results import collect_row_multiset

DAILY_SCHEMA = "dt STRING, n BIGINT"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table [1]")


def add_up(rows):
    return rows.groupBy(rows.columns[0]).agg(F.sum("n").alias("n"))


def test_replace_overwrites_only_specified_partitions(spark, frame, path):
    table = StoredTable(spark, path)
    table.replace(
        frame([("01", 1), ("02", 2), ("03", 3)], DAILY_SCHEMA),
        progress={"step": 1, "kept": True},
    )
    original_df = table.read()
    table.replace(frame([("02", 20)], DAILY_SCHEMA), ["02", "03"], {"step": 2})

    reopened = StoredTable(spark, path)
    assert sorted(reopened.read().collect()) == [("01", 1), ("02", 20)]
    assert reopened.read(["02", "09"]).collect() == [("02", 20)]
    assert reopened.progress == {"step": 2, "kept": True}
    assert original_df.count() == 3
    assert sorted(folder[-5:] for folder in reopened.obsolete_folders()) == [
        "dt=02",
        "dt=03",
    ]


def test_failed_write_leaves_table_unchanged(spark, frame, path):
    table = StoredTable(spark, path)
    table.replace(frame([("01", 1)], DAILY_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            frame([("01", 5)], DAILY_SCHEMA).withColumn(
                "n", F.raise_error("stopped").cast("bigint")
            )
        )
    assert StoredTable(spark, path).read().collect() == [("01", 1)]


def test_second_concurrent_writer_fails(spark, frame, path):
    first_writer = StoredTable(spark, path)
    second_writer = StoredTable(spark, path)
    first_writer.replace(frame([("01", 1)], DAILY_SCHEMA))
    with pytest.raises(FileExistsError, match="another writer"):
        second_writer.replace(frame([("01", 2)], DAILY_SCHEMA))
    assert StoredTable(spark, path).read().collect() == [("01", 1)]


def test_merge_rewrites_only_affected_partitions(spark, frame, path):
    StoredTable(spark, path).merge(
        frame([("01", 1), ("01", 1), ("02", 2)], DAILY_SCHEMA), add_up
    )
    unaffected_folders = StoredTable(spark, path).folders(["01"])
    for _ in range(2):
        StoredTable(spark, path).merge(
            frame([("02", 5), ("03", 3)], DAILY_SCHEMA), add_up
        )
    assert sorted(StoredTable(spark, path).read().collect()) == [
        ("01", 2),
        ("02", 12),
        ("03", 6),
    ]
    assert StoredTable(spark, path).folders(["01"]) == unaffected_folders


def test_bucket_column_is_hidden_and_bucket_count_is_immutable(spark, frame, path):
    df = frame(
        [(f"series{number}_0001", number) for number in range(20)] + [("", 0)],
        "app_id STRING, n BIGINT",
    )
    StoredTable(spark, path, by_application(4)).replace(df)
    assert collect_row_multiset(
        StoredTable(spark, path).read()
    ) == collect_row_multiset(df)
    assert len(StoredTable(spark, path).folders()) == 4
    with pytest.raises(ValueError, match="partitioned by series_of_4, not series_of_8"):
        StoredTable(spark, path, by_application(8)).merge(df, add_up)


def test_merging_new_application_rewrites_only_its_series_bucket(spark, frame, path):
    history_df = spark.range(40_000).selectExpr(
        "format_string('application_1700000000000_%04d', id) AS app_id", "1L AS n"
    )
    table = StoredTable(spark, path, by_application())
    table.replace(history_df)
    original_folders = set(table.folders())
    new_rows = [
        ("application_1700000000000_39999_2", 1),
        ("app-20250102030405-0007", 1),
    ]
    table.merge(frame(new_rows, "app_id STRING, n BIGINT"), add_up)
    assert (
        spark.read.parquet(
            *map(escape_glob, set(table.folders()) - original_folders)
        ).count()
        == 1002
    )


def test_empty_table_keeps_schema_and_missing_table_raises(spark, frame, path):
    table = StoredTable(spark, path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame([], DAILY_SCHEMA))
    assert (table.read().columns, table.read().count()) == (["dt", "n"], 0)
