"""Tests for log file discovery and partition assignment."""

from datetime import timedelta
from unittest.mock import patch
from zoneinfo import ZoneInfo

import pytest

from logmill import LogTable, Scope
from logmill.catalog import JOBS
from logmill.sources import walk
from tests.support.files import compress, parse_utc, write_folder
from tests.support.results import collect_sorted_column, collect_row_multiset

APP_ID_BY_PATH = {
    "flat": "flat",
    "packed.gz": "packed",
    "twice.gz.zstd": "twice.gz",
    "upper.GZ": "upper.GZ",
    "lz4": "lz4",
    "eventlog_v2_lonely.lz4": "lonely",
    "folder.gz/deep/er/log": "folder.gz",
    "plain/k=v/eventlog_v2_inner/appstatus": "plain",
    "eventlog_v2_rolling/events_1": "rolling",
    "eventlog_v2_rolling/moved/on/events_2.compact": "rolling",
    "eventlog_v2_eventlog_v2_x/events_1": "eventlog_v2_x",
    "a b+c%20[1]{x,y}/é 日志": "a b+c%20[1]{x,y}",
    "inprogress.done": "inprogress.done",
}
SKIP_REASON_BY_PATH = {
    ".hidden": "hidden",
    "_SUCCESS": "hidden",
    "plain/_k=1/log": "hidden",
    "plain/.staging/log.inprogress": "hidden",
    "running.inprogress": "in_progress",
    "plain/upload.inprogress/log": "in_progress",
    "eventlog_v2_rolling/events_3.inprogress": "in_progress",
    "eventlog_v2_rolling/appstatus_rolling": "not_a_segment",
    "eventlog_v2_rolling/events_4/log": "not_a_segment",
}


@pytest.fixture
def mixed(spark, table_of):
    files = {
        path: compress(spark, path, path)
        for path in [*APP_ID_BY_PATH, *SKIP_REASON_BY_PATH]
    }
    return table_of(files, fileFormat="text")


def test_loads_completed_files_with_app_id(mixed):
    assert dict(mixed.load().select("value", "app_id").collect()) == APP_ID_BY_PATH


def test_listing_separates_log_files_from_skipped_files(mixed):
    assert dict(mixed.files().select("path", "app_id").collect()) == APP_ID_BY_PATH
    assert (
        dict(mixed.skipped_files().select("path", "reason").collect())
        == SKIP_REASON_BY_PATH
    )


@pytest.mark.parametrize("way", ["foreign option", "no direct access", "mounted"])
def test_listing_is_complete_for_every_access_method(spark, mixed, tmp_path, way):
    log_dir = write_folder(tmp_path / "logs", {"empty/log": "", ".log.crc": "x"})
    mount_options = {
        "hadoop.fs.viewfs.mounttable.all.link./logs": f"file://{log_dir}",
        "hadoop.fs.viewfs.impl.disable.cache": True,
    }
    options = {
        "foreign option": {"logDir": log_dir, "hadoop.fs.s3a.connection.maximum": 9},
        "no direct access": {"logDir": log_dir, "directAccess": False},
        "mounted": {"logDir": "viewfs://all/logs", **mount_options},
    }
    with patch.object(walk, "ENTRIES_AT_ONCE", 16):
        listing = collect_row_multiset(LogTable(spark, options[way]).all_files())
    expected_df = mixed.all_files()
    # On a ViewFS mount, checksum files are internal to the file system and are not listed.
    assert listing == collect_row_multiset(
        expected_df.filter("path != '.log.crc'") if way == "mounted" else expected_df
    )
    assert {"empty/log", ".hidden", "plain/_k=1/log"} <= {
        path for path, _, _ in listing
    }


def test_retention_plan_covers_all_files_in_live_directory(spark, tmp_path, configure):
    configure({"spark.logmill.hadoop.fs.s3a.connection.maximum": "9"})
    files = {
        "a/.log.inprogress": "",
        "a/log": "1",
        "_b": ("22", parse_utc("2025-01-03")),
        "c": "333",
    }
    plan_df = JOBS["plan_log_retention"](spark, write_folder(tmp_path, files)).drop(
        "last_modified"
    )
    assert sorted(plan_df.collect()) == [
        ("_b", 1, 2, "keep"),
        ("a", 2, 1, "in_progress"),
        ("c", 1, 3, "over_budget"),
    ]


def test_partition_columns_come_last_and_are_not_nullable(table_of):
    schema = table_of({"app": "{}"}).load().schema
    assert (
        schema.toDDL()
        == "value STRING,dt STRING NOT NULL,hour STRING NOT NULL,app_id STRING NOT NULL"
    )


@pytest.mark.parametrize(
    "name",
    [
        "logs[1]",
        "a*",
        "{a,b}",
        "50% + more",
        "日志\N{GRINNING FACE}",
        "_logs",
        ".logs",
        "x.inprogress",
    ],
)
def test_log_dir_name_is_treated_literally(spark, tmp_path, name):
    write_folder(
        tmp_path, {f"{name}/app": "wanted", "logs1/other": "no", "a/other": "no"}
    )
    table = LogTable(spark, logDir=f"{tmp_path}/{name}/", fileFormat="text")
    assert table.load().select("value", "app_id").collect() == [("wanted", "app")]
    assert collect_sorted_column(table.files(), "path") == ["app"]


@pytest.mark.parametrize("file_format", ["json", "csv", "text", "tfile"])
@pytest.mark.parametrize("folder", ["missing", "."])
def test_missing_or_empty_directory_has_schema_but_no_rows(
    spark, tmp_path, file_format, folder
):
    table = LogTable(
        spark, logDir=str(tmp_path / folder), fileFormat=file_format, inferSchema=True
    )
    assert table.load().columns == ["value", "dt", "hour", "app_id"]
    assert table.load().collect() == table.partitions().collect() == []


def test_each_file_is_partitioned_by_its_modification_time(table_of):
    table = table_of(
        {
            "eventlog_v2_a/events_1": ("first", parse_utc("2025-01-02 03:59:59.999")),
            "eventlog_v2_a/events_2": ("second", parse_utc("2025-01-03 00:00:00")),
        },
        fileFormat="text",
    )
    assert sorted(table.load().collect()) == [
        ("first", "2025-01-02", "03", "a"),
        ("second", "2025-01-03", "00", "a"),
    ]


def test_partitions_use_session_time_zone_unless_overridden(table_of, configure):
    def get_first_partition(df):
        return tuple(df.select("dt", "hour").first())

    files = {"app": ("{}", parse_utc("2025-01-01 16:30"))}
    configure({"spark.sql.session.timeZone": "Asia/Shanghai"})
    assert get_first_partition(table_of(files).load()) == ("2025-01-02", "00")
    table = table_of(files, partitionTimeZone="UTC")
    assert (
        get_first_partition(table.load())
        == get_first_partition(table.partitions())
        == ("2025-01-01", "16")
    )
    assert get_first_partition(
        table.load(Scope(dt="2025-01-02"), PARTITIONTIMEZONE="+8:00")
    ) == ("2025-01-02", "00")


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu", "Australia/Lord_Howe"]
)
def test_partitions_are_correct_across_dst_transitions(table_of, configure, zone):
    dst_days = [
        parse_utc("2025-03-09"),
        parse_utc("2025-11-02"),
        parse_utc("2025-04-05 12:00"),
    ]
    mtimes = [
        day + timedelta(minutes=minutes)
        for day in dst_days
        for minutes in range(0, 720, 30)
    ]
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    table = table_of(
        {f"{index}": ("{}", mtime) for index, mtime in enumerate(mtimes)},
        partitionTimeZone=zone,
    )
    actual = {int(row.app_id): f"{row.dt} {row.hour}" for row in table.load().collect()}
    assert actual == {
        index: f"{mtime.astimezone(ZoneInfo(zone)):%Y-%m-%d %H}"
        for index, mtime in enumerate(mtimes)
    }


@pytest.mark.parametrize("zone", ["", "not/a-zone"])
@pytest.mark.parametrize("read", [LogTable.load, LogTable.partitions])
def test_rejects_invalid_time_zone_even_if_directory_is_missing(
    spark, tmp_path, zone, read
):
    with pytest.raises(ValueError, match=f"Invalid partitionTimeZone '{zone}'"):
        read(LogTable(spark, logDir=str(tmp_path / "missing"), partitionTimeZone=zone))


@pytest.fixture
def partitioned(table_of):
    return table_of(
        {
            "late": ("{}", parse_utc("2025-01-03 04:00")),
            "eventlog_v2_rolling/events_1": ("{}", parse_utc("2025-01-02 04:10")),
            "eventlog_v2_rolling/events_2": ("{}", parse_utc("2025-01-02 04:20")),
            "empty": ("", parse_utc("2025-01-02 05:00")),
            "unfinished.inprogress": "{}",
        }
    )


def test_partitions_are_derived_from_files_and_sorted(partitioned):
    assert [row.partition for row in partitioned.partitions().collect()] == [
        "dt=2025-01-02/hour=04/app_id=rolling",
        "dt=2025-01-02/hour=05/app_id=empty",
        "dt=2025-01-03/hour=04/app_id=late",
    ]


@pytest.mark.parametrize(
    ("spec", "apps"),
    [
        ({"HOUR": "04"}, ["late", "rolling"]),
        ({"hour": "4"}, []),
        ({"App_Id": "rolling", "dt": "2025-01-02"}, ["rolling"]),
        ({"app_id": None}, []),
    ],
)
def test_partial_partition_spec_selects_matching_partitions(partitioned, spec, apps):
    assert (
        collect_sorted_column(partitioned.partitions(Scope.of_spec(spec)), "app_id")
        == apps
    )


@pytest.mark.parametrize(
    ("spec", "complaint"),
    [
        ({"day": "x"}, "Unknown"),
        ({None: "x"}, "Unknown"),
        ({"dt": "x", "DT": "x"}, "more than once"),
    ],
)
def test_rejects_invalid_partition_spec(spec, complaint):
    with pytest.raises(ValueError, match=complaint):
        Scope.of_spec(spec)
