"""Tests for log folders archived as Parquet snapshots. All logs are synthetic."""

import pytest

from logmill import Scope
from logmill.catalog import JOBS
from logmill.sources import archive, snapshots
from logmill.sources.archive import archive_logs
from logmill.sources.events import TASK_END, read_events
from logmill.sources.home import (
    CONTAINER_LOGS,
    EVENT_LOGS,
    METRIC_LOGS,
    PACKED_EVENT_LOGS,
    open_logs,
)
from tests.support.events import task
from tests.support.files import compress, to_json_lines, parse_utc, write_folder
from tests.support.homes import write_log_home
from tests.support.results import (
    collect_sorted_column,
    collect_executed_plan_nodes,
    get_file_scans,
    count_scanned_lines,
    get_plan_node_names,
    collect_row_multiset,
    count_rows_per_task,
)
from tests.support.settings import (
    NO_BROADCAST_CONF,
    force_snapshot_repartitioning,
    disable_listing_broadcast,
)

EVENTS = {
    "early": ([task(1), "torn {"], parse_utc("2025-01-01")),
    "eventlog_v2_late/events_1": ([task(2), task(2)], parse_utc("2025-01-03")),
    "running.inprogress": [task(3)],
}


@pytest.mark.parametrize(
    ("kind", "suffix"),
    [(EVENT_LOGS, ".zstd"), (PACKED_EVENT_LOGS, ".lz4"), (CONTAINER_LOGS, ".txt")],
)
def test_snapshot_matches_source_folder(spark, tmp_path, kind, suffix):
    texts = {
        f"a b/log{suffix}": to_json_lines({"value": "é"}, {"value": 2}) + "\r\nlast",
        "c": "{}",
        "_hidden": "{}",
    }
    files = {path: compress(spark, path, text) for path, text in texts.items()} | {
        "empty": ""
    }
    folder = write_folder(tmp_path / "logs", files)
    home = str(tmp_path / "home [1]")

    archived_df = archive_logs(spark, folder, home, kind.folder)
    live = open_logs(spark, folder, kind)
    snapshot = open_logs(spark, home, kind)
    assert collect_row_multiset(archived_df) == collect_row_multiset(live.files())
    assert collect_row_multiset(snapshot.load()) == collect_row_multiset(live.load())


def test_archive_rejects_invalid_destination_and_unknown_log_kind(spark, tmp_path):
    folder = write_folder(tmp_path / "logs", {"app": "line"})
    home = write_log_home(tmp_path / "home")
    with pytest.raises(ValueError, match="read-only"):
        archive_logs(spark, folder, f"{folder}/archive")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        archive_logs(spark, folder, home, CONTAINER_LOGS.folder)
    with pytest.raises(ValueError, match="Unknown kind of log 'diaries'"):
        archive_logs(spark, folder, home, "diaries")


def test_incomplete_snapshot_raises_path_not_found(spark, frame, tmp_path):
    frame([("app",)], "path STRING").write.parquet(str(tmp_path / EVENT_LOGS.listing))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        open_logs(spark, str(tmp_path), EVENT_LOGS).load()


@pytest.fixture
def large_listing(configure):
    configure(NO_BROADCAST_CONF)
    with disable_listing_broadcast():
        yield


def test_large_listing_avoids_broadcast_and_raw_line_shuffle(
    spark, tmp_path, large_listing
):
    tasks_df = read_events(
        spark,
        write_log_home(tmp_path, EVENTS),
        [TASK_END],
        ["task_id"],
        Scope(dt="2025-01-03"),
    )
    assert collect_sorted_column(tasks_df, "task_id") == [2, 2]
    assert "BroadcastExchange" not in get_plan_node_names(tasks_df)
    shuffles = [
        node
        for node in collect_executed_plan_nodes(tasks_df)
        if node.nodeName() == "Exchange"
    ]
    assert shuffles and not any(
        "line" in shuffle.schema().fieldNames() for shuffle in shuffles
    )


@pytest.mark.parametrize(
    ("scope", "pushed"),
    [
        (Scope(app_id="early"), "StringStartsWith(path,early)"),
        (Scope(path="early"), "(path,early)"),
    ],
)
def test_app_id_and_path_filters_are_pushed_down(spark, tmp_path, scope, pushed):
    lines_df = open_logs(spark, write_log_home(tmp_path, EVENTS), EVENT_LOGS).lines(
        scope
    )
    assert collect_sorted_column(lines_df, "app_id") == ["early", "early"]
    assert all(
        pushed in scan.metadata().apply("PushedFilters")
        for scan in get_file_scans(lines_df)
    )


@pytest.mark.parametrize(
    ("zone", "app_id"), [("+18:00", "early"), ("UTC", "noon"), ("-18:00", "late")]
)
def test_date_filters_are_pushed_down_in_any_time_zone(spark, tmp_path, zone, app_id):
    times = {
        "early": "2025-01-01 06:00",
        "noon": "2025-01-02 12:00",
        "late": "2025-01-03 17:59",
    }
    home = write_log_home(
        tmp_path,
        container_logs={
            name: ("line", parse_utc(time)) for name, time in times.items()
        },
    )
    lines_df = open_logs(spark, home, CONTAINER_LOGS).load(
        Scope(dt=["2025-01-02", "no day"]), partitionTimeZone=zone
    )
    assert collect_sorted_column(lines_df, "app_id") == [app_id]
    assert "GreaterThanOrEqual(modified_at" in get_file_scans(lines_df)[
        0
    ].metadata().apply("PushedFilters")


def test_time_scopes_prune_archive_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "ROW_GROUP_BYTES", 4096)
    text = to_json_lines(*map(task, range(300)))
    files = {
        f"{hour}-{day}": (text, parse_utc(f"2025-01-0{day} {hour}:30"))
        for day in (1, 2, 3)
        for hour in (10, 11, 12)
    }
    home = str(tmp_path / "home")
    archive_logs(spark, write_folder(tmp_path / "logs", files), home)

    one_hour_df = read_events(
        spark, home, [TASK_END], [], Scope(dt="2025-01-02", hour="11")
    )
    assert (
        collect_sorted_column(one_hour_df, "app_id") == ["11-2"] * 300
        and count_scanned_lines(one_hour_df) < 600
    )
    later_days_df = read_events(
        spark, home, [TASK_END], [], Scope(where="dt > '2025-01-01'")
    )
    assert later_days_df.count() == count_scanned_lines(later_days_df) == 1800
    new_files_df = open_logs(spark, home, EVENT_LOGS).files().filter("path = '12-3'")
    assert (
        300
        <= count_scanned_lines(
            read_events(spark, home, [TASK_END], [], Scope.around(new_files_df))
        )
        < 600
    )
    assert JOBS["stream_job_status"](spark, home).collect() == []


@pytest.mark.parametrize("pushed_paths", [1000, 1])
def test_lines_without_timestamps_are_pruned_by_path(
    spark, tmp_path, monkeypatch, pushed_paths
):
    monkeypatch.setattr(snapshots, "PUSHED_PATHS", pushed_paths)
    for app, day in zip("abcd", (1, 2, 2, 1)):
        write_log_home(tmp_path, {app: ([task(1)] * 10, parse_utc(f"2025-01-0{day}"))})
    tasks_df = read_events(spark, str(tmp_path), [TASK_END], [], Scope(dt="2025-01-01"))
    assert (
        set(collect_sorted_column(tasks_df, "app_id")) == {"a", "d"}
        and count_scanned_lines(tasks_df) == 20
    )


@pytest.fixture
def tiny_runs():
    with force_snapshot_repartitioning():
        yield


def test_long_text_is_repartitioned_and_preserves_line_numbers(
    spark, tmp_path, tiny_runs
):
    lines = [f"line {number}" if number % 5 else "" for number in range(1, 500)]
    home = write_log_home(
        tmp_path,
        container_logs={"app": "\N{ZERO WIDTH NO-BREAK SPACE}" + "\r\n".join(lines)},
    )
    numbered_df = (
        open_logs(spark, home, CONTAINER_LOGS)
        .lines(numbered=True)
        .select("line_no", "line")
    )
    assert sorted(numbered_df.collect()) == list(enumerate(lines, start=1))
    assert max(count_rows_per_task(numbered_df)) < len(lines)


def test_large_compressed_file_is_repartitioned(spark, tmp_path, configure, tiny_runs):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text = "".join(f"{number:>1000}\n" for number in range(1, 30_001))
    files = {"large.gz": compress(spark, "large.gz", text), "small": b"1"}
    lines_df = open_logs(
        spark, write_log_home(tmp_path, packed_event_logs=files), PACKED_EVENT_LOGS
    ).lines(numbered=True)
    partition_sizes = count_rows_per_task(
        lines_df.filter("line_no = bigint(line)").select("path")
    )
    assert sum(partition_sizes) == 30_001 and max(partition_sizes) < 20_000


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (3, False)])
def test_lines_are_repartitioned_only_with_few_row_groups(
    spark, tmp_path, tiny_runs, row_groups, shuffled
):
    for part in range(row_groups):
        write_log_home(tmp_path, {f"app{part}": [task(1)] * 20})
    tasks_df = read_events(spark, str(tmp_path), [TASK_END], ["task_id"])
    assert (tasks_df.count(), "Exchange" in get_plan_node_names(tasks_df)) == (
        20 * row_groups,
        shuffled,
    )


@pytest.mark.parametrize("blank_lines", [0, 20])
def test_long_csv_skips_header_and_preserves_data_rows(
    spark, tmp_path, tiny_runs, blank_lines
):
    content = "\n".join(
        [
            *[" "] * blank_lines,
            "sampled_ms,executor_id",
            *(f"{number},1" for number in range(100)),
        ]
    )
    samples_df = open_logs(
        spark, write_log_home(tmp_path, metric_logs={"app": content}), METRIC_LOGS
    ).load()
    assert collect_sorted_column(samples_df, "sampled_ms") == list(range(100))


def test_deleted_file_raises_unless_missing_files_are_ignored(spark, tmp_path):
    logs = open_logs(
        spark,
        write_log_home(tmp_path, container_logs={"kept": "line", "gone": None}),
        CONTAINER_LOGS,
    )
    assert collect_sorted_column(logs.load(), "app_id") == ["kept"]
    with pytest.raises(Exception, match="Log file gone does not exist any more"):
        logs.load(ignoreMissingFiles=False).collect()
