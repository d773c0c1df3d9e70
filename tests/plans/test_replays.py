"""Test order-dependent jobs against plain Python reference implementations on the sample logs."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime

from logmill.catalog import JOBS
from tests.plans.test_packed_logs import lines_of, read_log_files
from tests.support.files import decode_tfile
from tests.support.results import to_multiset, collect_row_multiset, select

LOG_HEADER_PATTERN = re.compile(
    r"(\d\d/\d\d/\d\d \d\d:\d\d:[0-5]\d) (TRACE|DEBUG|INFO|WARN|ERROR|FATAL) ([^ :]+): (.*)"
)


def test_core_scaling_matches_reference(spark, small_home):
    stages = select(
        small_home,
        """SELECT app_id, list(finish_ms - launch_ms ORDER BY launch_ms, task_id NULLS FIRST) FROM distinct_tasks
        WHERE reason = 'Success' AND stage_id IS NOT NULL AND finish_ms >= launch_ms GROUP BY app_id, stage_id""",
    )
    expected = defaultdict(int)
    for app_id, task_durations in stages:
        for cores in (2, 8, 32, 128):
            busy_until = [0] * cores
            for duration_ms in task_durations:
                busy_until[busy_until.index(min(busy_until))] += duration_ms
            expected[app_id, cores] += max(busy_until)
    actual = JOBS["simulate_core_scaling"](spark, small_home).collect()
    assert (
        expected
        and {(row.app_id, row.cores): row.replay_ms for row in actual} == expected
    )


def parse_epoch_millis(text, timestamp_format):
    try:
        return round(
            datetime.strptime(text, timestamp_format).replace(tzinfo=UTC).timestamp()
            * 1000
        )
    except (TypeError, ValueError):
        return None


def iter_log_records(spark, home, scratch_dir):
    yield from select(
        home,
        "SELECT app_id, logged_ms, 'container_logs', path, level, logger, message FROM head_lines",
    )
    for kind in ("aggregated", "restored_aggregated"):
        tfiles = read_log_files(
            home,
            kind,
            f"{kind}_logs",
            lambda _, data: decode_tfile(spark, scratch_dir, data),
        )
        for path, (_, _, app_id), entries in tfiles:
            header_matches = (
                LOG_HEADER_PATTERN.fullmatch(line)
                for entry in entries or []
                for line in lines_of(entry)
            )
            for timestamp, *fields in (
                match.groups() for match in header_matches if match
            ):
                yield app_id, parse_epoch_millis(
                    f"20{timestamp}", "%Y/%m/%d %H:%M:%S"
                ), f"{kind}_logs", path, *fields
    valid_json_query = "SELECT app_id, path, line FROM text_lines WHERE kind = 'service' AND json_valid(line)"
    for app_id, path, line in select(
        home, f"{valid_json_query} AND ltrim(line) LIKE '{{%'"
    ):
        ts, level, value = map(json.loads(line).get, ("ts", "level", "value"))
        message = (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )
        logged_ms = parse_epoch_millis(ts, "%Y-%m-%dT%H:%M:%S.%fZ")
        yield app_id, logged_ms, "service_logs", path, level and level.upper(), None, message


def test_timeline_matches_reference(spark, small_home, tmp_path):
    records = [
        record
        for record in iter_log_records(spark, small_home, tmp_path)
        if record[1] is not None
    ]
    records.sort(key=lambda record: [(value is not None, value) for value in record])
    expected, latest_by_app = [], {}
    for app_id, logged_ms, *fields in records:
        position, previous_ms = latest_by_app.get(app_id, (0, None))
        expected.append(
            (
                app_id,
                position + 1,
                logged_ms,
                previous_ms and logged_ms - previous_ms,
                *fields,
            )
        )
        latest_by_app[app_id] = position + 1, logged_ms
    assert len({record[2] for record in records}) == 4
    assert collect_row_multiset(
        JOBS["merge_application_logs"](spark, small_home)
    ) == to_multiset(expected)
