"""Examples for file and partition inventory jobs. Event log sizes are reported as 100 bytes per line."""

from datetime import date, datetime

from tests.plans.examples import NOON_PARTITION, HOUR, Example
from tests.support.events import task
from tests.support.files import parse_utc

NOON = datetime(2025, 1, 2, 12)
FILES = {
    "a.gz": ["{}"],
    "eventlog_v2_a/events_1": [" ", ""],
    "eventlog_v2_a/appstatus": [],
    "empty.gz/deep/log": ([], parse_utc("2025-01-02 23:30")),
    "b/_tmp/log.inprogress": ["{}"],
    "c.inprogress/log": ["{}"],
}
APP_A_PARTITION = ("dt=2025-01-02/hour=12/app_id=a", *NOON_PARTITION, "a")
EMPTY_PARTITION = (
    "dt=2025-01-02/hour=23/app_id=empty.gz",
    "2025-01-02",
    "23",
    "empty.gz",
)


def make_log_file(line_count, day):
    return ["{}"] * line_count, parse_utc(f"2025-01-0{day}")


EXAMPLES = {
    "list_log_files": Example(
        FILES,
        [
            ("a.gz", *NOON_PARTITION, "a", 100, NOON),
            ("eventlog_v2_a/events_1", *NOON_PARTITION, "a", 200, NOON),
            (
                "empty.gz/deep/log",
                *EMPTY_PARTITION[1:],
                0,
                datetime(2025, 1, 2, 23, 30),
            ),
        ],
    ),
    "skipped_files_audit": Example(
        FILES,
        [
            ("eventlog_v2_a/appstatus", "not_a_segment", 0, NOON),
            ("b/_tmp/log.inprogress", "hidden", 100, NOON),
            ("c.inprogress/log", "in_progress", 100, NOON),
        ],
    ),
    "show_partitions": Example(FILES, [APP_A_PARTITION, EMPTY_PARTITION]),
    "show_partitions_matching": Example(
        FILES,
        [
            ("day", *APP_A_PARTITION),
            ("day", *EMPTY_PARTITION),
            ("one", *APP_A_PARTITION),
        ],
        {
            "specs": {
                "day": {"DT": "2025-01-02"},
                "one": {"hour": "12", "app_id": "a"},
                "none": {"hour": None},
            }
        },
    ),
    "partition_sizes": Example(
        FILES, [(*NOON_PARTITION, "a", 2, 300), (*EMPTY_PARTITION[1:], 1, 0)]
    ),
    "partitions_with_rows": Example(
        {**FILES, "blank": [" \t"], "torn": ["{"]},
        [(*NOON_PARTITION, "a"), (*NOON_PARTITION, "torn")],
    ),
    "partitions_by_time_zone": Example(
        {
            "a/1": ([], parse_utc("2022-11-06 08:30")),
            "a/2": ([], parse_utc("2022-11-06 09:30")),
        },
        [
            ("America/Los_Angeles", "2022-11-06", "01", "a", 2),
            ("+15:00", "2022-11-06", "23", "a", 1),
        ]
        + [("+15:00", "2022-11-07", "00", "a", 1)],
        {"zones": ["America/Los_Angeles", "+15:00"]},
    ),
    "rolling_log_gaps": Example(
        {
            **{
                f"eventlog_v2_a/events_{name}": []
                for name in ("3_x", "003", "4.inprogress", "5")
            },
            **{
                f"eventlog_v2_b/events_{name}": []
                for name in ("1", "4.compact", "5", "9")
            },
            "plain/events_7": [],
        },
        [("a", 1, 2), ("a", 4, 4), ("b", 6, 8)],
    ),
    "log_coverage": Example(
        {"a/1": [], "a/2": [], "a/_3": []},
        [("a", 2, 0, 1, 0, 0, 0, 0), ("b", 0, 0, 0, 0, 1, 0, 0)],
        folders={"container_logs": {"a/stderr": ""}, "metric_logs": {"b.gz": "x"}},
    ),
    "copied_log_files": Example(
        {
            "a": ["x", "y"],
            "a.gz": ["y", "", "x"],
            "a.bz2": ["x", "y", "y"],
            "b": ["x", "y"],
            "c": [],
            "c.gz": [],
        },
        [("a.gz", "a", "a", 2, 300)],
    ),
    "log_arrival_lag": Example(
        {
            "a": (
                [
                    task(1, finish_ms=24 * HOUR - 1),
                    task(2, finish_ms=24 * HOUR),
                    task(3),
                ],
                parse_utc("1970-01-02"),
            ),
            "b": ([task(1, finish_ms=0)] * 2, parse_utc("1970-01-02 23:59")),
        },
        [(date(1970, 1, 1), 1, 3, 2), (date(1970, 1, 2), 0, 1, 1)],
    ),
    "plan_log_retention": Example(
        {
            "running/log.inprogress": make_log_file(1, 1),
            "running/.hidden": make_log_file(1, 1),
            "old": make_log_file(2, 1),
            "at the limit": make_log_file(0, 2),
            "tie a": make_log_file(2, 3),
            "tie b": make_log_file(4, 3),
            "_new": make_log_file(1, 4),
        },
        [
            ("running", 2, 200, datetime(2025, 1, 1), "in_progress"),
            ("old", 1, 200, datetime(2025, 1, 1), "expired"),
            ("at the limit", 1, 0, datetime(2025, 1, 2), "over_budget"),
            ("tie a", 1, 200, datetime(2025, 1, 3), "keep"),
            ("tie b", 1, 400, datetime(2025, 1, 3), "over_budget"),
            ("_new", 1, 100, datetime(2025, 1, 4), "keep"),
        ],
        {"expires_before": parse_utc("2025-01-02"), "budget_bytes": 500},
    ),
}
