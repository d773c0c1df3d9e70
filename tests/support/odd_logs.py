"""Generates a small log home of edge cases: nulls, wrong types, ties, duplicates, truncated lines and unusual paths.

All data is synthetic, and the text is deliberately corrupted.
"""

import json
import random
from datetime import timedelta

from logmill.sources import events as kinds
from tests.support.events import make_event
from tests.support.files import EPOCH, parse_utc
from tests.support.homes import write_log_home

SKEWED_APP_ID = "application_1646092800000_0001"
APP_FILES = {
    SKEWED_APP_ID: [SKEWED_APP_ID, f"{SKEWED_APP_ID}.gz"],
    "application_1646092800000_0002": ["application_1646092800000_0002.lz4"],
    "application_1646092800000_0003": [
        f"eventlog_v2_application_1646092800000_0003/{name}"
        for name in (
            "events_0_a",
            "events_3_a.zstd",
            "deep/events_3_b",
            "events_007",
            "events_70000_a.snappy",
        )
    ],
    "application_1646179200000_0005": [
        f"eventlog_v2_application_1646179200000_0005/events_{name}"
        for name in ("1", "3.compact", "5_a.compact", "9", "1234567890123456789", "x")
    ],
    "application_1646179200000_0006_1": [
        "eventlog_v2_application_1646179200000_0006_1.bz2"
    ],
    "applicationX1646179200000_7": [
        "applicationX1646179200000_7/attempt=1/eventlog_v2_x/log"
    ],
    "trial[8]": ["trial[8]"],
    "trial8": ["trial8"],
    "a +50%20 {b,c}.gz": ["a +50%20 {b,c}.gz/é 日志"],
    "\N{GRINNING FACE}": ["\N{GRINNING FACE}"],
    "\N{FULLWIDTH LATIN SMALL LETTER Z}": ["\N{FULLWIDTH LATIN SMALL LETTER Z}"],
}
SKIPPED_FILES = [
    ".hidden",
    "_tmp/a",
    "a.inprogress",
    "b/c.inprogress/_d",
    "b/_k=1/e",
    "eventlog_v2_b/appstatus_b",
]
FILE_TIMES = [
    parse_utc(text)
    for text in (
        "2022-11-09 06:59:59.999",
        "2022-11-08 10:00:00",
        "2022-11-06 08:30:00",
        "2022-11-06 09:59:59.999",
        "2022-11-06 10:00:00",
        "2022-03-13 02:30:00",
        "2022-11-08 10:59:00",
        "2022-11-03 18:00:00",
    )
]
START_MS = 1_667_901_540_000
TIMESTAMPS_MS = [
    START_MS + offset
    for offset in (0, 1, 999, 1000, 59_999, 60_000, 60_001, 61_000, 121_000, 7_200_000)
]
HOSTS = ["h1", "H1", "h2", "h3", "h4", "h5", ""]
MESSAGES = [
    "lost 12 of 3",
    "lost 7 of 44",
    "",
    " ",
    "a: b ERROR c",
    "naïve ٣ 5\N{LINE SEPARATOR}x",
    "Timed Out",
]


def write_edge_case_log_home(root, seed=0):
    rng = random.Random(seed)
    mtimes = iter(FILE_TIMES * 100)
    event_logs = {
        path: ([make_event(kinds.JOB_END, job_id=1, job_result="JobFailed")])
        for path in SKIPPED_FILES
    }
    for app, paths in APP_FILES.items():
        tasks_by_key = {}
        for path in paths:
            event_count = 300 if app == SKEWED_APP_ID else 100 // len(paths)
            event_logs[path] = (
                [
                    _serialize_with_random_style(
                        rng, _generate_event(rng, tasks_by_key)
                    )
                    for _ in range(event_count)
                ],
                next(mtimes),
            )
    event_logs |= {
        "empty": [],
        "blank": ["", " \t"],
        "junk": ["not json", "5", '"text"', "null", "{}"],
    }
    event_logs |= {
        f"trial8{suffix}": event_logs["trial8"] for suffix in (".bz2", ".gz")
    } | {"blank.gz": [""]}

    def generate_files(filename, generate_content):
        files = {
            f"{app}/{index}/{filename}": (generate_content(rng), next(mtimes))
            for app in APP_FILES
            for index in range(2)
        }
        return (
            files
            | {path: generate_content(rng) for path in SKIPPED_FILES}
            | {"empty": "", "deleted": None, "newline": "\n"}
        )

    return write_log_home(
        root,
        event_logs,
        container_logs=generate_files("stderr", _generate_text_log),
        metric_logs=generate_files("executor.csv", _generate_metrics_csv),
        service_logs=generate_files("service.jsonl", _generate_service_log),
        run_reports=generate_files("report.json", _generate_report),
    )


def _generate_event(rng, tasks_by_key):
    def fuzz_number(*choices):
        return (
            rng.choice(choices)
            if rng.random() < 0.88
            else rng.choice([None, None, "7", 1.5, [1]])
        )

    def pick_or_null(*choices):
        return rng.choice(choices) if rng.random() < 0.9 else None

    def sample_ids(upper_bound):
        return rng.sample(range(upper_bound), rng.randrange(4))

    def generate_plan():
        tables = ["db.a", "DB.A", "db.b", "c_1", "d", "e", "f", "g", "h", "i", "é"]
        operators = [
            f"{rng.choice(['Scan parquet', 'Insert into', 'scan parquet'])} {name}[x]"
            for name in tables
        ]
        return "\n".join(rng.sample(operators, rng.randrange(4)))

    def generate_task_end():
        key_fields = {
            "task_id": pick_or_null(*range(150)),
            "launch_ms": pick_or_null(*TIMESTAMPS_MS, -5),
        }
        size_metrics = {
            name: fuzz_number(0, 0, 5, 2**31, 2**33)
            for name in kinds.FIELDS
            if name.endswith(("bytes", "spilled"))
        }
        event = make_event(
            kinds.TASK_END,
            **key_fields,
            **size_metrics,
            **{
                name: fuzz_number(0, 1, 2, 3, 100, 5000, -1)
                for name in ("run_ms", "gc_ms", "cpu_ns", "deserialize_ms")
            },
            stage_id=fuzz_number(0, 1, 2),
            stage_attempt_id=fuzz_number(0, 0, 1),
            finish_ms=fuzz_number(*TIMESTAMPS_MS, -1),
            peak_memory=fuzz_number(1, 2),
            reason=pick_or_null(
                "Success", "Success", "Success", "FetchFailed", "TaskKilled", "success"
            ),
            failed=pick_or_null(False, False, False, True, "true"),
            host=pick_or_null(*HOSTS),
            blamed_host=pick_or_null("h1", "only-blamed"),
            executor_id=pick_or_null("1", "2", "01", 1),
            task_type=pick_or_null("ResultTask", "ShuffleMapTask"),
            speculative=pick_or_null(False, False, True, 1),
        )
        return tasks_by_key.setdefault(tuple(key_fields.values()), event)

    properties = {
        "spark.yarn.tags": pick_or_null(
            "xKYUUBIx", "kyuubi", "", "adhoc", "adhoc", "adhoc"
        ),
        "spark.yarn.queue": pick_or_null("root.a", "root.B"),
        "spark.executor.memory": pick_or_null("8g", "8G", " 8g", 8),
    }
    event_ms = fuzz_number(*TIMESTAMPS_MS)
    job_id = fuzz_number(*range(8))
    execution_id = fuzz_number(*range(4))
    other_events = [
        make_event(
            kinds.APPLICATION_START,
            app_name=pick_or_null("etl", "etl "),
            user_name=pick_or_null("u", "v"),
            timestamp_ms=event_ms,
        ),
        make_event(
            kinds.APPLICATION_END, timestamp_ms=event_ms, user_name="not from a start"
        ),
        make_event(
            kinds.ENVIRONMENT_UPDATE,
            spark_properties=pick_or_null(
                dict(rng.sample(list(properties.items()), 2))
            ),
        ),
        make_event(
            kinds.EXECUTOR_ADDED,
            executor=pick_or_null("1", "2"),
            executor_cores=fuzz_number(0, 4),
            timestamp_ms=event_ms,
        ),
        make_event(
            kinds.EXECUTOR_ADDED,
            executor=pick_or_null("2", "3"),
            executor_host=pick_or_null(*HOSTS),
            timestamp_ms=event_ms,
        ),
        make_event(
            kinds.EXECUTOR_REMOVED,
            executor=pick_or_null("1", "9"),
            timestamp_ms=event_ms,
        ),
        make_event(
            kinds.SQL_START,
            execution_id=execution_id,
            execution_ms=event_ms,
            physical_plan=pick_or_null(generate_plan()),
        ),
        make_event(
            kinds.SQL_START,
            execution_id=execution_id,
            description=pick_or_null("b", "a", ""),
        ),
        make_event(
            kinds.SQL_END, execution_id=fuzz_number(0, 1, 9), execution_ms=event_ms
        ),
        make_event(
            kinds.JOB_START,
            job_id=job_id,
            submitted_ms=event_ms,
            job_stage_ids=pick_or_null(sample_ids(4)),
        ),
        make_event(
            kinds.JOB_START,
            job_id=job_id,
            job_execution_id=pick_or_null("0", "1", "2", "10", "1.5", "none", "0\t"),
        ),
        make_event(
            kinds.JOB_END,
            job_id=job_id,
            completed_ms=event_ms,
            job_result=pick_or_null(
                "JobFailed", "JobFailed", "JobSucceeded", "jobfailed"
            ),
            job_error=pick_or_null(
                "lost 12\nat x", "lost 3\r\nat y", "\nblank", "", "no break ٣"
            ),
        ),
        make_event(
            kinds.TASK_START,
            task_id=fuzz_number(*range(150)),
            launch_ms=event_ms,
            stage_id=job_id,
            host=pick_or_null(*HOSTS),
        ),
        make_event("SparkListenerUnknown", job_id=99),
        make_event(
            kinds.STAGE_SUBMITTED,
            stage=execution_id,
            stage_attempt=0,
            stage_submitted_ms=event_ms,
        ),
    ]
    stage_event = make_event(
        kinds.STAGE_COMPLETED,
        stage=fuzz_number(*range(12)),
        stage_parents=pick_or_null(sample_ids(14)),
        stage_submitted_ms=fuzz_number(0, 10),
        stage_completed_ms=fuzz_number(5, 10, 20),
    )
    return rng.choices(
        [generate_task_end, lambda: stage_event, lambda: rng.choice(other_events)],
        [4, 1, 5],
    )[0]()


def _serialize_with_random_style(rng, record):
    compact = json.dumps(record, separators=(",", ":"), ensure_ascii=False)
    styles = [
        compact,
        json.dumps(dict(reversed(record.items()))),
        " " + compact,
        compact.replace("Listener", "\\u004cistener"),
        compact[: rng.randrange(len(compact))],
        compact[: compact.rfind(":") + 1],
    ]
    return rng.choices(styles, [30, 2, 1, 1, 1, 1])[0]


def _generate_text_log(rng):
    def generate_log_line():
        timestamp = EPOCH + timedelta(
            milliseconds=rng.choice(TIMESTAMPS_MS),
            seconds=rng.choice([0, 0, -60, -121, 182]),
        )
        level = rng.choice(["ERROR", "ERROR", "WARN", "INFO", "FATAL", "TRACE"])
        return f"{timestamp:%y/%m/%d %H:%M:%S} {level} {rng.choice(['a.B', 'C$1'])}: {rng.choice(MESSAGES)}"

    other_lines = [
        *(
            "\tat a.B(B.scala:1)",
            "\tat a.B(B.scala:2)",
            "\tat ",
            " at x",
            "Caused by: one",
            "Caused by: ",
            "",
            "  ",
        ),
        *(
            "22/02/29 10:00:00 ERROR a: no such day",
            "22/11/08 24:00:00 ERROR a: no such hour",
        ),
        *(
            "22/11/08 10:00:60 ERROR a: no such second",
            "22/11/08 10:00:00 ERROR a:no space",
        ),
        *(
            "22/11/08 10:00:00  ERROR a: two spaces",
            "22/11/08 10:00:00 error a: case",
            "24/02/29 00:00:00 ERROR a: b",
        ),
    ]
    return _joined(
        rng,
        [
            generate_log_line() if rng.random() < 0.4 else rng.choice(other_lines)
            for _ in range(rng.randrange(40))
        ],
    )


def _generate_metrics_csv(rng):
    def generate_row():
        fields = [
            rng.choice([*map(str, TIMESTAMPS_MS), "", "soon", "-1"]),
            rng.choice(["1", "2", "01", ""]),
            rng.choice(HOSTS),
            rng.choice(["100", "200", "300", "n/a", "", "1.5", "3000000000"]),
            rng.choice(["0.25", "1", "", "high"]),
            rng.choice(["0", "0", "3", ""]),
            rng.choice(
                [
                    "",
                    "NULL",
                    " warm ",
                    '"a, b"',
                    '"say ""hi"""',
                    '""',
                    "back\\slash",
                    "#1",
                ]
            ),
            "surplus",
        ]
        return ",".join(fields[: rng.choice([7, 7, 7, 7, 8, 6, 2, 0])])

    header = "sampled_ms,executor_id,host,heap_mb,cpu_load,active_tasks,note"
    return _joined(
        rng,
        [
            *rng.choice([[], [" ", ""]]),
            header,
            *(generate_row() for _ in range(rng.randrange(25))),
        ],
    )


def _generate_service_log(rng):
    values = ["x", "", " é\n", 404, -1, 0.5, True, None, {"lot": 7}, [1, "a"], {}, []]
    records = (
        {
            name: rng.choice(values)
            for name in rng.sample(["ts", "level", "value", "a.b"], 3)
        }
        for _ in range(12)
    )
    text = _joined(
        rng,
        [
            *(_serialize_with_random_style(rng, record) for record in records),
            " ",
            "plain text",
        ],
    )
    # Normalize nested JSON, since readers may keep or strip its whitespace when returning it as a string.
    return text.replace('{"lot": 7}', '{"lot":7}').replace('[1, "a"]', '[1,"a"]')


def _generate_report(rng):
    def generate_step():
        return {
            "step": rng.choice(["a\tb", 5]),
            "status": None,
            "rows_written": rng.choice([1, "2", 2.5, 2**40]),
        }

    document = json.dumps(
        rng.choice(
            [
                generate_step(),
                [generate_step(), generate_step()],
                [generate_step()] * 2,
                [],
            ]
        ),
        indent=2,
    )
    return rng.choices(
        [document, f"\r\n {document}\n", document[:-2], " \n"], [4, 1, 1, 1]
    )[0]


def _joined(rng, lines):
    text = "".join(line + rng.choice(["\n", "\n", "\r\n", "\r"]) for line in lines)
    return rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + rng.choice(
        [text, text.rstrip("\r\n")]
    )
