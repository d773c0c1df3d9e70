"""Examples for full and filtered reads of log folders."""

from tests.plans.examples import NOON_PARTITION, Example
from tests.support.events import task
from tests.support.files import parse_utc

APP_A_PARTITION = (*NOON_PARTITION, "a")
TEXTS = {
    "container_logs": {
        "a/1": "ERROR é\r50%\n\n",
        "a/empty": "",
        "a/gone": None,
        "a/_skipped": "ERROR",
    }
}
JSON = {
    "service_logs": {
        "a": '{"value": "", "level": "x"}\n \n{"value": 1.50, "ts": null, "tags": []}\n{"value": "torn'
    }
}
HEADER = "sampled_ms,executor_id,host,heap_mb,cpu_load,active_tasks,note"
CSV = {
    "metric_logs": {"a": f'\n{HEADER}\n1,01,h,2,0.5,3,"a, ""b"""\n2,1,h,n/a,1,0,x\n3\n'}
}


def example_without_events(folders, expected_rows, **job_kwargs):
    return Example({}, expected_rows, job_kwargs, folders)


EXAMPLES = {
    "event_log_table": Example(
        {
            "a": ['{"Event": "x", "Job ID": 1}'] * 2
            + ['{"Event": "y", "Job ID": "2"}', " ", '{"Event": "torn"']
        },
        [
            ("x", 1, *APP_A_PARTITION),
            ("x", 1, *APP_A_PARTITION),
            ("y", None, *APP_A_PARTITION),
            (None, None, *APP_A_PARTITION),
        ],
        {"name": "example_events"},
    ),
    "quarantine_malformed_lines": Example(
        {"a": ["{}", " ", "5", "{", "{"]},
        [("a", line, *APP_A_PARTITION) for line in "5{{"],
    ),
    "read_one_partition": Example(
        {
            "a/1": [task(1), "{"],
            "a/2": ([task(2)], parse_utc("2025-01-02 13:00")),
            "ab": [task(3)],
        },
        [
            ("SparkListenerTaskEnd", None, 0, *APP_A_PARTITION),
            (None, None, None, *APP_A_PARTITION),
        ],
        dict(zip(("dt", "hour", "app_id"), APP_A_PARTITION)),
    ),
    "read_cluster_apps": Example(
        {
            "eventlog_v2_a_1/events_1": ['{"Event": "x"}'] * 2 + ["{", "{}"],
            "ax1": ["{}"],
        },
        [("a_1", "x", 2), ("a_1", None, 2)],
        {"prefix": "a_"},
    ),
    "read_time_range": Example(
        {
            day_hour: (["{}"], parse_utc(f"2022-11-{day_hour}"))
            for day_hour in ("02 12", "03 07", "03 08", "08 18", "08 19", "09 12")
        },
        [("2022-11-03", "08", None, 1, 1), ("2022-11-08", "18", None, 1, 1)],
    ),
    "filter_mixed_predicates": Example(
        {
            "a/night": (
                [task(1, reason=None, disk_spilled=1), task(2, disk_spilled=0)],
                parse_utc("2025-01-02 07:59"),
            ),
            "a/day": [
                task(3, disk_spilled=1),
                task(4, reason=None),
                *[task(5, reason="Lost")] * 2,
            ],
            "b": [task(6, reason="Lost")],
            "c_1": [task(7, reason="Lost")],
        },
        [
            ("2025-01-02", "07", "a", 1, None, 1),
            *[(*APP_A_PARTITION, 5, "Lost", None)] * 2,
        ],
        {"excluded_app": "b"},
    ),
    "infer_event_log_schema": Example(
        {
            "a": [
                '{"n": 1, "x": 1.5, "mixed": 1, "inner": {"a": 1}}',
                '{"mixed": "a", "list": [1], "flag": true}',
                "{",
            ]
        },
        [
            ("n", "bigint"),
            ("x", "double"),
            ("mixed", "string"),
            ("inner", "struct"),
            ("list", "array"),
            ("flag", "boolean"),
        ],
    ),
    "read_listed_apps": example_without_events(
        {"container_logs": {"t[1]/log": "x", "t1": "no", "a": "y"}},
        [("x", *NOON_PARTITION, "t[1]")],
        app_ids=["t[1]", "*"],
    ),
    "read_text_logs": example_without_events(
        TEXTS,
        [
            ("ERROR é", *APP_A_PARTITION),
            ("50%", *APP_A_PARTITION),
            ("", *APP_A_PARTITION),
        ],
    ),
    "read_with_reader_options": example_without_events(
        TEXTS, [("ERROR é\r50%", *APP_A_PARTITION), ("", *APP_A_PARTITION)]
    ),
    "read_whole_text_files": example_without_events(
        TEXTS, [("ERROR é\r50%\n\n", *APP_A_PARTITION)]
    ),
    "read_skipping_missing_files": example_without_events(
        TEXTS, [(*APP_A_PARTITION, 1, 3)]
    ),
    "error_line_provenance": example_without_events(
        TEXTS, [("a", "a/1", 14, 0, 14, "ERROR é")]
    ),
    "read_json_logs": example_without_events(
        JSON,
        [("", *APP_A_PARTITION), ("1.50", *APP_A_PARTITION), (None, *APP_A_PARTITION)],
    ),
    "read_json_inferred": example_without_events(
        JSON,
        [
            (None, "x", "", *APP_A_PARTITION),
            (None, None, "1.50", *APP_A_PARTITION),
            (*[None] * 3, *APP_A_PARTITION),
        ],
    ),
    "json_field_drift": example_without_events(
        JSON,
        [
            ("2025-01-02", *field.split(), 1, 1)
            for field in (
                "value string",
                "value number",
                "level string",
                "ts null",
                "tags array",
            )
        ],
    ),
    "switch_schema_at_run_time": example_without_events(
        JSON,
        [
            (load, 1, "value", 3, 2)
            for load in ("original", "changed", "cleared", "restored")
        ]
        + [
            ("original", 2, "level", 3, 1),
            ("changed", 2, "ts", 3, 0),
            ("restored", 2, "level", 3, 1),
        ],
    ),
    "read_json_documents": example_without_events(
        {
            "run_reports": {
                "a/1": '[{"step": "x",\n"rows_written": 1},\n{"status": "ok", "rows_written": "2"}]',
                "a/2": "{",
            }
        },
        [
            ("x", None, 1, *APP_A_PARTITION),
            (None, "ok", None, *APP_A_PARTITION),
            (None, None, None, *APP_A_PARTITION),
        ],
    ),
    "read_csv_logs": example_without_events(
        CSV,
        [
            (1, "01", "h", 2, 0.5, 3, 'a, "b"', *APP_A_PARTITION),
            (2, "1", "h", None, 1.0, 0, "x", *APP_A_PARTITION),
            (3, *[None] * 6, *APP_A_PARTITION),
        ],
    ),
    "read_csv_inferred": example_without_events(
        CSV,
        [
            (1, "h", 2, 0.5, *APP_A_PARTITION),
            (2, "h", None, 1.0, *APP_A_PARTITION),
            (3, *[None] * 3, *APP_A_PARTITION),
        ],
    ),
    "read_csv_default_schema": example_without_events(
        CSV, [(cell, *APP_A_PARTITION) for cell in ("sampled_ms", "1", "2", "3")]
    ),
    "read_csv_drop_malformed": example_without_events(
        CSV, [(1, "01", *APP_A_PARTITION)]
    ),
}
