"""Examples for text log analysis and the merged log timeline."""

from tests.plans.examples import HOUR, Example
from tests.plans.examples.applications import job_end
from tests.support.files import to_json_lines

# 2025-01-02 10:00:00 UTC
TEN_AM_MS = 1_735_812_000_000


def make_log_text(*lines):
    return "\n".join(
        f"25/01/02 {line}" if line[:1].isdigit() else line for line in lines
    )


def text_log_example(files, expected_rows, **job_kwargs):
    return Example({}, expected_rows, job_kwargs, {"container_logs": files})


TRACE = (
    "10:00:01 ERROR a.B: boom",
    "\tat x",
    "Caused by: first",
    "",
    "\tat y",
    "Caused by: last",
)

EXAMPLES = {
    "log_level_counts": text_log_example(
        {
            "a/1": make_log_text(
                "10:00:00 INFO a.B: ERROR",
                "10:00:00 INFO a.B: ERROR",
                "11:00:00 INFO a.B: x",
                "24:00:00 INFO a.B: x",
            ),
            "a/2": make_log_text(
                "10:59:59 INFO a.B: ", "10:00:00 NOTICE a.B: x", "\tat x"
            ),
        },
        [("a", TEN_AM_MS, "INFO", 3, 2), ("a", TEN_AM_MS + HOUR, "INFO", 1, 1)],
    ),
    "error_signatures": text_log_example(
        {
            "a": make_log_text(
                "10:00:02 WARN a.B: lost 12: 3",
                "10:00:02 WARN a.B: lost 12: 3",
                "10:00:00 INFO a.B: lost 1: 1",
            ),
            "b": make_log_text(
                "10:00:01 WARN a.B: lost 7: 44", "10:00:00 FATAL c: Lost ٣"
            ),
        },
        [
            ("WARN", "a.B", "lost #: #", 3, 2, TEN_AM_MS + 1000, TEN_AM_MS + 2000),
            ("FATAL", "c", "Lost ٣", 1, 1, TEN_AM_MS, TEN_AM_MS),
        ],
    ),
    "frequent_stack_frames": text_log_example(
        {"a": "\tat x\n" * 5 + "\tat y\n\tat z\n at z", "b": "\tat y"},
        [("x", 5), ("y", 2)],
        least_share=0.25,
    ),
    "assemble_error_records": text_log_example(
        {
            "a/1": make_log_text(
                "\tat orphan",
                *TRACE,
                "10:00:02 INFO a.B: fine",
                "\tat z",
                "10:00:03 ERROR a.B: ",
            ),
            "a/2": "\tat w",
        },
        [
            ("a/1", 2, "a", TEN_AM_MS + 1000, "boom", make_log_text(*TRACE), 2, "last"),
            (
                "a/1",
                10,
                "a",
                TEN_AM_MS + 3000,
                "",
                make_log_text("10:00:03 ERROR a.B: "),
                0,
                None,
            ),
        ],
    ),
    "errors_before_job_failure": Example(
        {
            "a": [job_end(1, TEN_AM_MS + 60_000)] * 2
            + [job_end(2, TEN_AM_MS + 60_001), job_end(3, None)],
            "b": [job_end(1, TEN_AM_MS)],
        },
        [
            ("a", 1, TEN_AM_MS + 60_000, 3, 2, "y"),
            ("a", 2, TEN_AM_MS + 60_001, 1, 1, "a"),
            ("b", 1, TEN_AM_MS, 0, 0, None),
        ],
        folders={
            "container_logs": {
                "a/1": make_log_text(
                    "10:00:00 ERROR a.B: z",
                    "10:01:00 ERROR a.B: a",
                    "10:01:01 ERROR a.B: late",
                ),
                "a/2": make_log_text(
                    "10:00:00 ERROR a.B: y", "10:00:30 WARN a.B: mild"
                ),
            }
        },
    ),
    "merge_application_logs": Example(
        {},
        [
            ("a", 1, TEN_AM_MS, None, "container_logs", "a/1", "WARN", "a.B", "x"),
            ("a", 2, TEN_AM_MS, 0, "container_logs", "a/1", "WARN", "a.B", "x"),
            ("a", 3, TEN_AM_MS, 0, "service_logs", "a", "INFOé", None, "7"),
            (
                "a",
                4,
                TEN_AM_MS + HOUR + 5,
                HOUR + 5,
                "service_logs",
                "a",
                None,
                None,
                None,
            ),
            ("b", 1, TEN_AM_MS + 1000, None, "container_logs", "b", "INFO", "c", ""),
        ],
        folders={
            "container_logs": {
                "a/1": make_log_text(
                    "10:00:00 WARN a.B: x", "\tat y", "10:00:00 WARN a.B: x"
                ),
                "b": make_log_text("10:00:01 INFO c: "),
            },
            "service_logs": {
                "a": to_json_lines(
                    {"ts": "2025-01-02T11:00:00.005Z"},
                    {"ts": "2025-01-02T10:00:00.000Z", "level": "infoé", "value": 7},
                    {"ts": "2025-02-30T10:00:00.000Z"},
                    {"ts": "2025-01-02T10:00:00Z"},
                )
            },
        },
    ),
}
