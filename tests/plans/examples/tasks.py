"""Examples for jobs that analyze tasks, stages, hosts and executor metrics."""

from logmill.sources import events as kinds
from tests.plans.examples import HOUR, Example
from tests.plans.examples.applications import job_end, job_start, environment_update
from tests.support.events import make_event, task
from tests.support.files import to_json_lines, parse_utc


def failed_task(task_id, **fields):
    return task(task_id, **{"failed": True, "reason": "ExceptionFailure", **fields})


def task_start(task_id, launch_ms, **fields):
    return make_event(kinds.TASK_START, task_id=task_id, launch_ms=launch_ms, **fields)


def stage_completed(stage_id, duration_ms, *parent_ids):
    timestamps = {"stage_submitted_ms": 0, "stage_completed_ms": duration_ms}
    return make_event(
        kinds.STAGE_COMPLETED, stage=stage_id, stage_parents=parent_ids, **timestamps
    )


def stage_submitted(stage_id, submitted_ms):
    return make_event(
        kinds.STAGE_SUBMITTED,
        stage=stage_id,
        stage_attempt=0,
        stage_submitted_ms=submitted_ms,
    )


def stage_task_start(stage_id, launch_ms):
    return task_start(None, launch_ms, stage_id=stage_id, stage_attempt_id=0)


def shuffle_read_task(task_id, stage_id, remote_bytes, local_bytes=0, **fields):
    return task(
        task_id,
        stage_id=stage_id,
        remote_read_bytes=remote_bytes,
        local_read_bytes=local_bytes,
        **fields,
    )


EXAMPLES = {
    "slow_task_deserialization": Example(
        {
            "b": [task(1, deserialize_ms=9)] * 2,
            "a": [
                task(2, deserialize_ms=9),
                task(None),
                task(3),
                task(4, deserialize_ms=0),
            ],
        },
        [
            ("a", 0, None, 2, 9),
            *[("b", 0, None, 1, 9)] * 2,
            ("a", 0, None, 4, 0),
            ("a", 0, None, None, None),
        ],
        {"limit": 5},
    ),
    "skewed_stages_of_hour": Example(
        {
            "a/1": (
                [
                    task(1, run_ms=10),
                    task(1, run_ms=10),
                    failed_task(2, run_ms=50),
                    task(3),
                ],
                parse_utc("2022-11-08 10:59:59"),
            ),
            "a/2": ([task(4, run_ms=999)], parse_utc("2022-11-08 11:00")),
            "b": ([task(1, stage_id=None, run_ms=1)], parse_utc("2022-11-08 10:00")),
        },
        [("a", 0, 30.0, 50), ("b", None, 1.0, 1)],
    ),
    "straggler_tasks": Example(
        {
            app_id: [
                *(task(task_id, run_ms=10) for task_id in range(4)),
                *[task(9, run_ms=run_ms)] * 2,
                failed_task(8, run_ms=999),
            ]
            for app_id, run_ms in [("at the bar", 20), ("over it", 21)]
        },
        [("over it", 9, 0, 0, None, 21, 10.0)],
    ),
    "shuffle_read_skew": Example(
        {
            "a": [
                shuffle_read_task(1, 0, 4, 6),
                shuffle_read_task(2, 0, 30),
                shuffle_read_task(2, 0, 30),
                shuffle_read_task(3, 0, 99, None),
            ]
            + [
                shuffle_read_task(4, 0, 99, reason="TaskKilled"),
                shuffle_read_task(5, 1, 0),
            ]
            + [
                shuffle_read_task(6, None, 0),
                shuffle_read_task(7, None, 0),
                shuffle_read_task(8, None, 5),
            ]
        },
        [("a", 0, 2, 20.0, 30, 1.5), ("a", None, 3, 0.0, 5, None)],
    ),
    "stage_memory_pressure": Example(
        {
            "a": [
                task(
                    1,
                    memory_spilled=5,
                    disk_spilled=2,
                    peak_memory=7,
                    gc_ms=1,
                    run_ms=4,
                )
            ]
            * 2
            + [
                failed_task(2, memory_spilled=1, peak_memory=3, run_ms=100),
                task(3, stage_attempt_id=1, gc_ms=0, run_ms=0),
            ]
        },
        [("a", 0, None, 2, 6, 2, 7, 0.25), ("a", 0, 1, 1, None, None, None, None)],
    ),
    "host_failure_rates": Example(
        {
            "a": [
                task(1, host="h"),
                *[failed_task(2, host="h", reason="FetchFailed", blamed_host="H")] * 2,
                failed_task(3),
            ],
            "b": [task(1, host="h", blamed_host="x"), failed_task(2, host="h")],
        },
        [("h", 4, 2, 2, 0, 0.5), ("H", 0, 0, 0, 1, None)],
    ),
    "wasted_task_time": Example(
        {
            "a": [
                task(1, finish_ms=50),
                task(2, finish_ms=25, reason=None),
                failed_task(4, finish_ms=-9),
            ]
            + [failed_task(3, finish_ms=25)] * 2,
            "b": [task(1, reason="TaskKilled")],
        },
        [("a", "ExceptionFailure", 2, 25, 0.25), ("b", "TaskKilled", 1, 0, None)],
    ),
    "unfinished_tasks": Example(
        {
            "a/1": [
                task_start(1, 0),
                task_start(1, 5, stage_id=3, host="z"),
                task_start(1, 5, host="y"),
                task_start(2, None),
            ],
            "a/2": [failed_task(1), task_start(3, 0)],
            "a/3.inprogress": [task(3)],
        },
        [("a", 1, 5, 3, "y"), ("a", 3, 0, None, None)],
    ),
    "failure_incidents": Example(
        {
            "c": [failed_task(1, host="h", finish_ms=0)],
            "b": [
                failed_task(1, host="h", finish_ms=HOUR - 1),
                failed_task(2, host="g", finish_ms=5 * HOUR),
            ],
            "a": [failed_task(1, host="g", finish_ms=5 * HOUR)] * 2,
            "an hour later": [failed_task(1, host="h", finish_ms=HOUR)],
            "unharmed": [task(1, host="h", finish_ms=0), failed_task(2, finish_ms=0)],
        },
        [
            ("a", "a", 3),
            ("b", "a", 3),
            ("c", "a", 3),
            ("an hour later", "an hour later", 1),
        ],
    ),
    "stage_retries": Example(
        {
            "a": [
                failed_task(1, stage_attempt_id=0, finish_ms=30, reason="FetchFailed"),
                task(3, stage_attempt_id=1),
            ]
            + [task(2, stage_attempt_id=2, finish_ms=10)] * 2
            + [
                task(4, stage_id=1, stage_attempt_id=0),
                task(5, stage_id=None, stage_attempt_id=1),
            ]
        },
        [("a", 0, 2, 1, 2, 10, 0.25)],
    ),
    "speculation_outcomes": Example(
        {
            "a": [
                task(1, finish_ms=60),
                task(3, speculative=True, finish_ms=5, reason="TaskKilled"),
            ]
            + [task(2, speculative=True, finish_ms=15)] * 2,
            "b": [task(1, speculative=False, finish_ms=9)],
        },
        [("a", 2, 1, 20, 0.25)],
    ),
    "peak_concurrent_tasks": Example(
        {
            "a": [
                task(1, finish_ms=2 * HOUR),
                *[task(2, launch_ms=5, finish_ms=9)] * 2,
                task(3, launch_ms=7, finish_ms=7),
            ],
            "b": [
                task(1, launch_ms=9, finish_ms=20),
                task(2, launch_ms=HOUR, finish_ms=HOUR + 1),
                task(3),
            ],
        },
        [(0, 3, 2, 5), (HOUR, 1, 2, HOUR)],
    ),
    "stage_critical_path": Example(
        {
            "a": [
                stage_completed(0, 5),
                stage_completed(0, 9),
                stage_completed(1, 4, 7),
                stage_completed(2, 5, 1),
                stage_completed(4, -1, 0, 2, 3, 4),
            ],
            "b": [stage_completed(1, None, 0)],
        },
        [
            ("a", 0, 9, 9, 1, None),
            ("a", 1, 4, 4, 1, None),
            ("a", 2, 5, 9, 2, 1),
            ("a", 4, 0, 9, 3, 0),
            ("b", 1, 0, 0, 1, None),
        ],
    ),
    "simulate_core_scaling": Example(
        {
            "a": [
                task(3, finish_ms=10),
                task(1, finish_ms=2),
                task(1, finish_ms=2),
                task(2, finish_ms=4),
            ]
            + [
                task(4, stage_id=1, finish_ms=4),
                failed_task(5, finish_ms=99),
                task(6, finish_ms=-1),
                task(7),
            ],
            "instant": [task(1, finish_ms=0)],
        },
        [
            *(
                ("a", cores, 2, 4, 20, replay_ms, 20 / cores / replay_ms)
                for cores, replay_ms in [(1, 20), (2, 16), (8, 14)]
            ),
            *(("instant", cores, 1, 1, 0, 0, None) for cores in (1, 2, 8)),
        ],
        {"core_counts": [1, 2, 8]},
    ),
    "stage_launch_delays": Example(
        {
            "a": [
                environment_update(spark_yarn_queue="q"),
                stage_submitted(0, 10),
                stage_submitted(0, 10),
                stage_submitted(0, 50),
                stage_submitted(1, None),
            ]
            + [
                stage_task_start(0, 9),
                stage_task_start(0, 50),
                stage_task_start(0, 70),
            ],
            "b": [
                stage_submitted(0, HOUR - 1),
                task(1, stage_attempt_id=0, launch_ms=3 * HOUR),
                stage_submitted(1, HOUR),
            ],
        },
        [
            ("q", 0, 3, 1, 1, 100, 100, 50.0, 95.0),
            (None, 0, 1, 0, 1, *[2 * HOUR + 1] * 4),
            (None, HOUR, 1, 1, 1, None, None, None, None),
        ],
        folders={
            "tenant_event_logs": {
                "a.gz": to_json_lines(stage_submitted(2, 0), stage_task_start(2, 100))
            }
        },
    ),
    "trace_job_failures": Example(
        {
            "a": [
                job_start(1, submitted_ms=submitted_ms, job_stage_ids=stage_ids)
                for submitted_ms, stage_ids in [
                    (0, [7]),
                    (10, [0]),
                    (10, [1]),
                    (31, [7]),
                ]
            ]
            + [job_end(1, 30), job_end(1, 30), job_end(2, 30), job_end(3, None)]
            + [
                failed_task(task_id, finish_ms=finish_ms, host=host)
                for task_id, finish_ms, host in [
                    (1, 10, "g"),
                    (2, 9, "x"),
                    (3, 31, "x"),
                ]
            ]
            + [failed_task(5, finish_ms=30, host="h", exception_class="Boom")] * 2
            + [
                failed_task(4, stage_id=1, finish_ms=30),
                failed_task(6, stage_id=7, finish_ms=20),
                task(7, finish_ms=30),
            ]
            + [
                failed_task(8, finish_ms=20),
                failed_task(9, finish_ms=20, task_index=1, host="x"),
            ]
        },
        [
            ("a", 1, 30, 5, 0, 5, "h", "ExceptionFailure", "Boom", 3, 2),
            ("a", 2, 30, 0, None, None, None, None, None, 0, 0),
        ],
    ),
    "executor_metrics_hourly": Example(
        {},
        [("a", 0, 3, 1, 9, 0.5, 2), ("a", HOUR, 1, 1, None, None, 0)],
        folders={
            "metric_logs": {
                "a": f"header\n1,1,h,9,0.25,0\n1,1,h,9,0.25,0\n{HOUR - 1},,h,n/a,1,3\n{HOUR},2\n,1,h,99"
            }
        },
    ),
    "heap_before_task_failure": Example(
        {
            "a": [failed_task(1, executor_id="1", finish_ms=10)] * 2
            + [
                failed_task(2, executor_id="1", finish_ms=9 * HOUR),
                failed_task(3, executor_id="1", finish_ms=9),
                failed_task(4),
            ]
            + [task(5, executor_id="1", finish_ms=10)]
        },
        [
            ("a", 1, 0, "1", 10, 10, 7),
            ("a", 2, 0, "1", 9 * HOUR, 11, 1),
            ("a", 3, 0, "1", 9, None, None),
            ("a", 4, 0, None, None, None, None),
        ],
        folders={
            "metric_logs": {
                "a": "header\n10,1,h,7\n10,1,h,5\n11,1,h,1\n12,1,h,n/a\n5,01,h,99",
                "b": "header\n5,1,h,99",
            }
        },
    ),
}
