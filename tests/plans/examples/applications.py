"""Test cases for jobs that report on applications and their configuration, costs and table usage."""

from datetime import date

from logmill.sources import events as kinds
from tests.plans.examples import HOUR, Example
from tests.support.events import make_event, task


def start(timestamp_ms, name="etl", **fields):
    return make_event(
        kinds.APPLICATION_START, timestamp_ms=timestamp_ms, app_name=name, **fields
    )


def end(timestamp_ms):
    return make_event(kinds.APPLICATION_END, timestamp_ms=timestamp_ms)


def environment_update(**properties):
    return make_event(
        kinds.ENVIRONMENT_UPDATE,
        spark_properties={
            key.replace("_", "."): value for key, value in properties.items()
        },
    )


def job_start(job_id, **fields):
    return make_event(kinds.JOB_START, job_id=job_id, **fields)


def job_end(job_id, timestamp_ms=None, result="JobFailed", **fields):
    return make_event(
        kinds.JOB_END,
        job_id=job_id,
        completed_ms=timestamp_ms,
        job_result=result,
        **fields,
    )


def sql_start(execution_id, timestamp_ms=None, **fields):
    return make_event(
        kinds.SQL_START, execution_id=execution_id, execution_ms=timestamp_ms, **fields
    )


def executor_added(executor, timestamp_ms, **fields):
    return make_event(
        kinds.EXECUTOR_ADDED, executor=executor, timestamp_ms=timestamp_ms, **fields
    )


def executor_removed(executor, timestamp_ms):
    return make_event(
        kinds.EXECUTOR_REMOVED, executor=executor, timestamp_ms=timestamp_ms
    )


EXAMPLES = {
    "application_summary": Example(
        {
            "a": [
                start(20, "z", user_name="u"),
                job_start(1),
                job_end(1),
                job_end(None),
                task(1),
                task(2, failed=True),
            ],
            "a.gz": [
                start(10, "y"),
                end(50),
                end(70),
                job_end(2, result="JobSucceeded"),
                task(1),
                task(1, launch_ms=9),
            ],
            "bare": [make_event("Other")],
            "junk": ["{}", "torn {"],
        },
        [
            ("a", "y", "u", 10, 70, 60, 2, 1, 3, 1),
            ("bare", None, None, None, None, None, 0, 0, 0, 0),
        ],
    ),
    "job_failure_causes": Example(
        {
            "a": [job_end(1, 5, job_error="lost 12 of 3\r\nat x")] * 2
            + [job_end(2, 6, job_error=""), job_end(3, 7)],
            "b": [
                job_end(1, 9, job_error="lost 7 of 44"),
                job_end(None, 1),
                job_end(2, 1, "JobSucceeded"),
            ],
        },
        [("lost # of #", 2, 2, 5, 9), ("", 1, 1, 6, 6), (None, 1, 1, 7, 7)],
    ),
    "sql_execution_costs": Example(
        {
            "a": [
                *(
                    sql_start(1, 10, description="b"),
                    sql_start(1, 12, description="a"),
                    sql_start(2, 30),
                ),
                *(
                    make_event(
                        kinds.SQL_END, execution_id=execution_id, execution_ms=25
                    )
                    for execution_id in (1, 9)
                ),
                job_start(0, job_stage_ids=[0]),
                job_start(1, job_stage_ids=[0, 1], job_execution_id="1"),
                job_start(2, job_stage_ids=[1], job_execution_id="2"),
                *(
                    task(1, run_ms=100),
                    *[task(2, stage_id=1, run_ms=7, input_bytes=3)] * 2,
                    task(3, stage_id=1),
                ),
            ]
        },
        [("a", 1, "a", 15, 1, 2, 7, 3), ("a", 2, None, None, 1, 0, 0, 0)],
    ),
    "executor_utilization": Example(
        {
            "a": [
                *(
                    executor_added("1", 0, executor_host="h", executor_cores=2),
                    executor_removed("1", 10),
                    executor_removed("9", 5),
                ),
                *(executor_added("2", 40, executor_cores=4), end(40)),
                *[task(1, executor_id="1", finish_ms=30)] * 2,
                task(2, executor_id="1", finish_ms=-5),
            ],
            "b": [executor_added("1", 0, executor_cores=1)],
        },
        [
            ("a", "1", "h", 2, 0, 10, 30, 1.5),
            ("a", "2", None, 4, 40, 40, 0, None),
            ("b", "1", None, 1, 0, None, 0, None),
        ],
    ),
    "application_idle_time": Example(
        {
            "a": [start(100), end(200)]
            + [
                task(1, launch_ms=start_ms, finish_ms=start_ms + duration_ms)
                for start_ms, duration_ms in [(90, 20), (130, 20), (140, 20), (160, 5)]
            ],
            "idle": [start(0), end(10), task(1, launch_ms=5, finish_ms=5)],
            "running": [start(0), task(1, finish_ms=9)],
        },
        [("a", 100, 55, 0.55), ("idle", 10, 10, 1.0)],
    ),
    "daily_usage_by_user": Example(
        {
            "a": [
                start(0, user_name="u"),
                environment_update(spark_yarn_queue="r"),
                environment_update(spark_yarn_queue="q"),
            ]
            + [
                task(
                    1,
                    finish_ms=24 * HOUR - 1,
                    run_ms=5,
                    cpu_ns=1_500_000_000,
                    input_bytes=2,
                )
            ]
            * 2
            + [task(2, finish_ms=24 * HOUR, reason="TaskKilled")],
            "b": [task(1, run_ms=1)],
            "c": [task(1, run_ms=2)],
        },
        [
            (date(1970, 1, 1), "u", "q", 1, 1, 5, 1.5, 2),
            (date(1970, 1, 2), "u", "q", 1, 1, None, None, None),
            (None, None, None, 2, 2, 3, None, None),
        ],
    ),
    "run_time_regressions": Example(
        {
            **{
                app_id: [start(start_ms), end(start_ms + duration_ms)]
                for app_id, start_ms, duration_ms in [
                    ("b", 0, 30),
                    ("a", 0, 0),
                    ("c", HOUR, 60),
                ]
            },
            "d": [start(5 * HOUR), end(5 * HOUR + 90)],
            "backwards": [start(9), end(8)],
            "other": [start(9, "ETL"), end(10)],
        },
        [
            ("a", "etl", 0, None, None),
            ("b", "etl", 30, 0.0, None),
            ("c", "etl", 60, 15.0, 4.0),
            ("d", "etl", 90, 45.0, 2.0),
            ("other", "ETL", 1, None, None),
        ],
        {"recent_runs": 2},
    ),
    "property_changes_between_runs": Example(
        {
            "a": [start(1), environment_update(same="1", gone="x", size="8g")],
            "silent": [start(2), environment_update(unset=None)],
            "c": [
                start(2 * HOUR),
                environment_update(same="1", new="", size="8g"),
                environment_update(size="8G"),
            ],
        },
        [
            ("c", "gone", "etl", "a", "x", None),
            ("c", "new", "etl", "a", None, ""),
            ("c", "size", "etl", "a", "8g", "8G|8g"),
        ],
    ),
    "spark_property_usage": Example(
        {
            "a": [environment_update(size="8g")] * 2 + [environment_update(size="8G")],
            "b": [environment_update(size="8g")],
            "c": [environment_update(size=None)],
        },
        [("size", "8g", 2, 1.0), ("size", "8G", 1, 0.5)],
    ),
    "table_usage": Example(
        {
            "a": [
                sql_start(
                    1,
                    5,
                    physical_plan="Scan parquet DB.A[x] Scan parquet db.a Insert into b scan parquet c",
                )
            ]
            * 2,
            "b": [
                sql_start(1, 9, physical_plan="Insert into db.a"),
                sql_start(None, 99, physical_plan="Scan parquet b"),
                sql_start(2),
            ],
        },
        [("db.a", 1, 1, 2, 9), ("b", 0, 1, 1, 5)],
    ),
    "table_lineage_reach": Example(
        {
            "a": [
                sql_start(
                    None, physical_plan=f"Scan parquet {source} Insert into {target}"
                )
                for source, target in ["ab", "ab", "BC", "cb", "dd"]
            ]
        },
        [("a", "b", 1), ("a", "c", 2), ("b", "c", 1), ("c", "b", 1)],
    ),
    "unused_executor_memory": Example(
        {
            "a": [
                executor_added("1", 0),
                executor_removed("1", HOUR),
                executor_added("2", 0),
                executor_added("late", 3 * HOUR),
                end(2 * HOUR),
            ]
            + [
                environment_update(spark_executor_memory=size)
                for size in (" 3GB ", "2048m", "9000", "9x")
            ],
            "tight": [
                executor_added("1", 0),
                environment_update(spark_executor_memory="2047k"),
            ],
            "unset": [executor_added("1", 0), end(5)],
            "no executors": [environment_update(spark_executor_memory="1g")],
        },
        [
            ("a", 3, 3 * HOUR, 3072, 1024, 2048, 6.0),
            ("tight", 1, None, 1, 7, 0, None),
            ("unset", 1, 5, None, None, None, None),
        ],
        folders={
            "metric_logs": {
                "a": "header\n,1,h,1024\n2,1,h,n/a\n3,2,h,9",
                "tight": "header\n1,1,h,7",
            }
        },
    ),
}
