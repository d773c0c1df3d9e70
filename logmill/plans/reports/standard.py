"""The standard reports as DataFrame transformations, so that events can be parsed once for all six.

Each takes the flattened events from :mod:`logmill.sources.events`. With ``per``, a report is computed separately
for each group of those columns, as needed for a daily backfill. The skewed stage reports scan the events more than
once, so their input should be materialized.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions.numbers import MIB
from logmill.functions.text import first_line
from logmill.operators.joins import lookup_join
from logmill.operators.ranking import exact_percentile, top_rows
from logmill.sources.events import (
    ENVIRONMENT_UPDATE,
    JOB_END,
    JOB_FAILED,
    TASK_END,
    TASK_SUCCESS,
    filter_events,
)

TAG_PROPERTY = "spark.yarn.tags"
TAG_PATTERN = "%KYUUBI%"
LARGE_STAGE_MIB = 10 * 1024
STAGE_LIMIT = 100
TASK_LIMIT = 50


def failed_jobs(
    events: DataFrame, limit: int | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return each job failure event with the first line of its error message."""
    failures = filter_events(events, JOB_END).filter(F.col("job_result") == JOB_FAILED)
    job_errors = failures.select(
        *per, "app_id", "job_id", first_line(F.col("job_error")).alias("error_message")
    )
    return top_rows(job_errors, ["app_id", "job_id", "error_message"], limit, per)


def skewed_stages(
    events: DataFrame, limit: int | None = STAGE_LIMIT, per: Sequence[str] = ()
) -> DataFrame:
    """Return the stages with the highest maximum task run time, along with their exact 75th percentile."""
    return _slowest_stages(events, None, limit, per)


def slow_task_deserialization(
    events: DataFrame, limit: int | None = TASK_LIMIT, per: Sequence[str] = ()
) -> DataFrame:
    """Return the tasks that took longest to deserialize, a sign of oversized closures or slow class loading."""
    keys = ["app_id", "stage_id", "stage_attempt_id", "task_id"]
    tasks = filter_events(events, TASK_END).select(
        *per, *keys, F.col("deserialize_ms").alias("deserialize_time")
    )
    return top_rows(tasks, [F.desc("deserialize_time"), *keys], limit, per)


def tagged_apps(
    events: DataFrame,
    key: str = TAG_PROPERTY,
    pattern: str = TAG_PATTERN,
    limit: int | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the applications whose Spark property ``key`` matched a ``LIKE`` pattern in any environment update."""
    matches = filter_events(events, ENVIRONMENT_UPDATE).filter(
        F.col("spark_properties")[key].like(pattern)
    )
    return top_rows(matches.select(*per, "app_id").distinct(), ["app_id"], limit, per)


def skewed_stages_of_tagged_apps(
    events: DataFrame,
    key: str = TAG_PROPERTY,
    pattern: str = TAG_PATTERN,
    limit: int | None = STAGE_LIMIT,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return :func:`skewed_stages` for the applications in :func:`tagged_apps`."""
    return _slowest_stages(
        events, tagged_apps(events, key, pattern, per=per), limit, per
    )


def stage_throughput(
    events: DataFrame,
    least_mib: float = LARGE_STAGE_MIB,
    limit: int | None = STAGE_LIMIT,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the large stage attempts whose successful tasks processed the fewest MiB per executor second.

    A stage is excluded if any of its four byte metrics is null for all tasks, since its volume is unknown.
    """
    tasks = filter_events(events, TASK_END).filter(
        (F.col("reason") == TASK_SUCCESS) & F.col("run_ms").isNotNull()
    )
    shuffle_read = F.col("remote_read_bytes") + F.col("local_read_bytes")
    total_bytes = (
        F.sum("input_bytes")
        + F.sum(shuffle_read)
        + F.sum("shuffle_write_bytes")
        + F.sum("output_bytes")
    )
    keys = ["app_id", "stage_id", "stage_attempt_id"]
    stages = tasks.groupBy(*per, *keys).agg(
        F.count("*").alias("task_count"),
        F.sum("run_ms").alias("run_ms"),
        total_bytes.alias("bytes"),
    )
    # Use decimal arithmetic so that exact ties round half up at two decimal places.
    throughput = (F.col("bytes").cast("decimal(19, 0)") * 1000) / (
        F.col("run_ms").cast("decimal(19, 0)") * MIB
    )
    large_stages = stages.filter(
        (F.col("run_ms") > 0) & (F.col("bytes") >= least_mib * MIB)
    ).select(
        *per,
        *keys,
        "task_count",
        (F.col("run_ms") / 1000).alias("executor_run_seconds"),
        (F.col("bytes") / MIB).alias("processed_mib"),
        F.round(throughput, 2).cast("double").alias("processed_mib_per_sec"),
    )
    return top_rows(large_stages, ["processed_mib_per_sec", *keys], limit, per)


def _slowest_stages(
    events: DataFrame, apps: DataFrame | None, limit: int | None, per: Sequence[str]
) -> DataFrame:
    """Select the top stages from per-stage aggregates, then compute the percentile over only their tasks."""
    keys = [*per, "app_id", "stage_id"]
    order_by = [F.desc("maximum"), "app_id", "stage_id"]

    def select_top_stages(stages: DataFrame) -> DataFrame:
        candidates = (
            stages
            if apps is None
            else lookup_join(stages, apps, [*per, "app_id"], "left_semi")
        )
        return top_rows(candidates, order_by, limit, per)

    top_stages = top_rows(
        exact_percentile(
            filter_events(events, TASK_END), keys, "run_ms", 0.75, select_top_stages
        ),
        order_by,
        limit,
        per,
    )
    return top_stages.select(
        *keys, F.col("percentile").alias("p75"), F.col("maximum").alias("max_runtime")
    )


@dataclass(frozen=True)
class Report:
    """A report's build function and the event types and fields it requires."""

    build: Callable[..., DataFrame]
    kinds: tuple[str, ...]
    fields: tuple[str, ...]

    @property
    def name(self) -> str:
        """The report name, also used as its output table name."""
        return self.build.__name__


_BYTE_FIELDS = (
    "input_bytes",
    "remote_read_bytes",
    "local_read_bytes",
    "shuffle_write_bytes",
    "output_bytes",
)

FAILED_JOBS = Report(failed_jobs, (JOB_END,), ("job_id", "job_result", "job_error"))
SKEWED_STAGES = Report(skewed_stages, (TASK_END,), ("stage_id", "run_ms"))
SLOW_TASK_DESERIALIZATION = Report(
    slow_task_deserialization,
    (TASK_END,),
    ("stage_id", "stage_attempt_id", "task_id", "deserialize_ms"),
)
TAGGED_APPS = Report(tagged_apps, (ENVIRONMENT_UPDATE,), ("spark_properties",))
SKEWED_STAGES_OF_TAGGED_APPS = Report(
    skewed_stages_of_tagged_apps,
    (TASK_END, ENVIRONMENT_UPDATE),
    ("stage_id", "run_ms", "spark_properties"),
)
STAGE_THROUGHPUT = Report(
    stage_throughput,
    (TASK_END,),
    ("stage_id", "stage_attempt_id", "reason", "run_ms", *_BYTE_FIELDS),
)

REPORTS = (
    FAILED_JOBS,
    SKEWED_STAGES,
    SLOW_TASK_DESERIALIZATION,
    TAGGED_APPS,
    SKEWED_STAGES_OF_TAGGED_APPS,
    STAGE_THROUGHPUT,
)
