"""Event-log retention planning. This is a dry run: it reads only file metadata and deletes nothing."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.paths import is_in_progress
from logmill.functions.times import MINUTE_MS
from logmill.operators.ordered import add_running_aggregate
from logmill.sources.home import EVENT_LOGS, open_logs
from logmill.storage.scratch import materialize


def plan_log_retention(
    spark: SparkSession,
    location: str,
    expires_before: datetime = datetime(2022, 11, 3, tzinfo=UTC),
    budget_bytes: int | None = None,
) -> DataFrame:
    """Assign each top-level file or folder a retention ``verdict`` based on an age cutoff and a storage budget.

    Entries with an unfinished file are marked ``in_progress`` and always retained. Other entries last modified before
    ``expires_before`` are ``expired``. The rest are marked ``keep``, newest first, while they fit in the budget left
    by in-progress entries, and ``over_budget`` after that. The budget defaults to half of the folder's total size.
    """
    files = open_logs(spark, location, EVENT_LOGS).all_files()
    initial_verdict = F.when(F.bool_or(is_in_progress(F.col("path"))), "in_progress")
    initial_verdict = initial_verdict.when(
        F.max("modified_at") < expires_before, "expired"
    )
    entries = materialize(
        files.groupBy(F.substring_index("path", "/", 1).alias("entry")).agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("modified_at").alias("last_modified"),
            initial_verdict.alias("verdict"),
        )
    )
    totals = dict(entries.groupBy("verdict").sum("bytes").collect())
    available_bytes = (
        sum(totals.values()) // 2 if budget_bytes is None else budget_bytes
    ) - totals.get("in_progress", 0)

    candidates = entries.filter(F.col("verdict").isNull()).withColumn(
        "age", -F.unix_micros("last_modified")
    )
    block = floor_to_multiple(F.col("age"), MINUTE_MS * 1000)
    running_totals = add_running_aggregate(
        candidates,
        F.sum,
        "bytes",
        "so_far",
        keys=[],
        order=["age", "entry"],
        block=block,
    )
    classified = running_totals.withColumn(
        "verdict",
        F.when(F.col("so_far") > available_bytes, "over_budget").otherwise("keep"),
    )
    return entries.dropna(subset="verdict").union(classified.select(*entries.columns))
