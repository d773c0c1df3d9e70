"""Reports on errors and their context: stack traces, surrounding lines and related job failures."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import text
from logmill.functions.numbers import floor_to_multiple
from logmill.functions.times import MINUTE_MS, SECOND_MS
from logmill.operators.joins import lookup_join
from logmill.operators.records import assemble_records
from logmill.sources.events import JOB_END, JOB_FAILED, read_events
from logmill.sources.home import AGGREGATED_LOGS, CONTAINER_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.sources.textlogs import read_header_lines
from logmill.storage.scratch import materialize


def assemble_error_records(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Combine each error and its continuation lines into a multiline record, and extract the root cause.

    Records are assembled in the task that reads them, so the text of non-error records is never stored or shuffled.
    """
    lines = open_logs(spark, location, CONTAINER_LOGS).ordered_lines(scope)
    line = F.col("line")
    parsed_lines = lines.select(
        "path",
        "app_id",
        "block_start",
        "line_no",
        "line",
        text.parse_header_time_ms(line).alias("logged_ms"),
    )
    is_header = F.col("logged_ms").isNotNull()
    is_error = is_header & (text.parse_header_level(line) == "ERROR")
    # Non-error headers only mark record boundaries, so their text does not need to leave the JVM.
    flagged_lines = parsed_lines.withColumns(
        {
            "is_head": is_header,
            "is_wanted": is_error,
            "line": F.when(~is_header | is_error, line),
        }
    )
    records = assemble_records(flagged_lines)
    causes = F.array_compact(
        F.transform("lines", lambda x: text.extract_after_prefix(x, text.CAUSE_PREFIX))
    )
    return records.select(
        "path",
        "line_no",
        "app_id",
        "logged_ms",
        text.parse_header_message(F.get("lines", 0)).alias("message"),
        F.array_join("lines", "\n").alias("record"),
        F.size(F.filter("lines", lambda x: x.startswith(text.FRAME_PREFIX)))
        .cast("bigint")
        .alias("frames"),
        F.try_element_at(causes, F.lit(-1)).alias("root_cause"),
    )


def search_aggregated_logs(
    spark: SparkSession,
    location: str,
    phrase: str = "timed out",
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Search the aggregated logs for a phrase, ignoring ASCII case, and return each match with its adjacent lines.

    ``line_no`` and the context lines are relative to the TFile entry, which holds one container's log. Only entries
    that contain the phrase are split into lines.
    """

    def has_phrase(value: Column) -> Column:
        return value.rlike(f"(?i){re.escape(phrase)}")

    entries = open_logs(spark, location, AGGREGATED_LOGS).records(scope)
    value = F.col("record.value")
    matching_entries = entries.filter(has_phrase(value)).select(
        "app_id", "path", text.split_lines(value).alias("lines")
    )

    def match_with_context(line: Column, index: Column) -> Column:
        line_with_context = F.struct(
            (index + 1).cast("bigint").alias("line_no"),
            F.get("lines", index - 1).alias("line_before"),
            line.alias("line"),
            F.get("lines", index + 1).alias("line_after"),
        )
        return F.when(has_phrase(line), line_with_context)

    return matching_entries.select(
        "app_id",
        "path",
        F.inline(F.array_compact(F.transform("lines", match_with_context))),
    )


def errors_before_job_failure(
    spark: SparkSession,
    location: str,
    window_ms: int = MINUTE_MS,
    text_logs: str | None = None,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Correlate each failed job with the errors in its application's text logs during the preceding ``window_ms``.

    Log timestamps have one-second precision, so errors are pre-aggregated per file and second, and windows that
    cover the same seconds are deduplicated. Each count then joins to at most two windows per second of
    ``window_ms``, however many jobs fail at once. Set ``text_logs`` if the text logs are in a different location.
    """
    job_ends = read_events(
        spark, location, [JOB_END], ["job_id", "job_result", "completed_ms"], scope
    )
    failed_ms = F.col("completed_ms")
    failures = job_ends.filter(F.col("job_result") == JOB_FAILED).select(
        "app_id",
        "job_id",
        failed_ms.alias("failed_ms"),
        floor_to_multiple(failed_ms - window_ms + SECOND_MS - 1, SECOND_MS).alias(
            "from_ms"
        ),
        floor_to_multiple(failed_ms, SECOND_MS).alias("to_ms"),
    )
    failures = materialize(failures.dropna().distinct())

    window_keys = ["app_id", "from_ms", "to_ms"]
    # A window is no longer than a range join bin, so it overlaps only the bins containing its endpoints.
    time_bins = F.array_distinct(
        F.array(
            floor_to_multiple(F.col("from_ms"), window_ms),
            floor_to_multiple(F.col("to_ms"), window_ms),
        )
    )
    windows = (
        failures.select(*window_keys)
        .distinct()
        .withColumn("slot", F.explode(time_bins))
    )
    errors = (
        read_header_lines(spark, text_logs or location, ["ERROR"], scope.applications())
        .groupBy("logged_ms", "path", "app_id")
        .agg(F.count("*").alias("lines"), F.min("message").alias("message"))
        .withColumn("slot", floor_to_multiple(F.col("logged_ms"), window_ms))
    )
    errors_per_window = (
        lookup_join(errors, windows, ["app_id", "slot"])
        .filter(F.col("logged_ms").between(F.col("from_ms"), F.col("to_ms")))
        .groupBy(*window_keys)
        .agg(
            F.sum("lines").alias("error_lines"),
            F.count_distinct("path").alias("files"),
            F.min(F.struct("logged_ms", "message"))["message"].alias("first_message"),
        )
    )
    return (
        lookup_join(failures, errors_per_window, window_keys, "left")
        .drop("from_ms", "to_ms")
        .fillna(0, ["error_lines", "files"])
    )
