"""Merge each application's logs across formats into a single timeline."""

from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.functions.text import parse_iso_time_ms, split_lines
from logmill.functions.times import MINUTE_MS
from logmill.operators.joins import lookup_join
from logmill.operators.ordered import add_row_numbers
from logmill.operators.unions import labelled_union
from logmill.sources.home import (
    AGGREGATED_LOGS,
    CONTAINER_LOGS,
    RESTORED_AGGREGATED_LOGS,
    SERVICE_LOGS,
    open_logs,
)
from logmill.sources.table import LogTable
from logmill.sources.textlogs import parse_header_lines
from logmill.storage.partitioning import by_application
from logmill.storage.scratch import materialize, release
from logmill.storage.tables import StoredTable

_RECORD_COLUMNS = ("app_id", "logged_ms", "path", "level", "logger", "message")


def merge_application_logs(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the records from a log home's text, TFile and JSON logs as one numbered timeline per application.

    Each record includes its source ``folder`` and ``path``, and ``gap_ms``, the time since the previous record. Corrupt
    TFiles are excluded entirely, including records before the corruption. Each run overwrites the whole table.
    """
    readers = (
        (CONTAINER_LOGS, lambda logs: parse_header_lines(logs.lines())),
        (AGGREGATED_LOGS, _read_tfile_records),
        (RESTORED_AGGREGATED_LOGS, _read_tfile_records),
        (
            replace(
                SERVICE_LOGS,
                options={"schema": "ts STRING, level STRING, value STRING"},
            ),
            _read_json_records,
        ),
    )
    sources = {}
    for kind, read_records in readers:
        logs = open_logs(spark, location, kind)
        output = logs.output_path(output, "timeline")
        sources[kind.folder] = read_records(logs).select(*_RECORD_COLUMNS)

    records = materialize(labelled_union("folder", sources))
    sort_columns = ["logged_ms", "folder", *_RECORD_COLUMNS[2:]]
    block = floor_to_multiple(F.col("logged_ms"), MINUTE_MS)
    timeline = add_row_numbers(
        records,
        "position",
        "before_ms",
        keys=["app_id"],
        order=sort_columns,
        block=block,
    )
    table = StoredTable(spark, output, by_application())
    table.replace(
        timeline.selectExpr(
            "app_id",
            "position",
            "logged_ms",
            "logged_ms - before_ms AS gap_ms",
            *sort_columns[1:]
        )
    )
    release(records)
    return table.read()


def _read_tfile_records(logs: LogTable) -> DataFrame:
    lines = logs.lines().withColumn("line", F.explode(split_lines(F.col("line"))))
    return lookup_join(
        parse_header_lines(lines),
        materialize(logs.damaged_files().select("path")),
        ["path"],
        "left_anti",
    )


def _read_json_records(logs: LogTable) -> DataFrame:
    fields = {
        "logged_ms": parse_iso_time_ms(F.col("record.ts")),
        "level": F.translate("record.level", ascii_lowercase, ascii_uppercase),
        "logger": F.lit(None).cast("string"),
        "message": F.col("record.value"),
    }
    return logs.records().withColumns(fields).dropna(subset="logged_ms")
