"""Helpers that compare query results and inspect executed plans."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from logmill.plans.statements import prepend_definitions


def collect_row_multiset(df):
    """Collect rows as a multiset of tuples, with timestamps in UTC and floats rounded to nine significant digits."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return to_multiset(zip(*columns))


def to_multiset(rows):
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def collect_sorted_column(df, column_name):
    return sorted(
        (row[column_name] for row in df.collect()),
        key=lambda value: (value is not None, value),
    )


def count_rows_per_task(df):
    """Return the row count of each non-empty partition in the query's final stage."""
    return list(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def connect_duckdb(home):
    """Open an in-process DuckDB connection with a view for each snapshot table in a log home."""
    connection = duckdb.connect()
    for table in Path(home).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def select(home, sql):
    """Run a DuckDB query that may use the shared SQL definitions and return its rows."""
    return connect_duckdb(home).sql(prepend_definitions(sql)).fetchall()


def assert_matches_sql(df, home, sql, ignore=()):
    expected = connect_duckdb(home).sql(sql)
    assert (
        df.columns == expected.columns
    ), f"columns {df.columns}, expected {expected.columns}"
    compared_columns = [name for name in df.columns if name not in ignore]
    actual_rows = collect_row_multiset(df.select(*compared_columns))
    expected_rows = to_multiset(
        expected.select(*map(duckdb.ColumnExpression, compared_columns)).fetchall()
    )
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:3]}\nmissing {list(expected_rows - actual_rows)[:3]}"


def collect_executed_plan_nodes(df):
    """Run the query and return the nodes of its final physical plan, without expanding reused exchanges."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    nodes = []
    while stack:
        node = stack.pop()
        nodes.append(node)
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return nodes


def get_plan_node_names(df):
    return {node.nodeName() for node in collect_executed_plan_nodes(df)}


def get_file_scans(df):
    return [
        node
        for node in collect_executed_plan_nodes(df)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]


def count_scanned_files(df):
    return sum(scan.metrics().apply("numFiles").value() for scan in get_file_scans(df))


def count_scanned_lines(df):
    scans = (
        scan for scan in get_file_scans(df) if "line" in scan.schema().fieldNames()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df):
    shuffles = (
        node
        for node in collect_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    )
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
