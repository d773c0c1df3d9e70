"""Ordered per-key scans that avoid sorting all rows of a key in one task.

A plain window sends all rows of a key to one task. These operators partition each key's rows into *blocks*, defined
by a non-null expression that is non-decreasing in the sort order, such as the hour of a timestamp. A window over
one summary row per block computes the state carried over from preceding blocks. That state is prepended to each
block as a seed row, and all blocks are then scanned in parallel.

The input is read twice, so it should either be an aggregation, whose shuffle Spark reuses, or be materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logmill.functions.numbers import floor_to_multiple
from logmill.operators.joins import lookup_join
from logmill.storage.scratch import materialize


def add_running_aggregate(
    rows: DataFrame,
    agg_func: Callable[[str], Column],
    input_col: str,
    output_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the running sum, minimum or maximum of a column per key, including the current row."""
    with_blocks = rows.withColumn("_block", block)
    totals = with_blocks.groupBy(*keys, "_block").agg(
        agg_func(input_col).alias(input_col)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = totals.withColumn(input_col, agg_func(input_col).over(preceding_blocks))
    running_window = _seeded_block_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _scan_seeded_blocks(
        with_blocks, seeds, {output_col: agg_func(input_col).over(running_window)}
    )


def add_row_numbers(
    rows: DataFrame,
    output_col: str,
    lag_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add a 1-based row number per key, and the previous row's value of the first sort column as ``lag_col``."""
    with_blocks = rows.withColumns(
        {"_block": block, output_col: F.lit(1).cast("bigint"), lag_col: F.col(order[0])}
    )
    totals = with_blocks.groupBy(*keys, "_block").agg(
        F.sum(output_col).alias(output_col), F.max(lag_col).alias(lag_col)
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            output_col: F.coalesce(F.sum(output_col).over(preceding), F.lit(0)),
            lag_col: F.max(lag_col).over(preceding),
        }

    seeds = totals.withColumns(
        aggregate_preceding(Window.partitionBy(*keys).orderBy("_block"))
    )
    scanned = _scan_seeded_blocks(
        with_blocks, seeds, aggregate_preceding(_seeded_block_window(keys, order))
    )
    return scanned.withColumn(output_col, F.col(output_col) + 1)


def add_preceding_values(
    rows: DataFrame,
    count: int,
    input_col: str,
    output_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add an array of the column's values from up to ``count`` immediately preceding rows, oldest first."""

    def take_last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    def collect_preceding(window: WindowSpec) -> Column:
        return take_last(
            F.flatten(F.collect_list("_values").over(window.rowsBetween(-count, -1)))
        )

    with_blocks = rows.withColumns({"_block": block, "_values": F.array(input_col)})
    reverse_rank = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*map(F.desc, order))
    )
    last_rows = with_blocks.withColumn("_place", reverse_rank).filter(
        F.col("_place") <= count
    )
    sorted_values = F.sort_array(
        F.collect_list(F.struct("_place", input_col)), asc=False
    )
    block_tails = last_rows.groupBy(*keys, "_block").agg(
        sorted_values[input_col].alias("_values")
    )
    seeds = block_tails.withColumn(
        "_values", collect_preceding(Window.partitionBy(*keys).orderBy("_block"))
    )
    return _scan_seeded_blocks(
        with_blocks,
        seeds,
        {output_col: collect_preceding(_seeded_block_window(keys, order))},
    ).drop("_values")


def sweep_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    keys: Sequence[str],
    block_width: int,
) -> DataFrame:
    """For each key and endpoint ``at``, count the intervals ``started``, the net ``change`` and those still ``open``.

    Intervals are half-open, ``[start, end)``, and those without a positive length are ignored. Endpoints are
    pre-aggregated per timestamp, so a block has at most ``block_width`` rows. The input is read once.
    """
    endpoints = intervals.filter(F.col(end_col) > F.col(start_col)).selectExpr(
        *keys, f"stack(2, {start_col}, 1, {end_col}, -1) AS (at, change)"
    )
    deltas = endpoints.groupBy("at", *keys).agg(
        F.count_if(F.col("change") > 0).alias("started"),
        F.sum("change").alias("change"),
    )
    block = floor_to_multiple(F.col("at"), block_width)
    return add_running_aggregate(
        materialize(deltas),
        F.sum,
        "change",
        "open",
        keys=keys,
        order=["at"],
        block=block,
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    row_time: str,
    history_time: str,
    block_width: int,
) -> DataFrame:
    """Left join each row to the latest history row for its key at or before its timestamp.

    Ties are broken by the greatest values in the remaining history columns. Null keys and timestamps never match.
    Both sides are first reduced to one row per key and timestamp, so a block has at most ``block_width`` rows.
    ``history`` is read once and ``rows`` twice.
    """
    history_cols = [
        history_time,
        *(name for name in history.columns if name not in (*keys, history_time)),
    ]
    versions = history.dropna(subset=[*keys, history_time]).select(
        *keys,
        F.col(history_time).alias(row_time),
        F.struct(*history_cols).alias("_known"),
    )
    lookup_keys = rows.dropna(subset=[*keys, row_time]).select(
        *keys, row_time, F.lit(True).alias("_asked")
    )
    timeline = materialize(
        versions.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(row_time, *keys)
        .agg(F.max("_known").alias("_known"), F.max("_asked").alias("_asked"))
    )
    block = floor_to_multiple(F.col(row_time), block_width)
    scanned = add_running_aggregate(
        timeline, F.max, "_known", "_latest", keys=keys, order=[row_time], block=block
    )
    matches = scanned.filter("_asked").select(*keys, row_time, "_latest.*")
    return lookup_join(rows, matches, [*keys, row_time], "left")


def _seeded_block_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_block", *keys).orderBy(F.desc("_is_seed"), *order)


def _scan_seeded_blocks(
    with_blocks: DataFrame, seeds: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    seeded = with_blocks.withColumn("_is_seed", F.lit(False)).unionByName(
        seeds.withColumn("_is_seed", F.lit(True)), allowMissingColumns=True
    )
    return (
        seeded.withColumns(window_exprs)
        .filter(~F.col("_is_seed"))
        .drop("_block", "_is_seed")
    )
