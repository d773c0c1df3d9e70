"""Top-N rows and exact percentiles for groups of any size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.numbers import percentile_of_sorted
from logmill.operators.joins import lookup_join
from logmill.storage.scratch import materialize_small

SMALL_GROUP_ROWS = 100_000


def top_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    limit: int | None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, overall or per group, or all rows if ``limit`` is None.

    Both overall and per group, Spark applies the limit within each task before the shuffle.
    """
    if limit is None:
        return df
    if not per:
        return df.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fraction: float,
    group_filter: Callable[[DataFrame], DataFrame] | None = None,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute the ``count``, ``maximum`` and interpolated ``percentile`` of an integer column per group.

    Spark's built-in exact percentile collects a group's values in one task's memory. This function counts the
    groups first and does that only for the small ones. Nulls are skipped. The input is read more than once, so it
    should be materialized.

    ``group_filter`` selects groups by their keys, ``count`` and ``maximum``. The values of excluded groups are
    never shuffled.
    """
    values = df.select(*keys, F.col(value_col).alias("_value")).dropna(subset="_value")
    groups = values.groupBy(*keys).agg(
        F.count("*").alias("count"), F.max("_value").alias("maximum")
    )
    is_large = F.col("count") > small_group_rows
    groups = materialize_small(
        groups.filter(is_large) if group_filter is None else group_filter(groups)
    )
    if group_filter is not None:
        values = lookup_join(values, groups, keys, "left_semi")
    large_groups = groups.filter(is_large)
    min_count, max_count = large_groups.agg(F.min("count"), F.max("count")).first()
    if max_count is None:
        return _percentile_by_sorting(values, keys, fraction)
    small_stats = _percentile_by_sorting(
        lookup_join(values, large_groups, keys, "left_anti"), keys, fraction
    )
    large_stats = _percentile_by_clamping(
        lookup_join(values, large_groups, keys, "left_semi"),
        keys,
        fraction,
        min_count,
        max_count,
    )
    return small_stats.unionByName(large_stats)


def _percentile_by_sorting(
    values: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    groups = values.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_value")).alias("_values")
    )
    return groups.select(
        *keys,
        F.size("_values").cast("bigint").alias("count"),
        F.element_at("_values", -1).alias("maximum"),
        percentile_of_sorted(F.col("_values"), fraction).alias("percentile"),
    )


def _percentile_by_clamping(
    values: DataFrame,
    keys: Sequence[str],
    fraction: float,
    min_count: int,
    max_count: int,
) -> DataFrame:
    """Compute the exact percentile after clamping values to quantile sketch bounds around the target rank.

    Clamping preserves the percentile but leaves few distinct values to collect. For groups of ``min_count`` to
    ``max_count`` rows, both the number of distinct values and the sketch size are ``O(sqrt(max_count))``.
    """
    value = F.col("_value").cast("double")
    low = F.col("_bounds")[0]
    high = F.col("_bounds")[1]
    accuracy = 4 * math.isqrt(max_count)
    margin = 2 / accuracy + 2 / min_count
    approx_bounds = F.percentile_approx(
        value, [max(fraction - margin, 0.0), min(fraction + margin, 1.0)], accuracy
    )
    bounds = materialize_small(
        values.groupBy(*keys).agg(approx_bounds.alias("_bounds"))
    )

    rank = (F.count("*") - 1) * fraction
    is_within_bounds = (F.count_if(value < low) <= F.floor(rank)) & (
        F.count_if(value <= high) > F.ceil(rank)
    )
    percentile = F.when(
        is_within_bounds, F.percentile(F.least(F.greatest(value, low), high), fraction)
    )
    groups = lookup_join(values, bounds, keys).groupBy(*keys)
    return groups.agg(
        F.count("*").alias("count"),
        F.max("_value").alias("maximum"),
        percentile.otherwise(
            F.raise_error("The quantile sketch exceeded its error bound")
        ).alias("percentile"),
    )
