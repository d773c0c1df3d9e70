"""Assign line numbers across a file's input splits without sorting the whole file in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.operators.joins import lookup_join
from logmill.storage.scratch import materialize_small


def renumber_lines(
    df: DataFrame, file_keys: Sequence[str] = ("path",), last: str = "line_no"
) -> DataFrame:
    """Convert ``line_no``, which has an arbitrary base in each ``block_start`` split, to the line number in the file.

    A row may span several lines, with its last line number in the ``last`` column. The first and last line of each
    split must be present. The input is read twice, so it should be materialized.
    """
    block_keys = [*file_keys, "block_start"]
    first_line_no = F.min("line_no")
    ranges = df.groupBy(*block_keys).agg(
        first_line_no.alias("first"), (F.max(last) - first_line_no + 1).alias("size")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy(*file_keys).orderBy("block_start")
    )
    offsets = ranges.select(
        *block_keys,
        (cumulative_lines - F.col("size") + 1 - F.col("first")).alias("_shift")
    )
    with_offsets = lookup_join(
        df, materialize_small(offsets.filter(F.col("_shift") != 0)), block_keys, "left"
    )
    offset = F.coalesce("_shift", F.lit(0))
    return with_offsets.withColumns(
        {name: F.col(name) + offset for name in ("line_no", last)}
    ).drop("_shift")
