"""Unions of multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name. At least one is required."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column with the label of each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
