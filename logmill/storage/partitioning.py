"""Partitioning schemes for stored tables, which determine how much data an update rewrites."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APP_BUCKETS = 16


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A low-cardinality partition column with simple, non-null values, such as dates or bucket numbers.

    If ``value`` is given, the column is derived from that expression and hidden from readers.
    """

    column: str
    value: Column | None = None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is derived; otherwise return the DataFrame unchanged."""
        return df if self.value is None else df.withColumn(self.column, self.value)

    def values_in(self, df: DataFrame) -> list[Any]:
        """Collect the distinct partition values in the DataFrame."""
        return [
            value
            for (value,) in self.assign(df).select(self.column).distinct().collect()
        ]


BY_DAY = Partitioning("dt")


def by_application(num_buckets: int = APP_BUCKETS) -> Partitioning:
    """Partition by application ID range, so that the cost of an update does not grow with the table's history.

    Each range groups applications that ran at about the same time: 1,000 consecutive YARN IDs, or one day of
    standalone cluster IDs. Other ID formats have no ordering and are hashed into ``num_buckets`` buckets.
    """
    id_prefix = F.regexp_extract(
        "app_id",
        r"\A(application_[0-9]{13}_[0-9]{1,9}(?=[0-9]{3})|app-[0-9]{8}(?=[0-9]{6}-))",
        1,
    )
    hash_bucket = F.concat(
        F.lit("other_"), F.pmod(F.xxhash64("app_id"), F.lit(num_buckets)).cast("string")
    )
    return Partitioning(
        f"series_of_{num_buckets}",
        F.when(id_prefix != "", id_prefix).otherwise(hash_bucket),
    )
