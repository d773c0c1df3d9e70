"""Skew-tolerant equi-joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARD = 2_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions. Splitting requires the join to have its own shuffles, which are eliminated when an adjacent
    aggregation uses the same keys. Adding the hash of the keys to the join condition prevents that, and the hash
    sorts faster than ids with a long common prefix.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    same_hash = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    same_keys = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), [same_hash, *same_keys], how
    ).drop(*key_aliases.values())


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    AQE detects skew from a join's input size, so it misses keys that are only skewed in the output.
    The left rows of such keys are salted into shards, and the right rows are replicated to each shard.
    """
    shard_counts = left.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("_shards")
    )
    hot_keys = shard_counts.filter(F.col("_shards") > 1)
    num_shards = F.coalesce("_shards", F.lit(1))
    salted = lookup_join(left, hot_keys, [key], "left").withColumn(
        "_shard", F.pmod(F.xxhash64(*left.columns), num_shards)
    )
    replicated = lookup_join(right, hot_keys, [key], "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    # An explicit partition count stops AQE from coalescing the shards based on their small input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = salted.drop("_shards").repartition(num_partitions, key, "_shard")
    return repartitioned.join(replicated.drop("_shards"), [key, "_shard"]).drop(
        "_shard"
    )
