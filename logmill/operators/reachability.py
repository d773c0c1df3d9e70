"""All-pairs reachability and shortest hop counts in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.operators.joins import ROWS_PER_SHARD, many_to_many_join
from logmill.storage.scratch import AppendOnlyTable

# An iteration may always evaluate this many candidate paths, since that is faster than starting another iteration.
CHEAP_CANDIDATES = 2_000_000


def shortest_hops(
    links: DataFrame, cheap_candidates: int = CHEAP_CANDIDATES
) -> DataFrame:
    """Given edges ``(source, target)``, return the minimum ``hops`` for each reachable pair of distinct nodes.

    Once all distances up to d are known, any longer shortest path has a prefix of exactly d edges, so only
    that frontier is extended. Extending it by all known paths doubles d, which covers a long chain in a few
    iterations. In a dense graph that would generate far more candidates than new paths, so the frontier advances
    by one edge instead. Each iteration appends only the new pairs.
    """
    not_self_loop = F.col("source") != F.col("target")
    paths = AppendOnlyTable(
        links.toDF("source", "target")
        .filter(not_self_loop)
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    depth = 1
    while True:
        known_paths = paths.read()
        is_frontier = F.col("hops") == depth
        pair_count, frontier_size, source_count = known_paths.agg(
            F.count("*"), F.count_if(is_frontier), F.approx_count_distinct("source")
        ).first()
        if not frontier_size:
            return known_paths
        stride = (
            depth
            if frontier_size * pair_count / source_count
            <= max(cheap_candidates, 2 * pair_count)
            else 1
        )

        prefixes = known_paths.filter(is_frontier).select(
            "source", F.col("target").alias("via")
        )
        suffixes = known_paths.filter(F.col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        joined = (
            many_to_many_join(prefixes, suffixes, "via")
            if frontier_size > ROWS_PER_SHARD
            else prefixes.join(suffixes, "via")
        )
        extended = (
            joined.filter(not_self_loop)
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        paths.append(extended.join(paths.read(), ["source", "target"], "left_anti"))
        depth += stride
