"""Workload profiles: clusters of similar applications that can share tuning settings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.sources.events import read_distinct_tasks
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

_SUM_COLUMNS = ("run_ms", "gc_ms", "shuffle_write_bytes", "disk_spilled")


def cluster_app_profiles(
    spark: SparkSession,
    location: str,
    profiles: int = 5,
    seed: int = 0,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Cluster applications into workload profiles.

    Runs k-means on task count, run time, GC time, shuffle writes and disk spill. The features span many orders of
    magnitude, so they are log-transformed, then standardized to carry equal weight.
    """
    tasks = read_distinct_tasks(spark, location, _SUM_COLUMNS, scope)
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    apps = materialize(
        tasks.groupBy("app_id").agg(F.count("*").alias("tasks"), *sum_exprs)
    )

    log_features = [
        F.log1p(F.greatest(name, F.lit(0))) for name in ("tasks", *_SUM_COLUMNS)
    ]
    means, stddevs = apps.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return apps.select("app_id", "tasks", F.lit(0).alias("cluster"))

    z_scores = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(log_features, means, stddevs)
        if stddev
    ]
    features_df = apps.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(
        k=profiles, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).select("app_id", "tasks", "cluster")
