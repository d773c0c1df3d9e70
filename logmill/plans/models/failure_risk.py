"""Predict task attempt failures from features available at launch time."""

import logging
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.joins import lookup_join
from logmill.sources.events import (
    APPLICATION_START,
    TASK_END,
    deduplicate_tasks,
    filter_events,
    parse_events_once,
)
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

TASK_FEATURES = (
    "host",
    "locality",
    "attempt",
    "speculative",
    "task_type",
    "stage_attempt_id",
)
APP_FEATURES = ("app_name", "user_name")

_FEATURES = [*TASK_FEATURES, *APP_FEATURES]
_NUM_HASH_FEATURES = 2**16
_MAX_ITERATIONS = 300

_log = logging.getLogger(__name__)


def predict_task_failure(
    spark: SparkSession,
    location: str,
    train_before: datetime = datetime(2022, 11, 7, tzinfo=UTC),
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Train on tasks launched before ``train_before`` and predict the failure probability (``risk``) of the rest.

    Features are limited to the task's launch attributes and its application's name and user. The true label is
    returned as ``failed`` so that the model can be evaluated.
    """
    fields = ["task_id", "launch_ms", *_FEATURES, "failed"]
    events = parse_events_once(
        spark, location, [TASK_END, APPLICATION_START], fields, scope
    )
    apps = (
        filter_events(events, APPLICATION_START)
        .groupBy("app_id")
        .agg(*(F.min(name).alias(name) for name in APP_FEATURES))
    )
    tasks = deduplicate_tasks(events, [*TASK_FEATURES, "failed"]).dropna(
        subset=["launch_ms", "failed"]
    )
    tasks = lookup_join(tasks, apps, ["app_id"], "left")

    is_train = F.col("launch_ms") < round(train_before.timestamp() * 1000)
    return _with_risk_score(tasks.filter(is_train), tasks.filter(~is_train)).select(
        "app_id", "task_id", "launch_ms", "failed", "risk"
    )


def _with_risk_score(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the predicted ``risk`` to ``test_df``.

    Feature hashing keeps the model size independent of the number of hosts and applications. Identical training
    examples are aggregated into one weighted row. The L2 penalty is a standard normal prior on each coefficient,
    so a host with few tasks stays near the base rate.
    """
    weighted_df = materialize(
        train_df.groupBy(*_FEATURES, "failed").agg(F.count("*").alias("weight"))
    )
    label_counts = dict(weighted_df.groupBy("failed").agg(F.sum("weight")).collect())
    task_count = sum(label_counts.values())
    if len(label_counts) < 2:
        return test_df.withColumn(
            "risk", F.lit((label_counts.get(True, 0) + 1) / (task_count + 2))
        )

    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / task_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(
        hasher.transform(
            weighted_df.withColumn("label", F.col("failed").cast("double"))
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        _log.warning(
            "The failure model did not converge in %d iterations", _MAX_ITERATIONS
        )
    return model.transform(hasher.transform(test_df)).withColumn(
        "risk", vector_to_array(F.col("probability"))[1]
    )
