"""Regress task run time on data volume to find stages that run slower than predicted."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.numbers import MIB
from logmill.sources.events import read_distinct_tasks
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

_READ_BYTES_COLUMNS = ("input_bytes", "remote_read_bytes", "local_read_bytes")
_WRITE_BYTES_COLUMNS = ("shuffle_write_bytes", "output_bytes")


def fit_task_run_time(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Compute each stage's ``slowdown``: the factor by which its task run times exceed the model's predictions.

    The model is a least-squares regression of log run time on log MiB read and log MiB written, fitted on all
    successful tasks. Both the fit and a stage's mean residual need only sums of products, so the tasks are scanned
    once and aggregated to 12 sums per stage.
    """
    tasks = read_distinct_tasks(
        spark,
        location,
        ["stage_id", "run_ms", *_READ_BYTES_COLUMNS, *_WRITE_BYTES_COLUMNS],
        scope,
        only_if="succeeded",
    )
    tasks = tasks.filter(F.col("run_ms") >= 0)
    terms = {
        "one": F.lit(1.0),
        "read": _log_mib(_READ_BYTES_COLUMNS),
        "written": _log_mib(_WRITE_BYTES_COLUMNS),
        "time": F.log1p("run_ms"),
    }
    predictors = list(terms)[:-1]
    products = {
        f"{left}_{right}": F.col(left) * F.col(right)
        for left in predictors
        for right in terms
    }
    stage_sums = materialize(
        tasks.withColumns(terms)
        .groupBy("app_id", "stage_id")
        .agg(
            F.count("*").alias("tasks"),
            *(F.sum(product).alias(name) for name, product in products.items()),
        )
    )

    totals = stage_sums.agg(
        *(F.coalesce(F.sum(name), F.lit(0.0)) for name in products)
    ).first()
    coefficients = _solve_normal_equations(
        np.reshape(totals, (len(predictors), len(terms)))
    )
    fitted_sum = sum(
        F.col(f"one_{name}") * float(coef)
        for name, coef in zip(predictors, coefficients)
    )
    slowdown = F.exp((F.col("one_time") - fitted_sum) / F.col("tasks"))
    return stage_sums.select("app_id", "stage_id", "tasks", slowdown.alias("slowdown"))


def _log_mib(byte_columns: tuple[str, ...]) -> Column:
    return F.log1p(sum(F.greatest(name, F.lit(0)) / MIB for name in byte_columns))


def _solve_normal_equations(augmented_matrix: np.ndarray) -> np.ndarray:
    """Return a least-squares solution, even if the predictors are collinear.

    The system is scaled so that small-magnitude predictors are not mistaken for collinear ones.
    """
    gram = augmented_matrix[:, :-1]
    moments = augmented_matrix[:, -1]
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), moments / scale, rcond=1e-11)[0]
        / scale
    )
