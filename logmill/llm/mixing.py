"""Resample a corpus to target domain weights, given soft domain assignments.

Document ``i`` has ``t[i]`` tokens and belongs to domain ``k`` with probability ``p[i, k]``. Sampled at rate ``r[i]``,
it contributes an expected ``r[i] * t[i] * p[i, k]`` tokens to that domain. Starting from a uniform rate, projected
gradient descent minimises the squared distance between the expected and target token counts per domain.

Each step is one aggregation that yields a value per domain, and one projection. The inverse of
``sum(t[i] * p[i] * p[i]')`` defines the distance metric, so a step size of one is always safe, regardless of domain
imbalance or overlap. Larger steps are accepted only if they reduce the loss. No Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.sampling import deterministic_uniform
from logmill.storage.scratch import materialize

_STEPS_PER_TABLE = 6
_MAX_STEP_SIZE = 64
_RIDGE = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain.

    ``rates`` has columns ``doc_id``, ``n_tokens``, ``posteriors`` and ``rate``. ``converged`` is true if every
    expected count is within tolerance of its target. Otherwise, the rates are the closest fit found.
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    converged: bool

    def copies(self, seed: int = 0) -> DataFrame:
        """Add a ``copies`` column to ``rates`` by stochastic rounding, so its expected value equals the rate."""
        return self.rates.withColumn(
            "copies",
            F.floor(F.col("rate") + deterministic_uniform("doc_id", seed=seed)).cast(
                "int"
            ),
        )

    def draw(
        self, docs: DataFrame, seed: int = 0, id_column: str = "doc_id"
    ) -> DataFrame:
        """Repeat each row the number of times given by :meth:`copies`, preserving all columns."""
        rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
        sampled = rows.join(
            self.copies(seed).filter("copies > 0"),
            F.col("id").eqNullSafe(F.col("doc_id")),
        )
        return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "row.*"
        )


def domain_tokens(memberships: DataFrame, domains: Sequence[str]) -> dict[str, float]:
    """Return the expected token count per domain when every document is sampled once."""
    return dict(
        zip(
            domains,
            _collect_sums(
                memberships,
                [F.col("n_tokens") * p for p in _posterior_columns(domains)],
            ).tolist(),
        )
    )


def fit_mixture(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> Mixture:
    """Fit a sampling rate in ``[0, max_rate]`` for each row of ``doc_id``, ``n_tokens`` and ``posteriors``.

    Weights need not sum to one. Missing weights default to zero, and a weight for an unknown domain raises an error.
    ``total_tokens`` defaults to the corpus size, or less if a domain could not reach its target at ``max_rate``.
    Descent stops when every total is within the relative ``tolerance`` of its target, or the totals stop changing.

    Null token counts and posteriors are treated as zero. Identical rows get identical rates, other columns are
    ignored, and empty input yields no rates. The input is scanned once per step, so materialize it first.
    """
    if unknown_domains := sorted(set(weights) - set(domains)):
        raise ValueError(f"There are weights for unknown domains: {unknown_domains}")
    proportions = np.array([weights.get(domain, 0.0) for domain in domains], float)
    if (proportions < 0).any():
        raise ValueError("Weights cannot be negative")
    proportions /= proportions.sum() or 1.0

    posteriors = _posterior_columns(domains)
    n_tokens = F.col("n_tokens")
    gram_matrix = _collect_sums(
        memberships, [n_tokens * p * q for p in posteriors for q in posteriors]
    )
    gram_matrix = gram_matrix.reshape(len(domains), len(domains))
    available = gram_matrix.sum(axis=1)
    if total_tokens is None:
        is_active = (proportions > 0) & (available > 0)
        total_tokens = float(
            np.min(
                max_rate * available[is_active] / proportions[is_active],
                initial=available.sum(),
            )
        )
    targets = proportions * total_tokens
    abs_tolerance = tolerance * np.where(targets > 0, targets, total_tokens)
    metric = np.linalg.pinv(gram_matrix + _RIDGE * np.diag(available))

    initial_rate = min(
        max_rate, total_tokens / available.sum() if available.any() else 1.0
    )
    rates = memberships.select(
        "doc_id", "n_tokens", "posteriors", F.lit(float(initial_rate)).alias("rate")
    )
    expected, step_size, checkpoint = available * initial_rate, 1.0, None
    for step in range(1, max_steps + 1):
        residual = targets - expected
        if (np.abs(residual) <= abs_tolerance).all():
            break
        if step % _STEPS_PER_TABLE == 0:
            rates = checkpoint = materialize(rates, replacing=checkpoint)
        update = sum(
            p * coef
            for p, coef in zip(posteriors, (step_size * metric @ residual).tolist())
        )
        candidate_rates = rates.withColumn(
            "rate",
            F.least(F.greatest(F.col("rate") + update, F.lit(0.0)), F.lit(max_rate)),
        )
        delta = (
            _collect_sums(
                candidate_rates, [F.col("rate") * n_tokens * p for p in posteriors]
            )
            - expected
        )
        if (
            step_size > 1
            and (residual - delta) @ metric @ (residual - delta)
            >= residual @ metric @ residual
        ):
            step_size = max(step_size / 4, 1.0)
            continue
        rates = candidate_rates
        expected = expected + delta
        if (np.abs(delta) <= abs_tolerance / 100).all():
            break
        # Rates clipped at their bounds make the step undershoot, so scale up the next step to compensate.
        step_size = float(
            np.clip(
                step_size * (delta @ metric @ residual) / (delta @ metric @ delta),
                1,
                _MAX_STEP_SIZE,
            )
        )
    converged = bool((np.abs(targets - expected) <= abs_tolerance).all())
    return Mixture(
        rates,
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, expected.tolist())),
        converged,
    )


def _posterior_columns(domains: Sequence[str]) -> list[Column]:
    return [
        F.coalesce(F.get("posteriors", index), F.lit(0.0))
        for index in range(len(domains))
    ]


def _collect_sums(df: DataFrame, exprs: Sequence[Column]) -> np.ndarray:
    if not exprs:
        return np.zeros(0)
    return np.array(
        df.agg(*(F.coalesce(F.sum(expr), F.lit(0.0)) for expr in exprs)).first(), float
    )
