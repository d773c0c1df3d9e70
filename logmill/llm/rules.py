"""Sparse rule ensembles, after Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Small boosted trees propose rules: the path to each node is a conjunction of thresholds. A logistic regression with a
lasso penalty keeps the few that matter. The result can be read by a person, and runs as one column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_THRESHOLDS_PER_FEATURE = 48
_MIN_NODE_SIZE = 2
_SHRINKAGE = 0.3
_MAX_ITERATIONS = 100


class Condition(NamedTuple):
    """That a feature lies above a threshold, or else that it does not."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """The test of a column or of an array."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of a row are the intercept plus the weights of the rules that it meets."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """The model as an expression over columns named like its features. A null meets no condition."""
        terms = (
            F.when(
                reduce(and_, (each.holds(F.col(each.feature)) for each in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        strongest_first = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in strongest_first
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: np.ndarray,
    names: Sequence[str],
    labels: np.ndarray,
    *,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit labels 0 and 1 to a matrix ``[example, feature]``. A larger ``penalty`` keeps fewer rules.

    Unless both labels occur there are no rules, and the probability is the smoothed share of ones.
    """
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base, {})
    columns = dict(zip(names, features.T))
    # Of the rules that divide the examples alike, whichever side they name, the shortest stands.
    distinct = {}
    for rule in sorted(
        _generate_tree_paths(
            columns, labels, base, trees, depth, np.random.default_rng(seed)
        ),
        key=len,
    ):
        met = reduce(and_, (each.holds(columns[each.feature]) for each in rule))
        distinct.setdefault(np.packbits(met ^ met[0]).tobytes(), (rule, met))
    design = np.array(
        [np.ones(len(labels), bool), *(met for _, met in distinct.values())], np.float32
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, base, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {
            rule: weight
            for (rule, _), weight in zip(distinct.values(), weights)
            if weight
        },
    )


def _generate_tree_paths(
    columns: dict[str, np.ndarray],
    labels: np.ndarray,
    base: float,
    trees: int,
    depth: int,
    random: np.random.Generator,
) -> Iterator[Rule]:
    """The path to every node of gradient-boosted trees, each grown on some of the examples and features."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in columns.items()
    }
    bins = {
        name: thresholds[name].searchsorted(values) for name, values in columns.items()
    }
    logits = np.full(len(labels), base)
    for _ in range(trees):
        fitted = _sigmoid(logits)
        residuals, in_bag = labels - fitted, random.random(len(labels)) < 0.7
        tried = random.choice(
            list(columns), (2 * len(columns) + 2) // 3, replace=False
        ).tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            seen = rows[in_bag[rows]]
            splits = (
                (*_find_best_split(bins[name][seen], residuals[seen]), name)
                for name in tried
                if len(path) < depth
            )
            gain, last_bin, name = max(splits, default=(0, 0, ""))
            if gain < 1e-12:
                logits[rows] += (
                    _SHRINKAGE
                    * residuals[seen].sum()
                    / ((fitted * (1 - fitted))[seen].sum() + 1)
                )
                continue
            for above in (False, True):
                condition = Condition(name, above, float(thresholds[name][last_bin]))
                nodes.append(
                    ((*path, condition), rows[condition.holds(columns[name][rows])])
                )
                yield nodes[-1][0]


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Midpoints between neighbouring values: at the quantiles, and in the widest gaps, where rare kinds begin."""
    distinct = np.unique(values)
    at_quantiles = distinct.searchsorted(
        np.quantile(values, np.linspace(0, 1, _THRESHOLDS_PER_FEATURE))
    )
    places = np.union1d(
        at_quantiles,
        np.diff(distinct).argsort(kind="stable")[-_THRESHOLDS_PER_FEATURE:],
    )
    places = places[places < len(distinct) - 1]
    return (distinct[places] + distinct[places + 1]) / 2


def _find_best_split(bins: np.ndarray, residuals: np.ndarray) -> tuple[float, int]:
    """How much the best split lowers the squared error, and the last bin on its lower side."""
    counts = np.bincount(bins).cumsum()
    sums = np.bincount(bins, residuals).cumsum()
    allowed = np.flatnonzero(
        (counts >= _MIN_NODE_SIZE) & (len(bins) - counts >= _MIN_NODE_SIZE)
    )
    if not len(allowed):
        return 0.0, 0
    lower = counts[allowed]
    lower_sum = sums[allowed]
    total = sums[-1]
    gains = (
        lower_sum**2 / lower
        + (total - lower_sum) ** 2 / (len(bins) - lower)
        - total**2 / len(bins)
    )
    best = allowed[gains == gains.max()]
    return float(gains.max()), int(best[len(best) // 2])


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, base: float, penalty: float
) -> np.ndarray:
    """Proximal Newton steps on a design ``[term, example]`` whose first term, the intercept, is not penalised."""
    penalties = np.concatenate([[0], np.full(len(design) - 1, penalty)])
    weights = np.concatenate([[base], np.zeros(len(design) - 1)])

    def objective(candidate: np.ndarray) -> float:
        logits = (candidate.astype(np.float32) @ design).astype(float)
        return (np.logaddexp(0, logits) - labels * logits).mean() + penalties @ np.abs(
            candidate
        )

    for _ in range(_MAX_ITERATIONS):
        fitted = _sigmoid(weights.astype(np.float32) @ design)
        gradient = design @ (fitted - labels).astype(np.float32) / len(labels)
        free = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        hessian = (
            (design[free] * (fitted * (1 - fitted) + np.float32(1e-5)))
            @ design[free].T
            / len(labels)
        )
        step = np.zeros_like(weights)
        step[free] = (
            _coordinate_descent(hessian, gradient[free], weights[free], penalties[free])
            - weights[free]
        )
        before = objective(weights)
        ever_shorter = [weights + step / 2**halvings for halvings in range(12)]
        weights = next(
            (each for each in ever_shorter if objective(each) < before), weights
        )
        if before - objective(weights) < 1e-7:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Lower a quadratic model of the loss plus the penalty, by soft-thresholding one weight at a time."""
    weights = start.copy()
    gradient = gradient.astype(float)
    for _ in range(30):
        for term, (row, penalty) in enumerate(zip(hessian, penalties.tolist())):
            pull = float(row[term] * weights[term] - gradient[term])
            weight = (max(pull - penalty, 0) + min(pull + penalty, 0)) / float(
                row[term]
            )
            if weight != weights[term]:
                gradient += (weight - weights[term]) * row
                weights[term] = weight
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
