"""Sparse rule ensemble (RuleFit), based on Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008.

Shallow boosted trees are used only to generate candidate rules: the path to each node is a conjunction
of threshold conditions. Lasso logistic regression selects a small subset. The resulting model is a
short, human-readable list that compiles to a single Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_THRESHOLDS_PER_FEATURE = 63
_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 3
_MAX_LASSO_STEPS = 30
_MAX_SWEEPS = 30
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds of label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of label 1 as a column expression over the named features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. If either class is missing, the model is just the smoothed positive rate."""
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base_log_odds, {})
    # Deduplicate rules that split the rows identically, keeping the one with the fewest conditions.
    rules_by_split = {}
    for rule in sorted(
        _generate_candidate_rules(features, labels, base_log_odds, trees, depth, seed),
        key=len,
    ):
        matches = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(
        design, labels, base_log_odds, penalty
    ).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _evaluate_rule(
    rule: Rule, features: Mapping[str, Column] | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, _THRESHOLDS_PER_FEATURE), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[
        :_THRESHOLDS_PER_FEATURE
    ]
    lower_indices = np.union1d(
        distinct.searchsorted(quantiles[quantiles < distinct[-1]]), widest_gaps
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    base_log_odds: float,
    trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield the path to every node of Newton-boosted trees, each fit on half the rows and half the features."""
    rng = np.random.default_rng(seed)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: thresholds[name].searchsorted(values) for name, values in features.items()
    }
    log_odds = np.full(len(labels), base_log_odds)
    for _ in range(trees):
        probs = _sigmoid(log_odds)
        grad_stats = np.array(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )
        in_sample = rng.random(len(labels)) < 0.5
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop()
            rows = np.flatnonzero(in_node & in_sample)
            splits = [
                (*_find_best_split(bins[name][rows], grad_stats[:, rows]), name)
                for name in sampled_features
                if len(path) < depth
            ]
            gain, split_bin, name = max(splits, default=(0.0, 0, ""))
            if gain <= 0:
                log_odds[in_node] += (
                    _LEARNING_RATE
                    * grad_stats[0, rows].sum()
                    / (grad_stats[1, rows].sum() + 1)
                )
                continue
            for above in (False, True):
                other_conditions = [
                    condition for condition in path if condition[:2] != (name, above)
                ]
                rule = (
                    *other_conditions,
                    Condition(name, above, float(thresholds[name][split_bin])),
                )
                nodes.append((rule, in_node & ((bins[name] > split_bin) == above)))
                yield rule


def _find_best_split(bins: np.ndarray, grad_stats: np.ndarray) -> tuple[float, int]:
    """Return the best split's gain and last left bin. ``grad_stats`` holds negative gradients, Hessians and ones."""
    left = np.cumsum(
        [np.bincount(bins, weights, minlength=1) for weights in grad_stats], axis=1
    )
    total = left[:, -1:]
    right = total - left
    gains = sum(
        sign * stats[0] ** 2 / (stats[1] + 1)
        for sign, stats in ((1, left), (1, right), (-1, total))
    )
    gains[np.minimum(left[2], right[2]) < _MIN_LEAF_ROWS] = 0
    best_bins = np.flatnonzero(gains == gains.max())
    return float(gains.max()), int(best_bins[len(best_bins) // 2])


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, base_log_odds: float, penalty: float
) -> np.ndarray:
    """Fit one weight per row of ``design`` by minimising mean log loss with an L1 ``penalty``.

    The first row is the intercept and is not penalised. Each step solves the quadratic approximation by
    coordinate descent, then halves the step size until the loss no longer increases.
    """
    design = design.astype(np.float32)
    penalties = np.where(np.arange(len(design)) > 0, penalty, 0.0)

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        return weights[weights != 0] @ design[weights != 0]

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = compute_log_odds(weights)
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.where(np.arange(len(design)) > 0, 0.0, base_log_odds)
    for _ in range(_MAX_LASSO_STEPS):
        probs = _sigmoid(compute_log_odds(weights))
        gradient = (design @ (probs - labels).astype(np.float32) / len(labels)).astype(
            np.float64
        )
        hessian = (
            design
            * (probs * (1 - probs) + _TOLERANCE).astype(np.float32)
            @ design.T
            / len(labels)
        )
        new_weights = weights.copy()
        for _ in range(_MAX_SWEEPS):
            for j in np.flatnonzero(
                (new_weights != 0) | (np.abs(gradient) > penalties)
            ):
                linear_term = hessian[j, j] * new_weights[j] - gradient[j]
                soft_thresholded = (
                    np.sign(linear_term)
                    * max(abs(linear_term) - penalties[j], 0)
                    / hessian[j, j]
                )
                gradient += (soft_thresholded - new_weights[j]) * hessian[j]
                new_weights[j] = soft_thresholded
        previous_loss = compute_loss(weights)
        while compute_loss(new_weights) > previous_loss + _TOLERANCE**2:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if previous_loss - compute_loss(weights) < _TOLERANCE * previous_loss:
            break
    return weights
