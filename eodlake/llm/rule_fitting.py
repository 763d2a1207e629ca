"""Fit a sparse rule ensemble to a bounded sample, using boosted trees to generate rules and lasso to select them."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MIN_LEAF_ROWS = 2
SHRINKAGE = 0.2
TOLERANCE = 1e-5


class Condition(NamedTuple):
    """A split predicate on column ``feature``: ``> threshold`` if ``above`` is true, otherwise ``<= threshold``."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows in ``features`` that satisfy every condition of ``rule``."""
    return np.all(
        [
            (features[:, feature] > threshold) == above
            for feature, above, threshold in rule
        ],
        axis=0,
    )


def extract_tree_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> list[Rule]:
    """Fit gradient-boosted trees and return their node paths as rules, keeping the shortest per set of matched rows.

    Each tree uses a random half of the features, so the same kind of text is covered by several different rules.
    """
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), log_odds(labels))
    paths = []
    for _ in range(trees):
        probs = _sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_subset = rng.permutation(features.shape[1])[
            : (features.shape[1] + 1) // 2
        ]
        for path, row_indices, is_leaf in _grow_tree(
            features, residuals, feature_subset, (), np.arange(len(labels)), depth
        ):
            paths.append(path)
            if is_leaf:
                margins[row_indices] += (
                    SHRINKAGE
                    * residuals[row_indices].sum()
                    / (hessians[row_indices].sum() + 1)
                )
    rules_by_mask = {}
    for path in sorted(filter(None, paths), key=len):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(path, features)).tobytes(), path
        )
    return list(rules_by_mask.values())


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus ``penalty`` times the weights' L1 norm.

    Runs proximal Newton steps, each solved by coordinate descent, until the objective converges.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    penalties = np.concatenate(([0], np.full(features.shape[1], penalty)))

    def objective(candidate: np.ndarray) -> float:
        margins = design_matrix @ candidate
        return np.mean(
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(candidate)

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = _sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = (
            design_matrix[:, active]
            * np.sqrt(np.maximum(probs * (1 - probs), TOLERANCE) / len(labels))[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = (
            _coordinate_descent(
                scaled.T @ scaled, gradient[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        prev_objective = objective(weights)
        while objective(weights + step) > prev_objective:
            step /= 2
        weights = weights + step
        if prev_objective - objective(weights) < TOLERANCE * penalty:
            return float(weights[0]), weights[1:]


def log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log odds of label 1, or 0 if ``labels`` is empty."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    feature_subset: np.ndarray,
    path: Rule,
    row_indices: np.ndarray,
    depth: int,
) -> Iterator[tuple[Rule, np.ndarray, bool]]:
    """Grow a regression tree rooted at ``path``, yielding (path, row_indices, is_leaf) for each node."""
    splits = [
        (
            *_best_split(features[row_indices, feature], residuals[row_indices]),
            int(feature),
        )
        for feature in feature_subset
        if depth
    ]
    gain, threshold, feature = max(splits, default=(0, 0, 0))
    yield path, row_indices, gain <= TOLERANCE
    if gain > TOLERANCE:
        for above in (False, True):
            child_indices = row_indices[
                (features[row_indices, feature] > threshold) == above
            ]
            child_path = (*path, Condition(feature, above, threshold))
            yield from _grow_tree(
                features,
                residuals,
                feature_subset,
                child_path,
                child_indices,
                depth - 1,
            )


def _best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest reduction in squared error and its split threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    prefix_sums = np.cumsum(residuals[order] - residuals.mean())
    left_counts = np.flatnonzero(np.diff(values)) + 1
    left_counts = left_counts[
        np.minimum(left_counts, len(values) - left_counts) >= MIN_LEAF_ROWS
    ]
    if not len(left_counts):
        return 0.0, 0.0
    gains = prefix_sums[left_counts - 1] ** 2 * (
        1 / left_counts + 1 / (len(values) - left_counts)
    )
    best_index = left_counts[gains.argmax()]
    return float(gains.max()), float(values[best_index - 1 : best_index + 1].mean())


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation around ``initial_weights`` by greedy coordinate descent."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    curvature = hessian.diagonal()
    while True:
        linear_term = curvature * weights - gradient
        deltas = (
            np.sign(linear_term)
            * np.maximum(np.abs(linear_term) - penalties, 0)
            / curvature
            - weights
        )
        best_index = np.argmax(curvature * deltas**2)
        if curvature[best_index] * deltas[best_index] ** 2 < TOLERANCE**2:
            return weights
        weights[best_index] += deltas[best_index]
        gradient += hessian[best_index] * deltas[best_index]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
