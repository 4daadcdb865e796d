"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) on a bounded sample.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of feature
thresholds. L1-regularised (lasso) logistic regression then selects a sparse subset of the rules.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.3
_ROW_SAMPLE_FRACTION = 0.7
_FEATURE_SAMPLE_FRACTION = 0.6
_MIN_LEAF_ROWS = 2
_MIN_GAIN = 0.5
_LEAF_L2_PENALTY = 1.0

_NEWTON_STEPS = 25
_SWEEPS = 30
_TOLERANCE = 1e-6


class SplitCondition(NamedTuple):
    """A tree split: ``feature > threshold`` if ``above`` is true, otherwise its negation."""

    feature: int
    above: bool
    threshold: float


Path = tuple[SplitCondition, ...]


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    l1_penalty: float,
    seed: int,
) -> tuple[float, dict[Path, float]]:
    """Fit on 0/1 labels and return the intercept and a mapping of rules to non-zero weights."""
    prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    # Deduplicate paths that select the same rows, keeping the shortest.
    paths_by_mask = {}
    for path in sorted(
        _iter_boosted_paths(features, labels, prior, num_trees, depth, seed), key=len
    ):
        paths_by_mask.setdefault(
            np.packbits(_evaluate_rule(path, features)).tobytes(), path
        )
    if not paths_by_mask:
        return prior, {}
    paths = [(), *paths_by_mask.values()]
    design = np.column_stack([_evaluate_rule(path, features) for path in paths])
    intercept, *weights = fit_lasso_logistic(design, labels, l1_penalty).tolist()
    return intercept, {path: w for path, w in zip(paths[1:], weights, strict=True) if w}


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Return the weights that minimise mean log loss plus ``l1_penalty`` times their L1 norm.

    The design matrix is boolean. Its first column is the intercept, which is not penalised.
    Each Newton step is solved by coordinate descent, followed by a backtracking line search.
    """
    packed = np.packbits(np.column_stack([design, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    row_freqs, design, labels = (
        counts / len(labels),
        design[unique_idx].astype(float),
        labels[unique_idx],
    )
    penalties = np.append(0.0, np.full(design.shape[1] - 1, l1_penalty))

    def objective(weights: np.ndarray) -> float:
        margins = design @ weights
        return row_freqs @ (
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (row_freqs * (probs - labels))
        hessian = (
            design.T
            * (row_freqs * np.maximum(probs * (1 - probs), _TOLERANCE))
            @ design
        )
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        prev_loss = objective(weights)
        while (new_loss := objective(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss < _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for _ in range(_SWEEPS):
        for j in np.flatnonzero(
            (weights != 0) | (np.abs(current_gradient) > penalties)
        ):
            rho = hessian[j, j] * weights[j] - current_gradient[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0.0) / hessian[j, j]
            )
            current_gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights


def _iter_boosted_paths(
    features: np.ndarray,
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    depth: int,
    seed: int,
) -> Iterator[Path]:
    """Fit gradient-boosted trees and yield the decision path to every non-root node."""
    rng = np.random.default_rng(seed)
    margins = np.full(len(labels), prior)
    sorted_idx = np.argsort(features.T, axis=1, kind="stable")
    for _ in range(num_trees):
        probs = _sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_mask = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        sampled_features = rng.permutation(len(sorted_idx))[
            : max(round(_FEATURE_SAMPLE_FRACTION * len(sorted_idx)), 1)
        ]
        pending_paths: list[Path] = [()]
        while pending_paths:
            path = pending_paths.pop()
            node_mask = _evaluate_rule(path, features)
            train_mask = node_mask & sample_mask
            candidates = sampled_features.tolist() if len(path) < depth else []
            sorted_rows = {
                feature: sorted_idx[feature][train_mask[sorted_idx[feature]]]
                for feature in candidates
            }
            if split := _find_best_split(features, sorted_rows, residuals, hessians):
                children = [(*path, split), (*path, split._replace(above=False))]
                pending_paths += children
                yield from children
            else:
                leaf_value = residuals[train_mask].sum() / (
                    hessians[train_mask].sum() + _LEAF_L2_PENALTY
                )
                margins[node_mask] += _LEARNING_RATE * leaf_value


def _find_best_split(
    features: np.ndarray,
    sorted_rows: dict[int, np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> SplitCondition | None:
    """Return a node's highest-gain split, if any, given its row indices sorted by each feature."""

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    best_split, best_gain = None, _MIN_GAIN
    for feature, rows in sorted_rows.items():
        values = features[rows, feature]
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[
            (splits + 1 >= _MIN_LEAF_ROWS) & (len(rows) - splits > _MIN_LEAF_ROWS)
        ]
        if not len(splits):
            continue
        cum_resid = residuals[rows].cumsum()
        cum_hess = hessians[rows].cumsum()
        scores = score_leaf(cum_resid[splits], cum_hess[splits]) + score_leaf(
            cum_resid[-1] - cum_resid[splits], cum_hess[-1] - cum_hess[splits]
        )
        if (gain := scores.max() - score_leaf(cum_resid[-1], cum_hess[-1])) > best_gain:
            idx = splits[scores.argmax()]
            best_split = SplitCondition(
                feature, True, float(values[idx : idx + 2].mean())
            )
            best_gain = gain
    return best_split


def _evaluate_rule(path: Path, features: np.ndarray) -> np.ndarray:
    mask = np.ones(len(features), bool)
    for condition in path:
        mask &= (
            features[:, condition.feature] > condition.threshold
        ) == condition.above
    return mask


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
