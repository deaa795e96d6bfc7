"""Reference implementations of a decision tree and boosted stumps using exhaustive split search."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tests.support.plain_models import sigmoid


def candidate_splits(features: np.ndarray) -> Iterator[tuple[int, float]]:
    for column, values in enumerate(map(np.unique, features.T)):
        for lower, upper in zip(values, values[1:]):
            yield column, float(
                lower if (lower + upper) / 2 == upper else (lower + upper) / 2
            )


def tree_nodes(
    features: np.ndarray, labels: np.ndarray, is_fit: np.ndarray, path: str = "T"
) -> Iterator[tuple]:
    """Fit a decision tree and yield its nodes in preorder.

    Each tuple holds the path, split column, threshold, total and positive counts for the training rows,
    the same counts for the remaining rows, and the majority class of the training rows.
    """
    fit_features = features[is_fit]
    fit_labels = labels[is_fit]

    def gini_impurity(split: tuple[int, float]) -> Fraction:
        sides = (
            fit_labels[(fit_features[:, split[0]] <= split[1]) == is_left]
            for is_left in (True, False)
        )
        return sum(
            Fraction(int(side.sum()) * int((1 - side).sum()), len(side))
            for side in sides
        )

    column, threshold = min(
        candidate_splits(fit_features) if len(set(fit_labels)) > 1 else [],
        key=gini_impurity,
        default=(None, None),
    )
    counts = [
        int(count)
        for subset in (fit_labels, labels[~is_fit])
        for count in (len(subset), subset.sum())
    ]
    yield path, column, threshold, *counts, int(fit_labels.mean() > 0.5)
    if threshold is not None:
        for branch, mask in (
            ("L", features[:, column] <= threshold),
            ("R", features[:, column] > threshold),
        ):
            yield from tree_nodes(
                features[mask], labels[mask], is_fit[mask], path + branch
            )


def fit_boosted_stumps(
    features: np.ndarray, labels: np.ndarray, n_stumps: int, learning_rate: float | None
) -> tuple[list, np.ndarray]:
    """Fit boosted stumps and return their splits and the log odds for each row.

    Uses gradient boosting if ``learning_rate`` is set, and Real AdaBoost otherwise.
    """
    splits = list(candidate_splits(features))
    best_splits = []
    signs = 2 * labels - 1
    is_above = np.array(
        [features[:, column] > threshold for column, threshold in splits]
    )
    log_odds = np.full(
        len(labels),
        np.log(labels.mean() / (1 - labels.mean())) if learning_rate else 0.0,
    )
    for _ in range(n_stumps):
        weights = (
            sigmoid(log_odds) * sigmoid(-log_odds)
            if learning_rate
            else np.exp(-signs * log_odds / 2)
        )
        residuals = labels - sigmoid(log_odds) if learning_rate else signs * weights
        best = np.argmax(
            sum(
                (mask @ residuals) ** 2 / (mask @ weights)
                for mask in (is_above, ~is_above)
            ).round(10)
        )
        best_splits.append(splits[best])
        for mask in (is_above[best], ~is_above[best]):
            residual = residuals[mask].sum()
            weight = weights[mask].sum()
            mean_weight = weights.mean()
            log_odds[mask] += (
                learning_rate * residual / (weight + 1e-3 * mean_weight)
                if learning_rate
                else 2 * np.arctanh(residual / (weight + mean_weight))
            )
    return best_splits, log_odds
