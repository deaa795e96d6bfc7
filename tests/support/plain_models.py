"""Dense versions of the stored matrices, and slow but reliable reference solvers for linear models."""

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class DenseTables:
    """Row metadata (``rows``) and a dense feature matrix (``tf``), aligned on a ``row_id`` index."""

    rows: pd.DataFrame
    tf: pd.DataFrame

    @classmethod
    def read(cls, source: str) -> "DenseTables":
        rows = (
            pd.read_parquet(f"{source}/matrix_rows.parquet")
            .set_index("row_id")
            .sort_index()
        )
        cells = pd.read_parquet(f"{source}/tf_cells.parquet")
        return cls(
            rows,
            cells.pivot(index="row_id", columns="col_id", values="weight")
            .reindex(rows.index)
            .fillna(0),
        )

    def labels(self, split_name: str) -> pd.Series:
        return self.rows.label[self.rows.split_name == split_name].dropna().astype(int)

    def problem(self, split_name: str = "fit") -> tuple[np.ndarray, np.ndarray]:
        """Return the feature matrix and +1/-1 labels for a split's labelled rows."""
        labels = self.labels(split_name)
        return self.tf.loc[labels.index].to_numpy(), 2.0 * labels.to_numpy() - 1

    def folds(self, k: int) -> np.ndarray:
        return assign_folds(self.labels("fit").to_numpy(), k)

    def accuracy(
        self,
        predictions: pd.DataFrame,
        split_name: str = "holdout",
        column: str = "prediction",
    ) -> float:
        labels = self.labels(split_name)
        return (predictions.set_index("row_id")[column][labels.index] == labels).mean()


def assign_folds(labels: np.ndarray, k: int) -> np.ndarray:
    folds = np.empty(len(labels), int)
    for label in (0, 1):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), k)
        ):
            folds[indices] = fold
    return folds


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def scores(X: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return X @ weights[:-1] + weights[-1]


def objective(
    X: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    loss: str,
    penalty: str,
    cost: float,
):
    margins = y * scores(X, weights)
    losses = (
        np.logaddexp(0, -margins)
        if loss == "logistic"
        else np.maximum(1 - margins, 0) ** 2
    )
    return cost * losses.sum() + (
        np.abs(weights[:-1]).sum()
        if penalty == "l1"
        else weights[:-1] @ weights[:-1] / 2
    )


def fit_linear_model(
    X: np.ndarray, y: np.ndarray, loss: str, penalty: str, cost: float = 1.0
) -> np.ndarray:
    """Fit a linear model to +1/-1 labels by accelerated proximal gradient descent with restarts, until convergence."""
    signed_X = np.column_stack([X, np.ones(len(y))]) * y[:, None]
    step_size = 1 / (
        cost * np.linalg.norm(signed_X, 2) ** 2 * (0.25 if loss == "logistic" else 2)
    )
    shrinkage = np.append(np.full(X.shape[1], step_size), 0)
    weights = lookahead = np.zeros(signed_X.shape[1])
    momentum_steps = 0
    while True:
        margins = signed_X @ lookahead
        neg_loss_grad = (
            sigmoid(-margins) if loss == "logistic" else 2 * np.maximum(1 - margins, 0)
        )
        z = lookahead + step_size * cost * neg_loss_grad @ signed_X
        new_weights = (
            np.sign(z) * np.maximum(np.abs(z) - shrinkage, 0)
            if penalty == "l1"
            else z / (1 + shrinkage)
        )
        if np.abs(new_weights - lookahead).max() < 1e-10:
            return new_weights
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)


def cross_validate_correctness(
    X: np.ndarray, y: np.ndarray, folds: np.ndarray, *fit_args
) -> list[np.ndarray]:
    """For each fold, return a mask of the rows classified correctly by a model trained on the other folds."""
    fold_weights = {
        fold: fit_linear_model(X[folds != fold], y[folds != fold], *fit_args)
        for fold in np.unique(folds)
    }
    return [
        ((scores(X, weights) > 0) == (y > 0))[folds == fold]
        for fold, weights in fold_weights.items()
    ]


def fit_unscaled_logistic(X: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Fit logistic regression with damped Newton steps, which unlike gradient steps tolerate unscaled features."""
    signed_X = np.column_stack([X, np.ones(len(y))]) * y[:, None]
    ridge = np.append(np.ones(X.shape[1]), 0)
    weights = np.zeros(signed_X.shape[1])
    for _ in range(60):
        error_probs = sigmoid(-signed_X @ weights)
        hessian = cost * (
            signed_X.T * error_probs * (1 - error_probs)
        ) @ signed_X + np.diag(ridge)
        weights -= (
            np.linalg.solve(hessian, ridge * weights - cost * error_probs @ signed_X)
            / 2
        )
    return weights


def forest_importances(X: np.ndarray, y: np.ndarray, n_trees: int) -> np.ndarray:
    """Return normalised impurity-based feature importances from a recursively built random forest."""
    rng = np.random.default_rng(0)
    gains = np.zeros(X.shape[1])

    def weighted_impurity(rows: np.ndarray) -> float:
        return len(rows) * y[rows].var()

    def grow_tree(rows: np.ndarray) -> None:
        splits = []
        for n_sampled, feature in enumerate(
            rng.permutation(len(gains)) if weighted_impurity(rows) else []
        ):
            if splits and n_sampled >= int(len(gains) ** 0.5):
                break
            for threshold in np.unique(X[rows, feature])[:-1]:
                children = (
                    rows[X[rows, feature] <= threshold],
                    rows[X[rows, feature] > threshold],
                )
                splits.append(
                    (
                        weighted_impurity(rows) - sum(map(weighted_impurity, children)),
                        feature,
                        children,
                    )
                )
        if splits:
            gain, feature, children = max(splits, key=lambda split: split[0])
            gains[feature] += gain
            for child in children:
                grow_tree(child)

    for _ in range(n_trees):
        grow_tree(rng.integers(len(y), size=len(y)))
    return gains / gains.sum()
