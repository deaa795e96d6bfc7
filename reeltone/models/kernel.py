"""A Gaussian-kernel support vector machine (SVM) trained on features selected by an L1-regularised SVM.

An exact kernel SVM compares all pairs of rows. Instead, each row is mapped to features whose inner
products approximate the kernel, and a linear SVM is fitted on those. The kernel's linear term, which
dominates for short sparse rows, is computed exactly. Random Fourier features (Rahimi and Recht, NIPS
2007) approximate the remainder.
"""

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reeltone.models.base import FoldScores, Model, score_folds
from reeltone.models.blocks import Block, Fold, SparseOperator, training_mask
from reeltone.models.dataset import Dataset
from reeltone.models.linear import LinearClassifier, fit_linear
from reeltone.models.solvers import LossSums, quasi_newton, run_solvers_batched

# At any distance, the expected absolute error of the kernel is below 0.57 / sqrt(frequencies) = 0.045.
N_FREQUENCIES = 160

# The hinge loss is smoothed for margins within this distance of 1.
_CORNER = 0.02


class KernelRows:
    """A block's feature map for the kernel exp(-squared distance / k) over k sorted ``columns``.

    Weight layout: k for the linear term, two per frequency for the Fourier features (``waves``), then the intercept.
    """

    def __init__(self, block: Block, columns: np.ndarray):
        is_selected = np.isin(block.columns, columns)
        self._k = len(columns)
        rows = block.rows[is_selected]
        col_indices = np.searchsorted(columns, block.columns[is_selected])
        values = (block.values[is_selected] * (2 / max(self._k, 1)) ** 0.5).astype(
            np.float32
        )
        self._forward = SparseOperator(rows, col_indices, values, len(block))
        self._backward = SparseOperator(col_indices, rows, values, self._k)
        self._damping = np.exp(-self._forward.squared_lengths() / 2).astype(np.float32)

    def waves(self) -> np.ndarray:
        """Return the Fourier features minus their linear term and their value at zero, which the intercept absorbs.

        They are dense, so they are computed on demand and never cached.
        """
        angles = self._forward.times(
            np.random.default_rng(0).standard_normal(
                (self._k, N_FREQUENCIES), np.float32
            )
        )
        return (
            np.hstack(
                [np.cos(angles) - 1, np.sin(angles) - self._damping[:, None] * angles]
            )
            / N_FREQUENCIES**0.5
        )

    def scores(self, fourier: np.ndarray, weights: np.ndarray) -> np.ndarray:
        linear = self._damping * self._forward.times(weights[: self._k, None])[:, 0]
        return linear + np.einsum("ij,j", fourier, weights[self._k : -1]) + weights[-1]

    def gradient(self, fourier: np.ndarray, score_grads: np.ndarray) -> np.ndarray:
        linear = self._backward.times((self._damping * score_grads)[:, None])[:, 0]
        return np.concatenate(
            [linear, score_grads.astype(np.float32) @ fourier, [score_grads.sum()]]
        )

    def squares(self, fourier: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self._backward.squared_lengths(),
                np.einsum("ij,ij->j", fourier, fourier),
                [len(fourier)],
            ]
        )


@dataclass(frozen=True)
class KernelModel(Model):
    columns: np.ndarray
    weights: np.ndarray

    def score(self, block: Block) -> np.ndarray:
        rows = KernelRows(block, self.columns)
        return rows.scores(rows.waves(), self.weights)

    def probability(self, scores: np.ndarray) -> None:
        return None


class _KernelBlock(NamedTuple):
    """A block's rows, restricted to each model's selected columns."""

    signs: np.ndarray
    folds: dict[int, np.ndarray]
    rows: list[KernelRows]


def _compute_class_balance(
    block: _KernelBlock, left_out: list[Fold]
) -> tuple[np.ndarray, np.ndarray]:
    is_training = training_mask(block.folds, len(block.signs), left_out)
    return block.signs @ is_training, is_training.sum(axis=0)


def _hinge_sums(
    block: _KernelBlock, state: list[tuple[int, Fold, np.ndarray]]
) -> tuple:
    """Return the three ``LossSums`` components for each model as one flat tuple."""
    sums = []
    for model_idx, fold, weights in state:
        rows = block.rows[model_idx]
        fourier = rows.waves()
        margins = block.signs * rows.scores(fourier, weights)
        violations = (1 + _CORNER - margins) * training_mask(
            block.folds, len(margins), [fold]
        )[:, 0]
        slopes = np.clip(violations / (2 * _CORNER), 0, 1)
        loss = np.sum(slopes * (violations - slopes * _CORNER))
        sums += [
            loss,
            rows.gradient(fourier, -block.signs * slopes),
            rows.squares(fourier),
        ]
    return tuple(sums)


def fit_kernel_machines(
    data: Dataset, specs: Sequence[tuple[np.ndarray, Fold]], cost: float = 1.0
) -> list[KernelModel]:
    """Fit a hinge-loss SVM for each (columns, held-out fold) pair, sharing passes over the training data."""
    nonempty_models = [
        model_idx for model_idx, (columns, _) in enumerate(specs) if len(columns)
    ]
    left_out = [fold for _, fold in specs]

    def to_kernel_block(block: Block) -> _KernelBlock:
        return _KernelBlock(
            block.signs,
            block.folds,
            [KernelRows(block, columns) for columns, _ in specs],
        )

    with data.training.passes(to_kernel_block) as passes:

        def evaluate(
            solver_indices: list[int], points: list[np.ndarray]
        ) -> list[LossSums]:
            state = [
                (nonempty_models[i], left_out[nonempty_models[i]], point)
                for i, point in zip(solver_indices, points)
            ]
            return [
                LossSums(*sums)
                for sums in itertools.batched(passes.sum(_hinge_sums, state), 3)
            ]

        # A model with no columns predicts a constant score: the fraction of class 1 minus 0.5.
        sign_sums, n_rows = passes.sum(_compute_class_balance, left_out)
        weights = [
            np.append(np.zeros(2 * N_FREQUENCIES), intercept)
            for intercept in sign_sums / np.maximum(2 * n_rows, 1)
        ]
        sizes = [
            len(specs[model_idx][0]) + 2 * N_FREQUENCIES + 1
            for model_idx in nonempty_models
        ]
        solutions = run_solvers_batched(
            [quasi_newton(size, cost) for size in sizes], evaluate
        )
    for model_idx, solution in zip(nonempty_models, solutions):
        weights[model_idx] = solution.weights
    return [
        KernelModel(columns, model_weights)
        for (columns, _), model_weights in zip(specs, weights)
    ]


def _score_held_out(
    models: Sequence[Sequence[KernelModel]], block: Block, fold: int
) -> np.ndarray:
    return np.column_stack([fold_models[fold].score(block) for fold_models in models])


def select_and_fit(
    data: Dataset, selection_costs: Sequence[float], k: int
) -> tuple[list[KernelModel], FoldScores]:
    """Return one SVM per L1 selection cost and their k-fold scores, repeating feature selection for each fold."""
    folds = [*((k, fold) for fold in range(k)), None]
    selectors = [
        (LinearClassifier.selector(cost), fold)
        for cost in selection_costs
        for fold in folds
    ]
    with data.training.kept():
        selected = [model.selected_columns for model in fit_linear(data, selectors)]
        fitted = fit_kernel_machines(data, list(zip(selected, itertools.cycle(folds))))
        models = list(itertools.batched(fitted, len(folds)))
        scores = score_folds(data, k, functools.partial(_score_held_out, models))
    return [fold_models[-1] for fold_models in models], scores
