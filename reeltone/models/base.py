"""Shared classifier interfaces: fitting, scoring, cross-validation and grid search."""

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from reeltone.models.blocks import Block, sigmoid
from reeltone.models.dataset import Dataset


class Model:
    """A fitted classifier; a positive score predicts class 1.

    Models sent to the executors implement ``score``. Those that set ``needs_join`` are stored in the Parquet folder
    ``table`` and implement ``scores_by_join``. Those that set ``reads_table`` read it per block, so get large blocks.
    """

    needs_join = False
    reads_table = False

    def score(self, block: Block) -> np.ndarray:
        raise NotImplementedError

    def scores_by_join(self, data: Dataset) -> DataFrame:
        """Return ``row_id, split_name, label`` and the log odds as ``score``."""
        raise NotImplementedError

    @property
    def fitted(self) -> "Model":
        """The underlying model, without tuning results."""
        return self

    def probability(self, scores: np.ndarray) -> np.ndarray | None:
        """Return the probability of class 1, or None if unsupported. By default, scores are treated as log odds."""
        return sigmoid(scores)


class Learner(Protocol):
    def fit(self, data: Dataset) -> Model:
        """Fit a model on the dataset's training rows."""


@dataclass(frozen=True)
class FoldScores:
    """Cross-validation results: ``correct[step, fold]`` correct predictions out of ``rows[fold]`` held-out rows."""

    correct: np.ndarray
    rows: np.ndarray

    def pooled_accuracy(self, step: int) -> float | None:
        """Return the accuracy over all training rows, pooled across folds."""
        return (
            float(self.correct[step].sum() / self.rows.sum())
            if self.rows.any()
            else None
        )

    def mean_accuracy(self, step: int = 0) -> float | None:
        """Return the unweighted mean accuracy of the non-empty folds."""
        non_empty = self.rows > 0
        return (
            float(np.mean(self.correct[step, non_empty] / self.rows[non_empty]))
            if non_empty.any()
            else None
        )

    @property
    def best_step(self) -> int:
        """The first grid step with the most correct predictions."""
        return int(np.argmax(self.correct.sum(axis=1)))


class TunableLearner(Learner, Protocol):
    """A learner dataclass whose ``strength`` field is its regularisation strength.

    Learners that can reuse cross-validation work when refitting also implement ``tune(data, strengths, k)``.
    """

    strength: float

    def cross_validate(
        self, data: Dataset, strengths: Sequence[float], k: int
    ) -> FoldScores:
        """Run k-fold cross-validation for every strength, sharing passes over the data."""


def score_folds(
    data: Dataset, k: int, score_held_out: Callable[[Block, int], np.ndarray]
) -> FoldScores:
    """Count correct predictions per fold. ``score_held_out(block, fold)`` returns one score column per grid step."""

    def count_correct(block: Block, score: Callable) -> tuple[np.ndarray, np.ndarray]:
        parts = [
            block.take(np.flatnonzero(block.folds[k] == fold)) for fold in range(k)
        ]
        correct = [
            ((score(part, fold) > 0) == (part.signs[:, None] > 0)).sum(axis=0)
            for fold, part in enumerate(parts)
        ]
        return np.column_stack(correct), np.array([len(part) for part in parts])

    return FoldScores(*data.training.sum(count_correct, score_held_out))


@dataclass(frozen=True)
class TunedModel(Model):
    """Grid search result: the model refitted with the best strength, and the scores for every strength."""

    model: Model
    strengths: Sequence[float]
    folds: FoldScores

    @property
    def strength(self) -> float:
        return self.strengths[self.folds.best_step]

    @property
    def cv_accuracy(self) -> float | None:
        return self.folds.pooled_accuracy(self.folds.best_step)

    @property
    def fitted(self) -> Model:
        return self.model


@dataclass(frozen=True)
class GridSearch:
    """Choose a learner's strength by k-fold accuracy, then refit it on all training rows."""

    learner: TunableLearner
    strengths: Sequence[float]
    k: int = 3

    def candidate(self, step: int) -> TunableLearner:
        return dataclasses.replace(self.learner, strength=self.strengths[step])

    def fit(self, data: Dataset) -> TunedModel:
        if hasattr(self.learner, "tune"):
            return self.learner.tune(data, self.strengths, self.k)
        with data.training.kept():
            fold_scores = self.learner.cross_validate(data, self.strengths, self.k)
            return TunedModel(
                self.candidate(fold_scores.best_step).fit(data),
                self.strengths,
                fold_scores,
            )


def log_grid(start: float, stop: float, count: int) -> tuple[float, ...]:
    return tuple(np.geomspace(start, stop, count).tolist())


def linear_grid(start: float, stop: float, count: int) -> tuple[float, ...]:
    return tuple(np.linspace(start, stop, count).tolist())
