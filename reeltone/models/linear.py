"""Linear classifiers trained to convergence: logistic regression, support vector machines, modified Huber.

Spark ML supports neither the squared hinge loss nor an L1 SVM, and it would run the hundreds of fits in a
grid search as separate sequences of jobs. Here, fits share passes over the data, even across matrices.
Each fit is first solved on a bounded sample, in parallel on the executors and warm-started from the
solutions for the next lower costs. Passes over the full data then take it to convergence (see
``proximal``). This takes about one pass if the sample contains every row, dozens otherwise, and hundreds
when there are fewer rows than columns and the cost is high.

Samples, gradients and per-fit state stay on the executors and in shared scratch space. The driver only
learns which fits are still active and receives the results extracted from the finished ones.
"""

import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from reeltone import storage
from reeltone.models.base import FoldScores, GridSearch, Model, TunedModel
from reeltone.models.blocks import (
    Block,
    ColumnSums,
    Fold,
    SparseOperator,
    batch_by_cost,
    sigmoid,
    training_mask,
    hash_uniform,
)
from reeltone.models.dataset import Dataset, combine_training_rows
from reeltone.models.passes import ExecutorReducer, Passes
from reeltone.models.proximal import Descent, Iterate, Problem, MatrixProfile
from reeltone.models.solvers import LOSSES, LossSums, newton, run_solvers_batched
from reeltone.sharing import Stored

# Maximum total number of weights across the fits that share a pass. A single fit may exceed it.
MAX_WEIGHTS_PER_PASS = 2**21
# Sample size per matrix, for warm starts and curvature estimates. Affects the number of passes, not the result.
SAMPLE_CELLS = 2**20
NEGLIGIBLE_WEIGHT = 1e-5

# Maximum number of fits, in order of increasing cost, solved on the sample as one regularisation path.
_FITS_PER_PATH = 10
_ROWS_PER_SAMPLED_ROW = 16
_SAMPLE_TASKS_PER_CORE = 4
_PROFILES_PER_TASK = 8


@dataclass(frozen=True)
class LinearModel(Model):
    """``weights`` holds the coefficients, then the intercept. ``objective`` is at most ``gap`` above its minimum."""

    weights: np.ndarray
    loss: str
    objective: float | None = None
    gap: float | None = None

    @property
    def selected_columns(self) -> np.ndarray:
        """Indices of the columns with a non-negligible weight."""
        return np.flatnonzero(np.abs(self.weights[:-1]) >= NEGLIGIBLE_WEIGHT)

    def score(self, block: Block) -> np.ndarray:
        return linear_scores(block, self.weights[:, None])[:, 0]

    def probability(self, scores: np.ndarray) -> np.ndarray | None:
        if self.loss == "modified_huber":
            return (np.clip(scores, -1, 1) + 1) / 2
        return sigmoid(scores) if self.loss == "logistic" else None


def linear_scores(block: Block, weights: np.ndarray) -> np.ndarray:
    """Score the block's rows against each column of ``weights``, whose last row holds the intercepts."""
    return block.times(weights[:-1]) + weights[-1]


def fits_per_pass(data: Dataset) -> int:
    return max(MAX_WEIGHTS_PER_PASS // (data.n_columns + 1), 1)


def _count_held_out(
    block: Block, state: tuple[np.ndarray, list[Fold]]
) -> tuple[np.ndarray, np.ndarray]:
    weights, held_out_folds = state
    is_held_out = ~training_mask(block.folds, len(block), held_out_folds)
    is_correct = (linear_scores(block, weights) > 0) == (block.signs[:, None] > 0)
    return (is_correct & is_held_out).sum(axis=0), is_held_out.sum(axis=0)


def score_linear_folds(
    data: Dataset, n_steps: int, k: int, batches: Iterable[dict[int, LinearModel]]
) -> FoldScores:
    """Evaluate batches of models, keyed by ``step * k + fold``, on their held-out folds without retaining them."""
    scores = FoldScores(np.zeros((n_steps, k), np.int64), np.zeros(k, np.int64))
    with data.training.kept():
        for models in batches:
            steps, folds = np.divmod(list(models), k)
            weights = np.column_stack(
                [model.weights for model in models.values()]
            ).astype(np.float32)
            counts = data.training.sum(
                _count_held_out, (weights, [(k, fold) for fold in folds])
            )
            scores.correct[steps, folds], scores.rows[folds] = counts
    return scores


def _loss_multiplier(
    strength: float, averaged: bool, data: Dataset, held_out: Fold
) -> float:
    """Return the multiplier for the summed loss. Folds are stratified by class, with the larger folds first."""
    if not averaged:
        return strength
    sizes = data.examples.class_sizes
    n_held_out = (
        sum(len(range(held_out[1], size, held_out[0])) for size in sizes)
        if held_out
        else 0
    )
    return 1 / (strength * max(sum(sizes) - n_held_out, 1))


@dataclass(frozen=True)
class LinearClassifier:
    """Minimises the ``penalty`` (``l1`` or ``l2``) plus ``strength`` times the summed ``loss``.

    If ``averaged``, it minimises the mean loss plus ``strength`` times the penalty instead. The loss is
    ``logistic``, ``squared_hinge`` or ``modified_huber``.
    """

    loss: str = "logistic"
    penalty: str = "l2"
    strength: float = 1.0
    averaged: bool = False

    @classmethod
    def selector(cls, cost: float) -> "LinearClassifier":
        """Create an L1 SVM for feature selection; a lower ``cost`` leaves fewer non-zero weights."""
        return cls("squared_hinge", "l1", cost)

    @classmethod
    def converged_sgd(cls, loss: str, strength: float = 0.0001) -> "LinearClassifier":
        """Create the classifier that SGD converges to, independent of row order and number of epochs."""
        return cls(loss, "l2", strength, averaged=True)

    def fit(self, data: Dataset) -> LinearModel:
        return fit_linear(data, [(self, None)])[0]

    def cross_validate(
        self, data: Dataset, strengths: Sequence[float], k: int
    ) -> FoldScores:
        with _open_fitter([data]) as fitter:
            return fitter.cross_validate([(GridSearch(self, strengths, k), data)])[0]


def fit_linear(
    data: Dataset, fits: Sequence[tuple[LinearClassifier, Fold]]
) -> list[LinearModel]:
    """Fit each classifier on the training rows outside its held-out fold, sharing passes over the data."""
    with _open_fitter([data]) as fitter:
        return fitter.fit(
            [fitter.problem(learner, data, fold) for learner, fold in fits]
        )


def fit_linear_together(
    fits: Sequence[tuple[LinearClassifier | GridSearch, Dataset]],
) -> list[Model]:
    """Cross-validate all grid search candidates in shared passes, then fit all final models in shared passes."""
    searches = {
        index: fit for index, fit in enumerate(fits) if isinstance(fit[0], GridSearch)
    }
    with _open_fitter(list({id(data): data for _, data in fits}.values())) as fitter:
        scores = dict(zip(searches, fitter.cross_validate(list(searches.values()))))
        best_fits = {
            i: (search.candidate(scores[i].best_step), data)
            for i, (search, data) in searches.items()
        }
        models = fitter.fit(
            [
                fitter.problem(*best_fits.get(index, fit))
                for index, fit in enumerate(fits)
            ]
        )
    return [
        TunedModel(m, fits[i][0].strengths, scores[i]) if i in scores else m
        for i, m in enumerate(models)
    ]


class _DesignMatrix:
    """A block's non-empty columns plus an intercept column of ones, supporting forward and transposed products."""

    def __init__(self, block: Block):
        rows = np.append(block.rows, np.arange(len(block), dtype=np.int32))
        values = np.append(block.values, np.ones(len(block)))
        columns = np.append(block.columns, np.full(len(block), block.n_columns))
        self.used, columns = np.unique(columns, return_inverse=True)
        self.signs = block.signs
        self.folds = block.folds
        self.width = block.n_columns + 1
        self.forward = SparseOperator(
            rows, columns.astype(np.int32), values, len(block)
        )
        self.backward = SparseOperator(columns, rows, values, len(self.used))


def _build_design_matrices(blocks: Sequence[Block]) -> list[_DesignMatrix]:
    return list(map(_DesignMatrix, blocks))


def _profile_sums(block: Block, cells_per_row: float) -> tuple[list[Block], ColumnSums]:
    """Return a random row sample within the block's cell budget, and the block's column sums and sums of squares."""
    shuffled = np.argsort(hash_uniform(block.row_ids))
    sampled = shuffled[
        np.cumsum(1 + np.diff(block.row_starts)[shuffled]) <= cells_per_row * len(block)
    ]
    used_columns, inverse = np.unique(block.columns, return_inverse=True)
    sums = np.array(
        [np.bincount(inverse, block.values**power) for power in (1, 2)], float
    )
    return [block.take(sampled)], ColumnSums.of(used_columns, sums, block.n_columns)


def _downsample(parts: list[Block], n_rows: int) -> Block:
    """Downsample an incomplete sample: a large one saves few passes and makes steps more expensive than passes."""
    sample = Block.stacked(parts)
    stride = (
        1
        if len(sample) == n_rows
        else _ROWS_PER_SAMPLED_ROW * len(sample) // n_rows + 1
    )
    return sample.take(np.arange(0, len(sample), stride))


def _loss_sums(
    design: _DesignMatrix, weights: np.ndarray, problems: Sequence[Problem]
) -> tuple:
    """Compute, for each model, the sums needed to build an ``Iterate`` from its weights."""
    scores = design.forward.times(
        np.ascontiguousarray(weights[:, design.used].T)
    ).T.copy()
    is_train = training_mask(
        design.folds, len(design.signs), [problem.left_out for problem in problems]
    ).T.copy()
    totals = np.empty((5, len(problems)))
    slopes = np.empty(scores.shape)
    class_masks = np.array([design.signs < 0, design.signs > 0])
    for i, problem in enumerate(problems):
        losses, slope, curvatures = (
            np.array(LOSSES[problem.loss](design.signs * scores[i])) * is_train[i]
        )
        duals, slopes[i] = -slope * (curvatures > 0), slope * design.signs
        dual_sq_sum = (duals * duals / np.where(curvatures > 0, curvatures, 1)).sum()
        totals[:, i] = (
            losses.sum(),
            curvatures.sum(),
            dual_sq_sum,
            *(duals * class_masks).sum(axis=1),
        )
    gradients = ColumnSums.of(
        design.used, design.backward.times(slopes.T.copy()).T, design.width
    )
    held_out = [
        (~is_train & ((scores > 0) == (design.signs > 0))).sum(axis=1),
        (~is_train).sum(axis=1),
    ]
    return gradients, *totals[:3], totals[3:].T, np.column_stack(held_out)


def _plan_regularisation_paths(
    problems: Sequence[Problem], longest: int
) -> list[dict[int, Problem]]:
    """Group problems that differ only in cost into paths of increasing cost, keyed by index, slowest path first."""
    paths = defaultdict(list)
    for index, problem in sorted(enumerate(problems), key=lambda pair: pair[1].cost):
        paths[problem._replace(cost=None)].append((index, problem))
    segments = (
        segment
        for path in paths.values()
        for segment in itertools.batched(path, longest)
    )
    return list(
        map(
            dict,
            sorted(
                segments,
                key=lambda segment: (not segment[-1][1].is_l1, -segment[-1][1].cost),
            ),
        )
    )


def _fit_on_sample(
    problems: dict[int, Problem], profiles: dict[int, MatrixProfile]
) -> Iterator[tuple[int, np.ndarray]]:
    """Solve each problem in a regularisation path on its matrix's sample, yielding ``(index, weights)``."""
    first = next(iter(problems.values()))
    sample = profiles[first.matrix].sample
    sample = sample.take(
        np.flatnonzero(training_mask(sample.folds, len(sample), [first.left_out]))
    )
    design = _DesignMatrix(sample)
    profile = MatrixProfile(
        sample, len(sample), *np.asarray(_profile_sums(sample, 0)[1])
    )
    path = []
    for index, problem in problems.items():
        descent, trial = Descent(problem), (
            _extrapolate_warm_start(path, problem) if path else np.zeros(design.width)
        )
        while trial is not None:
            sums = (
                np.asarray(part)[0] for part in _loss_sums(design, trial[None], [first])
            )
            descent = descent.after(Iterate(trial, *sums), profile)
            trial = descent.trial
        weights = descent.here.weights
        path = [*path[-1:], (problem.cost, weights)]
        yield index, weights


def _extrapolate_warm_start(
    path: Sequence[tuple[float, np.ndarray]], problem: Problem
) -> np.ndarray:
    """Extrapolate initial weights from one or two lower-cost solutions; the optimum is roughly linear in 1 / cost."""
    (prev_cost, prev), (cost, latest) = path[0], path[-1]
    if cost == prev_cost:
        return latest
    initial = latest + min(
        prev_cost * (problem.cost - cost) / (problem.cost * (cost - prev_cost)), 1
    ) * (latest - prev)
    if problem.is_l1:
        initial[:-1] *= initial[:-1] * latest[:-1] > 0
    return initial


def _key_by_matrix(matrix: int, sums: tuple) -> list[tuple[int, tuple]]:
    return [(matrix, sums)]


def _store_profile(
    sizes: Sequence[int], folder: str, matrix: int, found: tuple
) -> Stored:
    (sample, sums), size = found, sizes[matrix]
    return Stored.of(
        MatrixProfile(_downsample(sample, size), size, *np.asarray(sums)), folder
    )


class _FitState(NamedTuple):
    """State of an active fit: the next weights to evaluate and, after the first pass, its ``Descent``."""

    place: int
    problem: Problem
    trial: Stored
    descent: Stored | None = None


@dataclass(frozen=True)
class _LossEvaluator:
    """Computes the loss sums for several fits on one matrix, loading their weights once per task."""

    fits: Sequence[_FitState]

    @functools.cached_property
    def _weights(self) -> np.ndarray:
        return np.array([fit.trial.get() for fit in self.fits])

    def __call__(self, design: _DesignMatrix) -> tuple:
        return _loss_sums(design, self._weights, [fit.problem for fit in self.fits])


@dataclass(frozen=True)
class _FitUpdater:
    """Advances each fit one step and saves its state in ``folder``. A finished fit returns only ``keep``'s result."""

    fits: Sequence[_FitState]
    profiles: Sequence[Stored]
    keep: Callable[[Problem, Iterate, MatrixProfile], object]
    folder: str

    def run(self, passes: Passes) -> list:
        matrices = dict.fromkeys(fit.problem.matrix for fit in self.fits)
        evaluators = {
            matrix: _LossEvaluator([self.fits[key] for key in self._keys_on(matrix)])
            for matrix in matrices
        }
        return passes.sum_each(
            evaluators, ExecutorReducer(len(self.fits), self._by_fit, self._step)
        )

    def _keys_on(self, matrix: int) -> list[int]:
        return [
            key for key, fit in enumerate(self.fits) if fit.problem.matrix == matrix
        ]

    def _by_fit(self, matrix: int, sums: tuple) -> Iterable[tuple[int, tuple]]:
        gradients, *totals = sums
        if isinstance(gradients, ColumnSums):
            gradients = [replace(gradients, values=row) for row in gradients.values]
        return zip(self._keys_on(matrix), zip(gradients, *totals))

    @functools.cached_property
    def _read_profile(self) -> Callable[[Stored], MatrixProfile]:
        return functools.lru_cache(_PROFILES_PER_TASK)(Stored.get)

    def _step(self, key: int, sums: tuple) -> object:
        index, problem, trial, stored_descent = self.fits[key]
        profile = self._read_profile(self.profiles[problem.matrix])
        point = Iterate(trial.get(), *sums)
        descent = stored_descent.get() if stored_descent else Descent(problem)
        descent = descent.after(
            point._replace(gradient=np.asarray(point.gradient)), profile
        )
        if (weights := descent.trial) is None:
            return self.keep(problem, descent.here, profile)
        return _FitState(
            index,
            problem,
            Stored.of(weights, self.folder),
            Stored.of(descent, self.folder),
        )


def _build_model(
    problem: Problem, point: Iterate, profile: MatrixProfile
) -> LinearModel:
    gap = problem.gap(point, profile.squares)
    return LinearModel(
        point.weights, problem.loss, problem.objective(point), float(gap)
    )


def _get_held_out_counts(
    _problem: Problem, point: Iterate, _profile: MatrixProfile
) -> np.ndarray:
    return point.held_out


@contextmanager
def _open_fitter(datasets: Sequence[Dataset]) -> Iterator["_Fitter"]:
    rows = combine_training_rows(datasets)
    sizes = [data.examples.n_training for data in datasets]
    profilers = (
        functools.partial(_profile_sums, cells_per_row=SAMPLE_CELLS / max(size, 1))
        for size in sizes
    )
    with rows.kept(), storage.temporary_folder(datasets[0].spark, "profiles") as folder:
        reducer = ExecutorReducer(
            len(sizes), _key_by_matrix, functools.partial(_store_profile, sizes, folder)
        )
        with rows.passes() as passes:
            profiles = passes.sum_each(dict(enumerate(profilers)), reducer)
        with rows.passes(_build_design_matrices) as passes:
            yield _Fitter(passes, datasets, profiles)


class _Fitter:
    """Solves optimisation problems on a fixed set of datasets."""

    def __init__(
        self, passes: Passes, datasets: Sequence[Dataset], profiles: Sequence[Stored]
    ):
        self._passes = passes
        self._datasets = datasets
        self._profiles = profiles

    def problem(
        self, learner: LinearClassifier, data: Dataset, held_out: Fold = None
    ) -> Problem:
        cost = _loss_multiplier(learner.strength, learner.averaged, data, held_out)
        return Problem(
            learner.loss,
            learner.penalty,
            cost,
            held_out,
            list(map(id, self._datasets)).index(id(data)),
        )

    def fit(self, problems: Sequence[Problem]) -> list[LinearModel]:
        return self._solve(problems, _build_model)

    def cross_validate(
        self, searches: Sequence[tuple[GridSearch, Dataset]]
    ) -> list[FoldScores]:
        """Cross-validate each search. Every pass also scores the held-out rows, so fold models need not be kept."""
        problems = [
            self.problem(search.candidate(step), data, (search.k, fold))
            for search, data in searches
            for step, fold in np.ndindex(len(search.strengths), search.k)
        ]
        counts = iter(self._solve(problems, _get_held_out_counts))
        grids = (
            np.array(
                [[next(counts) for _ in range(search.k)] for _ in search.strengths]
            )
            for search, _ in searches
        )
        return [FoldScores(grid[:, :, 0], grid[0, :, 1]) for grid in grids]

    def _solve(
        self,
        problems: Sequence[Problem],
        extract: Callable[[Problem, Iterate, MatrixProfile], object],
    ) -> list:
        """Solve the problems in batches and return ``extract(problem, optimum, profile)`` for each."""
        results = {}
        max_fits = min(map(fits_per_pass, self._datasets))
        max_path_length = min(_FITS_PER_PATH, max_fits)
        paths = _plan_regularisation_paths(problems, max_path_length)
        for batch in batch_by_cost(
            np.array(paths),
            np.array(list(map(len, paths))),
            max_fits - max_path_length + 1,
        ):
            results.update(self._solve_wave(list(batch), extract))
        return [results[index] for index in range(len(problems))]

    def _solve_wave(
        self, paths: list[dict[int, Problem]], extract: Callable
    ) -> dict[int, object]:
        """Solve one batch of paths. Each pass writes fit state to a new folder, then deletes the previous one."""
        spark, results = self._passes.spark, {}
        with ExitStack() as stack:
            fits = self._start(
                paths, stack.enter_context(storage.temporary_folder(spark, "fits"))
            )
            while fits:
                with stack.pop_all():
                    folder = stack.enter_context(
                        storage.temporary_folder(spark, "fits")
                    )
                    updated = _FitUpdater(fits, self._profiles, extract, folder).run(
                        self._passes
                    )
                results.update(zip((fit.place for fit in fits), updated))
                fits = [fit for fit in updated if isinstance(fit, _FitState)]
        return results

    def _start(self, paths: list[dict[int, Problem]], folder: str) -> list[_FitState]:
        """Initialise each fit with its solution on the sample, computed on the executors."""
        sc = self._passes.spark.sparkContext
        profiles = self._profiles
        n_tasks = min(len(paths), _SAMPLE_TASKS_PER_CORE * sc.defaultParallelism)

        def fit_paths(task_paths: list[dict[int, Problem]]) -> Iterator[_FitState]:
            for path in task_paths:
                matrix = next(iter(path.values())).matrix
                for index, weights in _fit_on_sample(
                    path, {matrix: profiles[matrix].get()}
                ):
                    yield _FitState(index, path[index], Stored.of(weights, folder))

        return (
            sc.parallelize([paths[task::n_tasks] for task in range(n_tasks)], n_tasks)
            .flatMap(fit_paths)
            .collect()
        )


@dataclass(frozen=True)
class DenseClassifier:
    """An L2 ``LinearClassifier`` for a few dozen unscaled features, optionally restricted to ``columns``."""

    strength: float = 1.0
    columns: tuple[int, ...] | None = None
    loss: str = "logistic"
    averaged: bool = False

    def fit(self, data: Dataset) -> LinearModel:
        return fit_dense(data, [(self, None)])[0]

    def cross_validate(
        self, data: Dataset, strengths: Sequence[float], k: int
    ) -> FoldScores:
        fits = [
            (replace(self, strength=strength), (k, fold))
            for strength in strengths
            for fold in range(k)
        ]
        return score_linear_folds(
            data, len(strengths), k, [dict(enumerate(fit_dense(data, fits)))]
        )


def _newton_sums(block: Block, state: list[tuple[np.ndarray, np.ndarray, str, Fold]]):
    inputs = (
        np.column_stack([block.dense(), np.ones(len(block))]) * block.signs[:, None]
    )
    train_masks = training_mask(block.folds, len(block), [fold for *_, fold in state])
    sums = []
    for (weights, columns, loss, _), is_train in zip(state, train_masks.T):
        features = inputs[:, columns]
        losses, slopes, curvatures = (
            np.array(LOSSES[loss](features @ weights)) * is_train
        )
        sums += [losses.sum(), slopes @ features, (features.T * curvatures) @ features]
    return tuple(sums)


def fit_dense(
    data: Dataset, fits: Sequence[tuple[DenseClassifier, Fold]]
) -> list[LinearModel]:
    """Fit dense classifiers like ``fit_linear``, but using Newton's method."""
    intercept = data.n_columns
    fit_columns = [
        np.array(
            [*(range(intercept) if clf.columns is None else clf.columns), intercept]
        )
        for clf, _ in fits
    ]
    costs = [
        _loss_multiplier(learner.strength, learner.averaged, data, fold)
        for learner, fold in fits
    ]
    with data.training.passes() as passes:

        def evaluate(indices: list[int], points: list[np.ndarray]) -> list[LossSums]:
            state = [
                (point, fit_columns[i], fits[i][0].loss, fits[i][1])
                for i, point in zip(indices, points)
            ]
            return [
                LossSums(*sums)
                for sums in itertools.batched(passes.sum(_newton_sums, state), 3)
            ]

        solutions = run_solvers_batched(
            [newton(len(cols), cost) for cols, cost in zip(fit_columns, costs)],
            evaluate,
        )
    return [
        LinearModel(
            np.bincount(cols, solution.weights, intercept + 1),
            learner.loss,
            solution.objective,
        )
        for cols, solution, (learner, _) in zip(fit_columns, solutions, fits)
    ]
