"""Boosted decision stumps with exact split finding: real AdaBoost and gradient boosting.

Each block is stored sorted by column and value, along with its rows' running margins. In each pass, a block
finds its best local split per column, and the sum over blocks gives an upper bound on the column's true gain.
Only columns whose bound could beat the best split are refined (see ``cuts``). These change little between stumps,
so they are refined speculatively in the same pass, and extra passes are needed only for unresolved splits.
An executor task evaluates each pass's bounds and histograms, so the driver receives only viable candidate splits.
"""

import functools
from collections import Counter
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reeltone.models.base import Model
from reeltone.models.blocks import (
    Block,
    ColumnSums,
    SortedColumns,
    run_lengths,
    run_starts,
    sigmoid,
)
from reeltone.models.cuts import (
    ROUNDING_TOLERANCE,
    Cuts,
    Histogram,
    gain,
    refine_splits,
)
from reeltone.models.dataset import Dataset, combine_training_rows
from reeltone.models.passes import ExecutorReducer, Passes
from reeltone.models.solvers import run_solvers_batched

# Once this many stumps are pending, they are added to the stored margins so later passes need not reapply them.
STUMPS_PER_UPDATE = 32
# Number of columns refined before their bounds are known, and the limit on unresolved splits per extra pass.
WATCHED_COLUMNS = 24
CUTS_PER_PASS = 2**10
# Columns with at most this many cells skip coarse binning and get one bin per distinct value.
LISTED_CELLS = 2**12

# Larger blocks give tighter bounds.
_ROWS_PER_BLOCK = 2**15
# Batch size in cells for computing a block's gains, which takes about 50 bytes per cell.
_CELLS_PER_STEP = 2**15


class DecisionStump(NamedTuple):
    """Adds ``lift`` to the log odds of rows on the opposite side of the split ``value <= cut`` from zero."""

    column: int
    cut: float
    lift: float


@dataclass(frozen=True)
class StumpsModel(Model):
    """An ensemble of decision stumps. ``base`` is the log odds of an all-zero row."""

    base: float
    stumps: Sequence[DecisionStump] = ()

    def score(self, block: Block) -> np.ndarray:
        return self.base + _Margins.of(block).after(self.stumps).lifts


class _Margins(NamedTuple):
    """A column-sorted block with each row's total contribution from the stumps applied so far."""

    cells: SortedColumns
    signs: np.ndarray
    lifts: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Margins":
        return cls(block.by_column, block.signs, np.zeros(len(block)))

    def after(self, stumps: Sequence[DecisionStump]) -> "_Margins":
        if not stumps:
            return self
        columns, thresholds, lifts = map(np.array, zip(*stumps))
        stump_ids, cells = self.cells.cells_in(columns)
        deltas = lifts[stump_ids] * (
            (self.cells.values[cells] > thresholds[stump_ids])
            == (thresholds[stump_ids] >= 0)
        )
        return self._replace(
            lifts=self.lifts
            + np.bincount(self.cells.rows[cells], deltas, len(self.lifts))
        )


class _HistogramRequest(NamedTuple):
    """A request for one pass: a histogram of the unresolved splits in ``asked``, and optionally all column bounds."""

    model: StumpsModel
    asked: Cuts
    shifts: np.ndarray
    wants_bounds: bool


@dataclass(frozen=True)
class _BaseBoosting:
    """The shared boosting loop. Subclasses define the row weights and leaf values."""

    n_stumps: int

    _N_SUMS = 2

    def _initial_odds(self, class_sizes: tuple[int, int]) -> float:
        raise NotImplementedError

    def _weigh(self, log_odds: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Return each row's contribution to the split statistics described in ``cuts``."""
        raise NotImplementedError

    def _leaf(self, sums: np.ndarray, mean_weight: float) -> float:
        raise NotImplementedError

    def fit(self, dataset: Dataset) -> StumpsModel:
        return boost_together([(self, dataset)])[0]

    def _boost(
        self, class_sizes: tuple[int, int], n_cells: np.ndarray
    ) -> Generator[_HistogramRequest, tuple, StumpsModel]:
        if not all(class_sizes):
            return StumpsModel(
                float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))
            )
        model = StumpsModel(self._initial_odds(class_sizes))
        top_columns = _top_positive_indices(n_cells, WATCHED_COLUMNS)
        while len(model.stumps) < self.n_stumps:
            split, totals, top_columns = yield from self._best_cut(
                model, top_columns, n_cells
            )
            if not len(split.nodes):
                break
            mean_weight = totals.sum() / sum(class_sizes)
            left, right = (
                self._leaf(sums[:, 0], mean_weight)
                for sums in (split.left, totals - split.left)
            )
            default_leaf, other_leaf = (
                (left, right) if split.at[0] >= 0 else (right, left)
            )
            stump = DecisionStump(
                int(split.columns[0]), float(split.at[0]), other_leaf - default_leaf
            )
            model = StumpsModel(model.base + default_leaf, (*model.stumps, stump))
        return model

    def _best_cut(
        self, model: StumpsModel, top_columns: np.ndarray, n_cells: np.ndarray
    ) -> Generator:
        """Return the best split (if any has positive gain), the totals over all rows, and the columns to refine next.

        Ties are broken by lowest column index, then lowest threshold.
        """
        pending = self._anywhere_in(top_columns)
        splits = self._anywhere_in(top_columns[:0])
        next_columns = None
        while next_columns is None or len(pending.nodes):
            shifts = pending.shifts() * (n_cells[pending.columns] > LISTED_CELLS)
            totals, new_splits, top_by_bound = yield _HistogramRequest(
                model, pending, shifts, next_columns is None
            )
            next_columns = top_by_bound if next_columns is None else next_columns
            splits = _filter_candidate_splits(Cuts.joined([splits, new_splits]), totals)
            selected = _top_positive_indices(
                splits.gains * splits.is_open, CUTS_PER_PASS
            )
            pending = splits.take(selected)
            splits = splits.take(np.delete(np.arange(len(splits.nodes)), selected))
        return (
            splits.take(np.lexsort((splits.at, splits.columns))[:1]),
            totals,
            next_columns,
        )

    def _anywhere_in(self, columns: np.ndarray) -> Cuts:
        return Cuts.anywhere_in(0 * columns, columns, self._N_SUMS)

    def _judge(
        self, pending: Cuts, has_cells: np.ndarray, sums: tuple
    ) -> tuple[np.ndarray, Cuts, np.ndarray | None]:
        """Return the totals, viable splits and columns with the highest bounds from the aggregated block results."""
        totals, histogram, *bound_terms = sums
        refined = refine_splits(
            pending.take(np.unique(histogram.groups)), histogram, totals
        )
        if not bound_terms:
            return totals, _filter_candidate_splits(refined, totals), None
        bounds = (
            np.asarray(bound_terms[0])
            + max(bound_terms[1] - _single_leaf_score(totals), 0)
        ) * has_cells
        candidates = np.flatnonzero(
            bounds
            >= refined.gains[~refined.is_open].max(initial=0) - _gain_tolerance(totals)
        )
        candidates = np.setdiff1d(candidates, pending.columns)
        splits = Cuts.joined(
            [self._anywhere_in(candidates)._replace(gains=bounds[candidates]), refined]
        )
        return (
            totals,
            _filter_candidate_splits(splits, totals),
            _top_positive_indices(bounds, WATCHED_COLUMNS),
        )

    def _answer(
        self, block: _Margins, question: _HistogramRequest, n_columns: int
    ) -> tuple:
        cells, (model, pending, shifts, include_bounds) = block.cells, question
        weights = self._weigh(model.base + block.after(model.stumps).lifts, block.signs)
        totals = weights.sum(axis=1, keepdims=True)
        histogram = Histogram.merge(
            Histogram.of_cells(
                groups,
                cells.values[batch],
                weights[:, cells.rows[batch]],
                shifts[groups],
            )
            for groups, batch in cells.cells_between(
                pending.columns, pending.lows, pending.highs
            )
        )
        if not include_bounds:
            return totals, histogram
        local_gains = ColumnSums.of(
            cells.used[:-1], _best_gains(cells, weights, totals), n_columns
        )
        return totals, histogram, local_gains, _single_leaf_score(totals)


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of up to ``count`` of the largest positive values."""
    indices = np.flatnonzero(values > 0)
    return (
        indices
        if len(indices) <= count
        else indices[np.argpartition(-values[indices], count)[:count]]
    )


def _gain_tolerance(totals: np.ndarray) -> float:
    return ROUNDING_TOLERANCE * totals[:2].sum() ** 2 / totals.sum()


def _filter_candidate_splits(cuts: Cuts, totals: np.ndarray) -> Cuts:
    tolerance = _gain_tolerance(totals)
    return cuts.take(
        cuts.gains
        > max(cuts.gains[~cuts.is_open].max(initial=0) - tolerance, tolerance)
    )


def _single_leaf_score(totals: np.ndarray) -> float:
    return float((totals[1, 0] - totals[0, 0]) ** 2 / (totals.sum() or 1))


def _best_gains(
    cells: SortedColumns, weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each column's best gain from splitting a cell and those farther from 0 off the rest of the block."""
    weight = weights.sum(axis=0)
    total = totals.sum() or 1
    # Pack each row's centered class difference and weight fraction into a complex number to sum both at once.
    stats = weights[1] - weights[0] + weight / total * (totals[0] - totals[1] + 1j)
    gains = (
        np.maximum.reduceat(
            _compute_gains(
                stats.take(cells.rows[batch]),
                cells.columns[batch],
                cells.values[batch] > 0,
            ),
            starts,
        )
        for batch, starts in cells.in_runs(_CELLS_PER_STEP)
    )
    return np.concatenate([[], *gains]) / total


def _compute_gains(
    stats: np.ndarray, columns: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Compute the unscaled gain per cell for a batch of whole columns, overwriting the row statistics in ``stats``."""
    starts = run_starts(columns, is_positive)
    lengths = run_lengths(starts, len(stats))
    last_indices = starts + lengths - 1
    is_positive = is_positive[starts]
    end_sums = np.cumsum(stats, out=stats)[last_indices]
    start_sums = np.append(0, end_sums)[:-1]
    stats -= np.where(is_positive, end_sums, start_sums).repeat(lengths)
    stats[last_indices] = end_sums - start_sums
    fractions = np.abs(stats.imag)
    fractions *= 1 - fractions
    gains = np.square(stats.real)
    gains /= np.maximum(fractions, ROUNDING_TOLERANCE, out=fractions)
    return gains


def boost_together(fits: Sequence[tuple[_BaseBoosting, Dataset]]) -> list[StumpsModel]:
    """Fit each learner on its dataset, sharing each pass over the data between all learners."""
    fit_specs = [
        (learner, dataset.examples.class_sizes, dataset.n_columns)
        for learner, dataset in fits
    ]
    with combine_training_rows(
        [dataset for _, dataset in fits], _ROWS_PER_BLOCK
    ).passes(_by_column) as passes:
        return passes.drive(functools.partial(_fit_boosters, *zip(*fit_specs)))


def _fit_boosters(
    learners: Sequence[_BaseBoosting],
    class_sizes: Sequence,
    widths: Sequence[int],
    passes: Passes,
) -> list:
    n_applied = Counter()

    def run_pass(places: list[int], requests: list[_HistogramRequest]) -> list[tuple]:
        new_stumps = {
            i: request.model.stumps[n_applied[i] :]
            for i, request in zip(places, requests)
        }
        steps = {}
        if max(map(len, new_stumps.values())) >= STUMPS_PER_UPDATE:
            passes.advance(_apply_stumps, new_stumps)
            n_applied.update({i: len(stumps) for i, stumps in new_stumps.items()})
        for i, request in zip(places, requests):
            incremental = request._replace(
                model=StumpsModel(
                    request.model.base, request.model.stumps[n_applied[i] :]
                )
            )
            steps[i] = functools.partial(
                learners[i]._answer, question=incremental, n_columns=widths[i]
            )
        evaluators = [
            functools.partial(learners[i]._judge, request.asked, n_cells[i] > 0)
            for i, request in zip(places, requests)
        ]
        key_by_fit = functools.partial(_by_fit, places)
        finalize = functools.partial(_apply_evaluator, evaluators)
        return passes.sum_each(
            steps, ExecutorReducer(len(places), key_by_fit, finalize)
        )

    counts = passes.sum_each(
        {
            i: functools.partial(_count_cells, n_columns=width)
            for i, width in enumerate(widths)
        }
    )
    n_cells = [np.asarray(fit_counts) for (fit_counts,) in counts]
    return run_solvers_batched(
        [
            learner._boost(*args)
            for learner, *args in zip(learners, class_sizes, n_cells)
        ],
        run_pass,
    )


def _by_fit(places: list[int], place: int, sums: tuple) -> list[tuple[int, tuple]]:
    return [(places.index(place), sums)]


def _apply_evaluator(
    judges: Sequence[Callable[[tuple], tuple]], key: int, sums: tuple
) -> tuple:
    return judges[key](sums)


def _by_column(blocks: Sequence[Block]) -> list[_Margins]:
    return list(map(_Margins.of, blocks))


def _apply_stumps(
    blocks: Sequence[_Margins], stumps: dict[int, Sequence[DecisionStump]]
) -> list[_Margins]:
    return [block.after(stumps.get(i, ())) for i, block in enumerate(blocks)]


def _count_cells(block: _Margins, n_columns: int) -> tuple[ColumnSums]:
    return (
        ColumnSums.of(
            block.cells.used[:-1], np.diff(block.cells.starts[:-1]), n_columns
        ),
    )


@dataclass(frozen=True)
class AdaBoost(_BaseBoosting):
    """Real AdaBoost (Schapire and Singer, 1999). Splits minimise weighted Gini impurity, and leaf odds
    are smoothed by adding half the mean row weight to each class.
    """

    def _initial_odds(self, class_sizes: tuple[int, int]) -> float:
        return 0.0

    def _weigh(self, log_odds: np.ndarray, signs: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(-signs * log_odds / 2, -60, 60)) * [signs < 0, signs > 0]

    def _leaf(self, sums: np.ndarray, mean_weight: float) -> float:
        negative, positive = np.maximum(sums, 0) + mean_weight / 2
        return float(np.log(positive / negative))


@dataclass(frozen=True)
class GradientBoosting(_BaseBoosting):
    """Gradient boosting on the logistic loss, using Newton steps with shrinkage (Friedman, 2001).

    A row's total weight is its Hessian. Its gradient is assigned to its class, scaled down to fit within that weight.
    """

    learning_rate: float = 0.1

    _N_SUMS = 3
    _MAX_MARGIN = 20
    _PULL_SCALE = 1 / (1 + np.exp(_MAX_MARGIN))

    def _initial_odds(self, class_sizes: tuple[int, int]) -> float:
        return float(np.log(class_sizes[1] / class_sizes[0]))

    def _weigh(self, log_odds: np.ndarray, signs: np.ndarray) -> np.ndarray:
        margins = np.clip(signs * log_odds, -self._MAX_MARGIN, self._MAX_MARGIN)
        factors = (
            self._PULL_SCALE * (signs < 0),
            self._PULL_SCALE * (signs > 0),
            sigmoid(margins) - self._PULL_SCALE,
        )
        return sigmoid(-margins) * np.maximum(factors, 0)

    def _leaf(self, sums: np.ndarray, mean_weight: float) -> float:
        negative_gradient = (sums[1] - sums[0]) / self._PULL_SCALE
        return float(
            self.learning_rate
            * negative_gradient
            / (max(sums.sum(), 0) + 1e-3 * mean_weight)
        )
