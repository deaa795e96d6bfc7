"""A proximal Newton method for sparse linear classifiers, with the duality gap as its stopping criterion.

The loss and its gradient are exact sums over all rows. Each step minimises the penalty plus a quadratic
model of the loss over a working set: the nonzero weights, and the zero weights whose full gradient violates
the optimality conditions. That takes hundreds of Hessian-vector products, but no pass over the data. The
Hessian is estimated from a sample of bounded size (Byrd et al., 2011), from the column variances where the
sample has too few nonzeros, and from recent steps. A poor estimate costs extra passes, never accuracy.

The last weight is the intercept and is not penalised.
"""

import functools
import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reeltone.models.blocks import Block, Fold, run_lengths, run_starts, training_mask
from reeltone.models.solvers import (
    LOSSES,
    BACKTRACK_FACTOR,
    SUFFICIENT_DECREASE,
    TOLERANCE,
    dot,
    is_negligible,
)

_HISTORY_SIZE = 8
# The inner solver stops at this relative residual, or when its last quarter of iterations adds this small a share.
_STEP_ACCURACY = 0.1
_LATE_GAIN = 0.2
# Number of sampled nonzeros at which the sample gets half the weight in a column's curvature estimate.
_TRUSTED_CELLS = 20


class Iterate(NamedTuple):
    """``weights`` and the loss statistics aggregated for them in one pass.

    Over the rows whose loss has a nonzero second derivative, ``pulls`` sums the first derivatives by class and
    ``give`` sums the squared first derivatives divided by the second. ``held_out`` holds the correctly predicted
    and total row counts of the held-out fold.
    """

    weights: np.ndarray
    gradient: np.ndarray
    loss: float
    curvature: float
    give: float
    pulls: np.ndarray
    held_out: np.ndarray


@dataclass(frozen=True)
class MatrixProfile:
    """A ``sample`` of a matrix's ``n_rows`` training rows, with column sums and sums of squares over all of them."""

    sample: Block
    n_rows: int
    sums: np.ndarray
    squares: np.ndarray

    @property
    def share(self) -> float:
        return len(self.sample) / self.n_rows if self.n_rows else 1.0

    @functools.cached_property
    def moments(self) -> np.ndarray:
        """Means and variances of the columns and the intercept, with variances shrunk towards a typical value."""
        means, mean_squares = (
            values / max(self.n_rows, 1) for values in (self.sums, self.squares)
        )
        variances = np.maximum(mean_squares - means**2, 0)
        nonzero_vars = variances[variances > 0]
        typical_var = (
            min(nonzero_vars.mean(), 30 * np.median(nonzero_vars))
            if len(nonzero_vars)
            else 1.0
        )
        return np.array(
            [np.append(means, 0), np.append(0.35 * variances + 0.65 * typical_var, 1)]
        )


class Problem(NamedTuple):
    """Minimise the ``penalty`` plus ``cost`` times the loss of the rows of ``matrix`` outside the fold ``left_out``."""

    loss: str
    penalty: str
    cost: float
    left_out: Fold
    matrix: int

    def penalty_of(self, weights: np.ndarray) -> float:
        penalised = weights[:-1]
        return np.abs(penalised).sum() if self.is_l1 else dot(penalised, penalised) / 2

    @property
    def is_l1(self) -> bool:
        return {"l1": True, "l2": False}[self.penalty]

    def objective(self, iterate: Iterate) -> float:
        return float(self.penalty_of(iterate.weights) + self.cost * iterate.loss)

    def gap(self, iterate: Iterate, sum_squares: np.ndarray) -> float:
        """Return a duality gap that bounds the objective's suboptimality, given each column's sum of squares.

        The per-row loss derivatives, rescaled to be feasible, form a dual point. Feasibility requires the two
        classes' derivatives to balance, and ``slack`` bounds the effect of rebalancing them on the gradient.
        """
        primal = self.objective(iterate)
        imbalance = iterate.gradient[-1]
        dominant_sum = iterate.pulls[int(imbalance < 0)]
        if abs(imbalance) >= dominant_sum:
            return primal
        excess = abs(imbalance) / dominant_sum
        scaled_grad = self.cost * iterate.gradient[:-1]
        slack = 2 * self.cost * excess * np.sqrt(iterate.loss * sum_squares)
        if not self.is_l1:
            residuals = np.abs(iterate.weights[:-1] + scaled_grad) + slack
            return min(
                self.cost * excess**2 * iterate.give + dot(residuals, residuals) / 2,
                primal,
            )
        unscaled_dual = (
            self.cost
            * (1 - excess)
            * (iterate.loss - dot(iterate.gradient, iterate.weights))
        )
        return max(
            primal - unscaled_dual / (np.abs(scaled_grad) + slack).max(initial=1), 0.0
        )


class StepRequest(NamedTuple):
    """A request for a step from ``weights``, with all vectors restricted to the working set ``free``."""

    problem: Problem
    free: np.ndarray
    weights: np.ndarray
    gradient: np.ndarray
    curvature: float
    history: Sequence[np.ndarray]


class Descent(NamedTuple):
    """Solver state between passes: the current iterate ``here`` and, until convergence, a trial ``step``.

    The step covers the working set ``free``. The state is a plain value, so any task can resume the fit.
    """

    problem: Problem
    here: Iterate | None = None
    history: tuple[np.ndarray, ...] = ()
    free: np.ndarray | None = None
    step: np.ndarray | None = None
    promised: float = 0.0

    @property
    def trial(self) -> np.ndarray | None:
        """The weights to evaluate next, or None once the fit has converged."""
        if self.step is None:
            return None
        return np.bincount(
            self.free, self.here.weights[self.free] + self.step, len(self.here.weights)
        )

    def after(self, candidate: Iterate, profile: MatrixProfile) -> "Descent":
        """Return the next state, given the evaluation of the initial weights or of ``trial``."""
        problem, current, history = self[:3]
        if current is None:
            return _descend(problem, candidate, (), profile)
        if (
            problem.objective(candidate)
            < problem.objective(current) - SUFFICIENT_DECREASE * self.promised
        ):
            if profile.share < 1:
                pair = np.array(
                    [
                        candidate.weights - current.weights,
                        candidate.gradient - current.gradient,
                    ],
                    np.float32,
                )
                history = (*history, pair)[-_HISTORY_SIZE:]
            return _descend(problem, candidate, history, profile)
        return _restart_if_stalled(
            self._replace(
                step=BACKTRACK_FACTOR * self.step,
                promised=BACKTRACK_FACTOR * self.promised,
            ),
            profile,
        )


def _descend(
    problem: Problem,
    current: Iterate,
    history: tuple[np.ndarray, ...],
    profile: MatrixProfile,
) -> Descent:
    if not problem.gap(current, profile.squares) > TOLERANCE * max(
        problem.objective(current), problem.cost
    ):
        return Descent(problem, current)
    is_free = (current.weights != 0) | (
        problem.cost * np.abs(current.gradient) > problem.is_l1
    )
    free = np.flatnonzero(np.append(is_free[:-1], True)).astype(np.int32)
    weights = current.weights[free]
    gradient = current.gradient[free]
    step = compute_step(
        StepRequest(
            problem,
            free,
            weights,
            gradient,
            current.curvature,
            [pair[:, free] for pair in history],
        ),
        profile,
    )
    penalty_decrease = problem.penalty_of(weights) - problem.penalty_of(weights + step)
    predicted_decrease = (
        penalty_decrease if problem.is_l1 else -dot(weights[:-1], step[:-1])
    ) - problem.cost * dot(gradient, step)
    return _restart_if_stalled(
        Descent(problem, current, history, free, step, predicted_decrease), profile
    )


def _restart_if_stalled(state: Descent, profile: MatrixProfile) -> Descent:
    problem, current, history = state[:3]
    if not is_negligible(state.promised, max(problem.objective(current), problem.cost)):
        return state
    # Only a step computed without the L-BFGS history may end the fit.
    return (
        _descend(problem, current, (), profile)
        if history
        else Descent(problem, current)
    )


def compute_step(request: StepRequest, profile: MatrixProfile) -> np.ndarray:
    """Return the step that minimises the quadratic model, with a line search if the sample holds all rows.

    The model implicitly centres each column, so that frequent words are not collinear with the intercept.
    """
    problem, free, weights, gradient, curvature, history = request
    sample = profile.sample
    n_free = len(free)
    scale = problem.cost / (profile.share or 1)
    indices = _gather(
        np.bincount(free, np.arange(1, n_free + 1)).astype(int) - 1, sample.columns
    )
    cells = _Cells.among(sample, indices, indices >= 0)
    row_weights = (
        scale * training_mask(sample.folds, len(sample), [problem.left_out])[:, 0]
    )
    loss = LOSSES[problem.loss]

    def compute_margins(vector: np.ndarray) -> np.ndarray:
        return sample.signs * (
            np.bincount(cells.rows, cells.times(vector), len(sample)) + vector[-1]
        )

    margins, (means, variances) = compute_margins(weights), profile.moments[:, free]
    _, row_gradients, row_hessians = loss(margins)
    is_penalised = np.arange(n_free) < n_free - 1
    ridge = is_penalised * (not problem.is_l1)
    prior_diagonal = variances * problem.cost * max(curvature, 1e-3)
    hessian = _HessianEstimate(
        cells, row_weights * row_hessians, means, prior_diagonal, ridge, profile.share
    )

    def smooth_gradient(point: np.ndarray, loss_gradient: np.ndarray) -> np.ndarray:
        return (
            problem.cost * (loss_gradient - loss_gradient[-1] * means) + ridge * point
        )

    if history:
        centred = (
            np.append(delta[:-1], delta[-1] + dot(means, delta)).astype(float)
            for delta, _ in history
        )
        hessian.learn(list(zip(centred, itertools.starmap(smooth_gradient, history))))
    step = _minimise_quadratic(
        hessian.times,
        hessian.scales,
        smooth_gradient(weights, gradient),
        weights,
        is_penalised * problem.is_l1,
    )
    step[-1] -= dot(means, step)
    margin_deltas = compute_margins(step)
    slope_correction = problem.cost * dot(gradient, step) - dot(
        row_weights * row_gradients, margin_deltas
    )

    def estimate_objective(step_size: float) -> float:
        sample_loss = dot(row_weights, loss(margins + step_size * margin_deltas)[0])
        return (
            problem.penalty_of(weights + step_size * step)
            + step_size * slope_correction
            + sample_loss
        )

    step_size, best = 1.0, estimate_objective(1.0)
    while profile.share == 1 and not is_negligible(
        best - (candidate := estimate_objective(0.7 * step_size)), best
    ):
        step_size, best = 0.7 * step_size, candidate
    return step_size * step


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return values.take(
        indices, mode="clip"
    )  # The indices are in range, and bounds checking would double the time.


class _Cells(NamedTuple):
    """Sparse rows restricted to a working set. Row ``rows[i]`` has ``lengths[i]`` cells at offset ``starts[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def among(
        cls, block: Block, indices: np.ndarray, cell_mask: np.ndarray
    ) -> "_Cells":
        selected = np.flatnonzero(cell_mask)
        rows, indices, values = (
            _gather(array, selected) for array in (block.rows, indices, block.values)
        )
        starts = run_starts(rows)
        return cls(
            rows[starts], starts, run_lengths(starts, len(selected)), indices, values
        )

    def in_rows(self, row_mask: np.ndarray) -> "_Cells":
        cells = np.flatnonzero(row_mask.repeat(self.lengths))
        lengths = self.lengths[row_mask]
        starts = np.cumsum(lengths) - lengths
        return _Cells(
            self.rows[row_mask],
            starts,
            lengths,
            _gather(self.places, cells),
            _gather(self.values, cells),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        products = _gather(vector, self.places)
        products *= self.values
        return np.add.reduceat(products, self.starts)


class _HessianEstimate:
    """An estimate of the objective's Hessian, from sampled rows with second derivatives ``row_hessians``."""

    def __init__(
        self,
        cells: _Cells,
        row_hessians,
        means,
        prior_diagonal,
        ridge,
        sample_fraction: float,
    ):
        active = cells.in_rows(row_hessians[cells.rows] > 0)
        confidence = np.ones(len(means))
        if sample_fraction < 1:
            n_cells = np.append(
                np.bincount(active.places, minlength=len(means) - 1),
                np.count_nonzero(row_hessians),
            )
            confidence = n_cells / (n_cells + _TRUSTED_CELLS * (1 - sample_fraction))
            active = active._replace(
                values=active.values * np.sqrt(confidence)[active.places]
            )
        self._cells = active
        self._total = row_hessians.sum()
        self._bent_values = active.values * row_hessians[active.rows].repeat(
            active.lengths
        )
        self._diagonal = ridge + (1 - confidence + 1e-9) * prior_diagonal
        # Centring adds ``shift`` to every row, which adds two rank-one terms to the Hessian.
        shift = np.append(-means[:-1], 1) * np.sqrt(confidence)
        sums = self._by_column(self._bent_values)
        total = self._total or 1.0
        self._directions = np.array([sums + self._total * shift, sums])
        self._strengths = np.array([1 / total, -1 / total])
        diag = (
            self._by_column(self._bent_values * active.values)
            + self._diagonal
            + self._strengths @ self._directions**2
        )
        diag = np.maximum(diag, self._diagonal)
        self.scales = diag + np.median(diag)

    def times(self, vector: np.ndarray) -> np.ndarray:
        by_cell = self._cells.times(vector).repeat(self._cells.lengths)
        by_cell *= self._bent_values
        product = self._by_column(by_cell) + self._diagonal * vector
        return (
            product + (self._strengths * (self._directions @ vector)) @ self._directions
        )

    def learn(self, history: Sequence[tuple[np.ndarray, np.ndarray]]) -> None:
        """Rescale the estimate and apply BFGS updates from (weight change ``s``, gradient change ``y``) pairs."""
        s, y = history[-1]
        if (s_dot_y := dot(s, y)) > 1e-30:
            predicted_step = _minimise_quadratic(
                self.times, self.scales, -y, 0 * s, np.zeros(len(s), bool)
            )
            for term in (self._bent_values, self._diagonal, self._strengths):
                term *= dot(y, predicted_step) / s_dot_y
        for s, y in history:
            predicted_y = self.times(s)
            if min(s_dot_y := dot(s, y), curvature := dot(s, predicted_y)) > 1e-30:
                self._directions = np.vstack([self._directions, y, predicted_y])
                self._strengths = np.append(
                    self._strengths, [1 / s_dot_y, -1 / curvature]
                )

    def _by_column(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._cells.places, values, len(self._diagonal))


def _minimise_quadratic(
    matvec: Callable,
    preconditioner: np.ndarray,
    grad: np.ndarray,
    start: np.ndarray,
    is_l1: np.ndarray,
) -> np.ndarray:
    """Approximate the step minimising a quadratic plus the L1 penalty, by orthant-projected conjugate gradients."""
    point = start
    direction = 0
    gains = [0.0]
    previous = None
    threshold = None
    upper = is_l1.astype(float)
    lower = -is_l1.astype(float)
    has_l1 = is_l1.any()
    while (
        len(gains) < 8 or gains[3 * len(gains) // 4 - 1] < (1 - _LATE_GAIN) * gains[-1]
    ):
        subgrad = grad
        if has_l1:
            at_zero = np.flatnonzero((point == 0) & is_l1)
            subgrad = grad + np.copysign(upper, point)
            subgrad[at_zero] = grad[at_zero] - np.minimum(
                np.maximum(grad[at_zero], lower[0]), upper[0]
            )
        scaled_grad = subgrad / preconditioner
        sq_norm = subgrad @ scaled_grad
        if sq_norm <= (threshold := threshold or _STEP_ACCURACY**2 * sq_norm):
            break
        direction = (
            max(sq_norm - subgrad @ previous[0], 0) / previous[1] * direction
            if previous
            else 0
        ) - scaled_grad
        if has_l1:
            direction[at_zero] *= direction[at_zero] * subgrad[at_zero] < 0
        if (descent := -(direction @ subgrad)) < 0.01 * sq_norm:
            direction, descent = -scaled_grad, sq_norm
        previous = (scaled_grad, sq_norm)
        hvp = matvec(direction)
        if not (curvature := direction @ hvp) > 0:
            break
        step = descent / curvature * direction
        grad_delta = descent / curvature * hvp
        gain = descent**2 / curvature / 2
        while has_l1 and len(
            sign_flips := np.flatnonzero((point + step)[:-1] * point[:-1] < 0)
        ):
            projected_step = step.copy()
            projected_step[sign_flips] = -point[sign_flips]
            hvp = matvec(projected_step)
            if (gain := -(subgrad @ projected_step) - projected_step @ hvp / 2) > 0:
                step, grad_delta = projected_step, hvp
            else:
                step = BACKTRACK_FACTOR * step
                grad_delta = BACKTRACK_FACTOR * grad_delta
                gain = -(subgrad @ step) - step @ grad_delta / 2
        point, grad = point + step, grad + grad_delta
        gains.append(gains[-1] + gain)
    return point - start
