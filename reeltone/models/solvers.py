"""Solvers that minimise a penalty plus ``cost`` times a loss summed over the cluster.

A solver is a generator: it yields the weights to evaluate, receives the loss sums, and returns its
solution. ``run_solvers_batched`` lets many solvers share each pass over the data, so they take
as many passes as the slowest of them. The last weight is the intercept and is never penalised.

There is no limit on passes. A fit has converged once its objective is known to be within a relative
``TOLERANCE`` of the minimum, or once a Newton step's predicted decrease is below a thousandth of that.
"""

from collections import deque
from collections.abc import Callable, Generator, Iterable, Sequence
from typing import NamedTuple

import numpy as np

from reeltone.models.blocks import sigmoid

TOLERANCE = 1e-8
SUFFICIENT_DECREASE = 1e-4
BACKTRACK_FACTOR = 0.35

_HISTORY_SIZE = 6


def _logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hinge = np.maximum(1 - margins, 0)
    return hinge * hinge, -2 * hinge, 2.0 * (hinge > 0)


def _modified_huber(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Evaluate the squared hinge loss, extended linearly below a margin of -1."""
    hinge = np.clip(1 - margins, 0, 2)
    return hinge * (2 - 2 * margins - hinge), -2 * hinge, 2.0 * (np.abs(margins) < 1)


# Each loss returns its value and its first and second derivatives at the margins y * score.
LOSSES = {
    "logistic": _logistic,
    "squared_hinge": _squared_hinge,
    "modified_huber": _modified_huber,
}


class LossSums(NamedTuple):
    """The loss, its gradient, and either its Hessian or an estimate of the Hessian's diagonal."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


class Solution(NamedTuple):
    weights: np.ndarray
    objective: float


Solver = Generator[np.ndarray, LossSums, Solution]


def run_solvers_batched(
    solvers: Sequence[Generator], evaluate: Callable[[list[int], list], Iterable]
) -> list:
    """Run all solvers. ``evaluate(indices, requests)`` handles all pending requests; a None response defers one."""
    requests = {}
    solutions = {}
    responses = dict.fromkeys(range(len(solvers)))
    while True:
        for index, response in responses.items():
            try:
                requests[index] = solvers[index].send(response)
            except StopIteration as stop:
                solutions[index] = stop.value
                requests.pop(index, None)
        if not requests:
            return [solutions[index] for index in range(len(solvers))]
        results = zip(
            requests, evaluate(list(requests), list(requests.values())), strict=True
        )
        responses = {
            index: response for index, response in results if response is not None
        }


def dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(
        np.einsum("i,i", left, right)
    )  # Unlike np.dot, this starts no BLAS threads.


def is_negligible(
    decrease: float, objective: float, rtol: float = TOLERANCE / 1000
) -> bool:
    if not np.isfinite([decrease, objective]).all():
        raise FloatingPointError("the loss overflows; scale the columns down")
    return decrease <= rtol * abs(objective)


def _lbfgs_direction(
    gradient: np.ndarray, diagonal: np.ndarray, history: Iterable[np.ndarray]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion with ``diagonal`` as the initial Hessian; float32 suffices for a direction."""
    pairs = [(s, y, s_dot_y) for s, y in history if (s_dot_y := dot(s, y)) > 1e-30]
    step = np.negative(gradient, dtype=np.float32)
    diagonal = diagonal.astype(np.float32, copy=False)
    alphas = []
    for s, y, s_dot_y in reversed(pairs):
        alphas.append(dot(s, step) / s_dot_y)
        step -= alphas[-1] * y
    step /= diagonal
    if pairs:
        _, y, s_dot_y = pairs[-1]
        step *= s_dot_y / dot(y, y / diagonal)
    for (s, y, s_dot_y), alpha in zip(pairs, reversed(alphas)):
        step += (alpha - dot(y, step) / s_dot_y) * s
    return step.astype(float)


def quasi_newton(n_weights: int, cost: float) -> Solver:
    """Run L-BFGS for the ``l2`` penalty, with steps scaled by the estimated diagonal of the Hessian.

    Intended for losses summed in single precision. Stops when the predicted relative decrease is below ``TOLERANCE``.
    """
    ridge = np.append(np.ones(n_weights - 1), 0)
    history = deque(maxlen=_HISTORY_SIZE)

    def evaluate_objective(point: np.ndarray, sums: LossSums) -> LossSums:
        value, gradient, curvature = (cost * term for term in sums)
        return LossSums(
            value + dot(ridge * point, point) / 2,
            gradient + ridge * point,
            curvature + ridge,
        )

    weights = np.zeros(n_weights)
    current = evaluate_objective(weights, (yield weights))
    while True:
        step = _lbfgs_direction(current.gradient, current.curvature, history)
        predicted_decrease = -dot(current.gradient, step)
        step_size = (
            min(1.0, current.value / predicted_decrease)
            if predicted_decrease > 0
            else 0.0
        )
        while True:
            if is_negligible(
                step_size * predicted_decrease, max(current.value, cost), TOLERANCE
            ):
                return Solution(weights, current.value)
            trial = weights + step_size * step
            candidate = evaluate_objective(trial, (yield trial))
            if (
                candidate.value
                < current.value - SUFFICIENT_DECREASE * step_size * predicted_decrease
            ):
                break
            step_size *= BACKTRACK_FACTOR
        history.append(
            np.array(
                [trial - weights, candidate.gradient - current.gradient], np.float32
            )
        )
        weights, current = trial, candidate


def newton(n_weights: int, cost: float) -> Solver:
    """Run damped Newton for the ``l2`` penalty. Needs the full Hessian, but takes few passes at any feature scale."""
    ridge = np.append(np.ones(n_weights - 1), 0)

    def evaluate_objective(point: np.ndarray, sums: LossSums) -> LossSums:
        return LossSums(
            cost * sums.value + dot(ridge * point, point) / 2,
            cost * sums.gradient + ridge * point,
            cost * sums.curvature + np.diag(np.maximum(ridge, 1e-12)),
        )

    weights = np.zeros(n_weights)
    current = evaluate_objective(weights, (yield weights))
    while True:
        step = -np.linalg.solve(current.curvature, current.gradient)
        predicted_decrease = -dot(current.gradient, step)
        step_size = 1.0
        while True:
            if is_negligible(step_size * predicted_decrease, max(current.value, cost)):
                return Solution(weights, current.value)
            trial = weights + step_size * step
            candidate = evaluate_objective(trial, (yield trial))
            if (
                candidate.value
                < current.value - SUFFICIENT_DECREASE * step_size * predicted_decrease
            ):
                break
            step_size *= BACKTRACK_FACTOR
        weights, current = trial, candidate
