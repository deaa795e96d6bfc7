"""Test that linear fits reach a certified optimum on synthetic sparse data, regardless of warm-start sample size."""

import pickle
from unittest.mock import patch

import numpy as np
import pytest

from reeltone.models import dataset, linear
from reeltone.models.base import GridSearch, log_grid
from reeltone.models.linear import LinearClassifier, fit_linear, fit_linear_together
from reeltone.models.passes import Passes
from reeltone.models.proximal import Iterate, Problem
from tests.support import matrices
from tests.support import plain_models as plain

PROBLEMS = [
    (loss, penalty)
    for loss in ("logistic", "squared_hinge")
    for penalty in ("l1", "l2")
]


def make_term_matrix(n_rows, n_columns, noise, seed=0):
    """Return L2-normalised feature rows with increasingly sparse columns, and their labels."""
    rng = np.random.default_rng(seed)
    features = rng.random((n_rows, n_columns)) * (
        rng.random((n_rows, n_columns)) < 4 / np.arange(4, n_columns + 4)
    )
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    scores = features @ rng.normal(size=n_columns) + rng.normal(0, noise, n_rows)
    return features, (scores > np.median(scores)).astype(int)


@pytest.fixture(scope="module")
def rows():
    return make_term_matrix(400, 40, noise=0.7)


@pytest.fixture(scope="module")
def data(spark, rows):
    return matrices.make_dataset(spark, *rows)


@pytest.mark.parametrize(
    ("sample_cells", "most_passes"), [(linear.SAMPLE_CELLS, 3), (1200, 45), (0, 70)]
)
def test_sample_size_affects_pass_count_but_not_optimum(
    rows, data, monkeypatch, sample_cells, most_passes
):
    monkeypatch.setattr(dataset, "MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr(linear, "SAMPLE_CELLS", sample_cells)
    with patch.object(
        Passes, "sum_each", autospec=True, side_effect=Passes.sum_each
    ) as mock_sum_each:
        models = fit_linear(
            data, [(LinearClassifier(*problem, 2.0), None) for problem in PROBLEMS]
        )
    for problem, model in zip(PROBLEMS, models):
        optimal_weights = plain.fit_linear_model(
            rows[0], 2 * rows[1] - 1, *problem, 2.0
        )
        minimum = plain.objective(
            rows[0], 2 * rows[1] - 1, optimal_weights, *problem, 2.0
        )
        assert (
            model.objective == pytest.approx(minimum, rel=1e-8)
            and model.gap < 1e-3 * minimum
        )
        assert list(model.selected_columns) == list(
            np.flatnonzero(optimal_weights[:-1])
        )
    assert mock_sum_each.call_count <= most_passes


def test_overfitted_warm_start_does_not_cause_premature_convergence(spark, monkeypatch):
    data = matrices.make_dataset(
        spark, *make_term_matrix(200, 600, noise=0.7), folds=False
    )
    learner = LinearClassifier(strength=1000)
    minimum = learner.fit(data).objective
    monkeypatch.setattr(linear, "SAMPLE_CELLS", 2000)
    assert learner.fit(data).objective == pytest.approx(minimum, rel=1e-7)


@pytest.mark.parametrize("problem", PROBLEMS)
def test_sample_fits_converge_on_regularisation_path_with_duplicate_and_uneven_costs(
    rows, problem
):
    features = rows[0] * (np.arange(400) % 9 > 0)[:, None]
    signs = 2.0 * rows[1] - 1
    folds = np.arange(400) % 4
    block = linear.Block(
        np.arange(400),
        signs,
        {4: folds},
        *features.nonzero(),
        features[features != 0],
        40
    )
    profile = linear.MatrixProfile(
        block, 400, features.sum(axis=0), (features**2).sum(axis=0)
    )
    costs = [0.01, 0.5, 0.5, 0.5001, 3.0, 4.0]
    train_data = (features[folds != 1], signs[folds != 1])
    path_problems = {
        index: Problem(*problem, cost, (4, 1), 0) for index, cost in enumerate(costs)
    }
    for cost, (_, weights) in zip(
        costs, linear._fit_on_sample(path_problems, [profile]), strict=True
    ):
        minimum = plain.objective(
            *train_data,
            plain.fit_linear_model(*train_data, *problem, cost),
            *problem,
            cost
        )
        assert plain.objective(*train_data, weights, *problem, cost) == pytest.approx(
            minimum, rel=1e-8
        )


@pytest.mark.parametrize("problem", PROBLEMS)
def test_duality_gap_bounds_suboptimality_and_vanishes_at_optimum(rows, problem):
    features, signs = rows[0], 2.0 * rows[1] - 1
    design = linear._DesignMatrix(
        linear.Block(
            np.arange(400), signs, {}, *features.nonzero(), features[features != 0], 40
        )
    )
    solver_problem = Problem(*problem, 2.0, None, 0)
    optimal_weights = plain.fit_linear_model(features, signs, *problem, 2.0)
    minimum = plain.objective(features, signs, optimal_weights, *problem, 2.0)
    rng = np.random.default_rng(0)
    for scale in (3, 0.3, 0.01, 1e-4, 0):
        for weights in (
            optimal_weights + scale * rng.normal(size=41),
            optimal_weights + scale * (np.arange(41) == 40),
        ):
            iterate = Iterate(
                weights,
                *(
                    np.asarray(sums)[0]
                    for sums in linear._loss_sums(
                        design, weights[None], [solver_problem]
                    )
                )
            )
            gap = solver_problem.gap(iterate, (features**2).sum(axis=0))
            assert solver_problem.objective(iterate) - minimum <= gap + 1e-9 and (
                scale or gap < 1e-6 * minimum
            )


def test_grid_searches_share_passes_across_datasets_and_match_dense_solver(
    spark, rows, data
):
    other_rows = make_term_matrix(150, 20, noise=1.0, seed=1)
    costs = log_grid(0.03, 30, 7)
    datasets = [(rows, data), (other_rows, matrices.make_dataset(spark, *other_rows))]
    searches = [
        GridSearch(LinearClassifier("squared_hinge", penalty), costs)
        for penalty in ("l1", "l2")
    ]
    with patch.object(
        Passes, "sum_each", autospec=True, side_effect=Passes.sum_each
    ) as mock_sum_each:
        models = iter(
            fit_linear_together(
                [
                    (search, train_data)
                    for _, train_data in datasets
                    for search in searches
                ]
            )
        )
    assert (
        mock_sum_each.call_count <= 6
        and len(mock_sum_each.call_args_list[1].args[1]) == 2
    )
    for (features, labels), _ in datasets:
        for penalty, model in zip(("l1", "l2"), models):
            cv_args = (
                features,
                2 * labels - 1,
                plain.assign_folds(labels, 3),
                "squared_hinge",
                penalty,
            )
            expected = np.array(
                [
                    list(map(np.sum, plain.cross_validate_correctness(*cv_args, cost)))
                    for cost in costs
                ]
            )
            np.testing.assert_array_equal(model.folds.correct, expected)
            assert model.strength == costs[expected.sum(axis=1).argmax()]
