"""Test the learners on small synthetic matrices with known expected results."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from reeltone.models import boosting, linear
from reeltone.models.base import log_grid
from reeltone.models.bayes import NaiveBayes
from reeltone.models.blocks import Block, ColumnSums, SparseOperator
from reeltone.models.boosting import AdaBoost, GradientBoosting
from reeltone.models.forest import Forest
from reeltone.models.kernel import KernelRows
from reeltone.models.linear import DenseClassifier, LinearClassifier
from reeltone.models.network import Network
from tests.support import plain_models as plain
from tests.support.matrices import make_dataset, collect_predictions


@pytest.fixture(scope="module")
def rows():
    """Return sparse, mixed-sign features and slightly noisy labels derived from the first two columns."""
    rng = np.random.default_rng(0)
    features = rng.integers(-8, 9, (400, 6)) / 4 * (rng.random((400, 6)) < 0.7)
    return features, (
        features[:, 0] - features[:, 1] + rng.normal(0, 0.2, 400) > 0.3
    ).astype(int)


@pytest.fixture(scope="module")
def data(spark, rows):
    return make_dataset(spark, *rows, n_fit=300)


def find_best_split(features, labels, weights):
    """Find the split over all columns that minimises weighted Gini impurity and return a mask of the rows above it."""

    def impurity(mask):
        positive_rate = np.average(labels[mask], weights=weights[mask])
        return weights[mask].sum() * positive_rate * (1 - positive_rate)

    splits = [
        column > threshold
        for column in features.T
        for threshold in np.unique(column[weights > 0])[:-1]
    ]
    return min(splits, key=lambda split: impurity(split) + impurity(~split))


def test_logistic_regression_matches_spark_ml(spark, rows, data):
    points = [(float(label), Vectors.dense(values)) for values, label in zip(*rows)][
        :300
    ]
    estimator = LogisticRegression(regParam=1 / 300, standardization=False, tol=1e-10)
    expected = estimator.fit(spark.createDataFrame(points, ["label", "features"]))
    for learner in (LinearClassifier(), DenseClassifier()):
        np.testing.assert_allclose(
            learner.fit(data).weights,
            [*expected.coefficients, expected.intercept],
            atol=5e-3,
        )


@pytest.mark.parametrize(
    "learner",
    [
        LinearClassifier("modified_huber", "l2", 0.01, True),
        DenseClassifier(0.01, None, "modified_huber", True),
    ],
)
def test_huber_model_applies_penalty_in_original_feature_scale(spark, rows, learner):
    features = rows[0] * [1, 30, 1, 1, 200, 1]
    labels = rows[1]
    weights = learner.fit(make_dataset(spark, features, labels)).weights
    signs = 2 * labels - 1
    neg_gradients = (
        2
        * np.clip(1 - signs * plain.scores(features, weights), 0, 2)
        * signs
        / len(labels)
    )
    np.testing.assert_allclose(
        (neg_gradients @ features - 0.01 * weights[:-1]) / features.std(axis=0),
        0,
        atol=1e-4,
    )


def test_network_learns_nonlinear_decision_boundary(spark):
    features = np.random.default_rng(0).choice([-2.0, 2.0], (400, 2))
    data = make_dataset(
        spark, features, (features[:, 0] == features[:, 1]).astype(int), n_fit=300
    )
    result = collect_predictions(data, network=Network().fit(data))
    assert (result.prediction == result.label).all()


def test_tree_selects_best_split_at_every_node(spark, rows, data):
    features, labels = rows
    train_mask = np.arange(400) < 300
    root_split = find_best_split(features, labels, train_mask)
    expected = np.empty(400)
    for child_mask in (root_split, ~root_split):
        split = find_best_split(features, labels, train_mask & child_mask)
        for leaf_mask in (child_mask & split, child_mask & ~split):
            expected[leaf_mask] = labels[leaf_mask & train_mask].mean()
    tree = Forest(1, bootstrap=False, all_columns=True, max_depth=2).fit(data)
    np.testing.assert_allclose(
        collect_predictions(data, tree=tree).p1[train_mask], expected[train_mask]
    )
    assert tree.importances(spark).where(
        "column < 2"
    ).toPandas().importance.sum() == pytest.approx(1)


def test_adaboost_selects_best_stump_for_reweighted_rows(rows, data):
    features, labels = (array[:300] for array in rows)
    log_odds = np.zeros(300)
    for _ in range(4):
        weights = np.exp(-(2 * labels - 1) * log_odds / 2)
        best_split = find_best_split(features, labels, weights)
        for mask in (best_split, ~best_split):
            positive, negative = (
                weights[mask & (labels == label)].sum() + weights.mean() / 2
                for label in (1, 0)
            )
            log_odds[mask] += np.log(positive / negative)
    np.testing.assert_allclose(
        collect_predictions(data, stumps=AdaBoost(4).fit(data)).score[:300],
        log_odds,
        atol=1e-4,
    )


@pytest.mark.parametrize("listed_cells", [boosting.LISTED_CELLS, 10])
def test_gradient_boosting_takes_best_newton_step_per_stump(
    rows, data, monkeypatch, listed_cells
):
    monkeypatch.setattr(boosting, "LISTED_CELLS", listed_cells)
    features, labels = (array[:300] for array in rows)
    log_odds = np.full(300, np.log(labels.mean() / (1 - labels.mean())))
    splits = [
        column > threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    for _ in range(5):
        residuals, hessians = labels - plain.sigmoid(log_odds), plain.sigmoid(
            log_odds
        ) * plain.sigmoid(-log_odds)
        best_split = max(
            splits,
            key=lambda split: sum(
                residuals[mask].sum() ** 2 / hessians[mask].sum()
                for mask in (split, ~split)
            ),
        )
        for mask in (best_split, ~best_split):
            log_odds[mask] += 0.1 * residuals[mask].sum() / hessians[mask].sum()
    np.testing.assert_allclose(
        collect_predictions(data, stumps=GradientBoosting(5).fit(data)).score[:300],
        log_odds,
        atol=1e-4,
    )


def test_stump_evaluates_every_threshold_on_wide_matrix(spark):
    informative_feature = np.arange(1, 61)
    features = np.column_stack(
        [informative_feature, np.random.default_rng(0).random((60, 3000))]
    )
    data = make_dataset(spark, features, (informative_feature > 50).astype(int))
    result = collect_predictions(data, stump=AdaBoost(1).fit(data))
    assert (result.prediction == result.label).all()


def test_column_sums_stay_sparse_for_few_columns_and_match_dense_addition():
    partials = [
        ColumnSums.of(np.arange(start, start + 5), np.ones((2, 5)), 40)
        for start in (0, 3, 30)
    ]
    assert isinstance(partials[0] + partials[1], ColumnSums)
    for total in (
        partials[0] + partials[1] + partials[2],
        np.zeros((2, 40)) + partials[0] + (partials[1] + partials[2]),
    ):
        np.testing.assert_array_equal(total, sum(map(np.asarray, partials)))


@pytest.mark.parametrize("n_weights", [45, 15])
def test_batched_cross_validation_matches_unbatched(data, monkeypatch, n_weights):
    costs = log_grid(0.001, 1, 3)
    unbatched = LinearClassifier().cross_validate(data, costs, 3)
    monkeypatch.setattr(linear, "MAX_WEIGHTS_PER_PASS", n_weights)
    np.testing.assert_array_equal(
        LinearClassifier().cross_validate(data, costs, 3).correct, unbatched.correct
    )


def test_evicted_blocks_are_recomputed_and_unpersisted_on_exit(data):
    def count_and_sum(block, _):
        return len(block), block.values.sum()

    with data.training.passes() as passes:
        before = passes.sum(count_and_sum)
        passes.blocks.unpersist(blocking=True).cache()
        assert passes.sum(count_and_sum) == before and before[0] == 300
    assert not passes.blocks.is_cached


def test_multinomial_bayes_rejects_negative_features(data):
    with pytest.raises(ValueError, match="at least 0"):
        NaiveBayes("multinomial").fit(data)


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 6000)) * (
        rng.random((40, 6000)) < np.linspace(0, 1, 40)[:, None] ** 6
    )
    vectors = rng.normal(size=(6000, 3))
    operator = SparseOperator(*matrix.nonzero(), matrix[matrix != 0], 40)
    np.testing.assert_allclose(operator.times(vectors), matrix @ vectors)
    np.testing.assert_allclose(operator.squared_lengths(), (matrix**2).sum(axis=1))


@pytest.mark.parametrize(
    ("k", "spread", "error"),
    [(1, 1, 0.02), (2, 3, 0.05), (30, 3, 0.05), (500, 0.07, 1e-5)],
)
def test_kernel_features_approximate_gaussian_kernel(k, spread, error):
    points = np.random.default_rng(2).random((60, k)) * spread
    rows = KernelRows(
        Block(np.arange(60), np.ones(60), {}, *points.nonzero(), points.ravel(), k),
        np.arange(k),
    )
    features = np.array(
        [rows.gradient(rows.waves(), one_hot) for one_hot in np.eye(60)]
    )
    estimate = 1 - ((features[:, None] - features) ** 2).sum(axis=2) / 2
    assert (
        np.abs(
            estimate - np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / k)
        ).mean()
        < error
    )
    np.testing.assert_allclose(
        rows.scores(rows.waves(), features[0]), features @ features[0], rtol=1e-5
    )
