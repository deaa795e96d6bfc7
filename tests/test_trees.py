"""Test that trees and stumps find the exact best splits on synthetic continuous data, regardless of partitioning."""

import itertools
from unittest.mock import patch

import numpy as np
import pytest

from reeltone.models import boosting, cuts, dataset, forest, passes
from reeltone.models.blocks import Block, splitmix64
from reeltone.models.boosting import AdaBoost, GradientBoosting, boost_together
from reeltone.models.forest import Forest
from reeltone.models.passes import Passes
from reeltone.models.splitting import Splitter
from reeltone.models.training import predict
from tests.support import matrices, plain_trees
from tests.support.matrices import collect_predictions
from tests.support.tables import assert_same_rows


@pytest.fixture(autouse=True)
def several_tasks(monkeypatch):
    monkeypatch.setattr(dataset, "MIN_ROWS_PER_TASK", 25)


@pytest.fixture(scope="module")
def rows():
    """Return sparse, mixed-sign features and labels. One column is a duplicate and one varies only in its low bits."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(240, 7)) * (rng.random((240, 7)) < 0.6)
    ulp_offsets = rng.integers(40, size=240)
    labels = (
        features[:, 0]
        - features[:, 1]
        + (ulp_offsets - 20) / 15
        + rng.normal(0, 0.5, 240)
        > 0
    )
    return np.column_stack(
        [features, features[:, 0], 1 + ulp_offsets * 2.0**-52]
    ), labels.astype(int)


@pytest.fixture(scope="module")
def data(spark, rows):
    return matrices.make_dataset(spark, *rows, n_fit=200, folds=False)


@pytest.mark.parametrize("subtree_cells", [forest.SUBTREE_CELLS, 300])
def test_tree_matches_exhaustive_search(spark, rows, data, monkeypatch, subtree_cells):
    monkeypatch.setattr(forest, "SUBTREE_CELLS", subtree_cells)
    monkeypatch.setattr(cuts, "FINER_BITS", 3)
    monkeypatch.setattr(passes, "UPDATES_PER_CHECKPOINT", 3)
    tree = Forest.single_tree(max_depth=0).fit(data)
    nodes = list(plain_trees.tree_nodes(*rows, np.arange(240) < 200))
    assert {8, 0} <= {node[1] for node in nodes}
    assert_same_rows(
        tree.splits(spark), [node[:3] for node in nodes if node[1] is not None]
    )
    leaf_sizes = [
        (path, n_train + n_holdout)
        for path, column, _, n_train, _, n_holdout, *_ in nodes
        if column is None
    ]
    assert_same_rows(tree.leaves(data).groupBy("path").count(), leaf_sizes)


@pytest.mark.parametrize("random_cuts", [False, True])
def test_forest_with_distributed_top_levels_matches_task_local_training(
    spark, data, monkeypatch, capsys, random_cuts
):
    learner = Forest(4, random_cuts=random_cuts, min_leaf_rows=2)
    local_model = learner.fit(data)
    monkeypatch.setattr(forest, "SUBTREE_CELLS", 500)
    monkeypatch.setattr(forest, "MAX_WAVE_TREES", 3 + random_cuts)
    distributed_model = learner.fit(data)
    assert any((shard.entries >= 0).any() for shard in distributed_model.pieces())
    np.testing.assert_array_equal(
        collect_predictions(data, forest=distributed_model).p1,
        collect_predictions(data, forest=local_model).p1,
    )
    assert_same_rows(
        distributed_model.importances(spark), local_model.importances(spark)
    )
    predict({"forest": distributed_model}, data).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_splits_separate_adjacent_floats(spark):
    labels = np.arange(60) % 2
    data = matrices.make_dataset(
        spark, 1 + labels[:, None] * 2.0**-52, labels, folds=False
    )
    learners = {
        "forest": Forest(3),
        "extra": Forest.extra_trees(3),
        "ada": AdaBoost(1),
        "newton": GradientBoosting(1),
    }
    result = collect_predictions(
        data, **{name: learner.fit(data) for name, learner in learners.items()}
    )
    assert (result.prediction == result.label).all()


@pytest.mark.parametrize(
    ("random_cuts", "max_depth"), [(False, 30), (True, 30), (False, 0)]
)
def test_impure_leaves_are_at_max_depth_or_have_identical_features(
    spark, sparse_rows, random_cuts, max_depth
):
    features, labels = sparse_rows
    data = matrices.make_dataset(spark, features, labels, folds=False)
    with patch.object(
        Passes, "shuffle", autospec=True, side_effect=Passes.shuffle
    ) as mock_shuffle:
        model = Forest(
            5, bootstrap=False, random_cuts=random_cuts, max_depth=max_depth
        ).fit(data)
    mock_shuffle.assert_called_once()
    active_features = features[:, sorted(row.col_id for row in data.columns.collect())]
    block, leaves = (
        Block(
            np.arange(325),
            labels,
            {},
            *active_features.nonzero(),
            active_features[active_features != 0],
            active_features.shape[1],
        ),
        [],
    )
    for shard in model.pieces():
        for row_indices, nodes in shard.leaves_of(block):
            leaves += [
                (len(shard.paths()[node]) - 1, row_indices[nodes == node])
                for node in set(nodes)
            ]
    impure_leaves = [
        (depth, leaf_rows)
        for depth, leaf_rows in leaves
        if len(set(labels[leaf_rows])) > 1
    ]
    max_leaf_depth = max(depth for depth, _ in leaves)
    assert sum(len(leaf_rows) for _, leaf_rows in leaves) == 5 * 325 and (
        max_leaf_depth == 30 if max_depth else max_leaf_depth > 30
    )
    assert any(depth < 30 for depth, _ in impure_leaves)
    assert all(
        depth == max_depth or (features[leaf_rows] == features[leaf_rows][0]).all()
        for depth, leaf_rows in impure_leaves
    )


def test_feature_subsets_are_sampled_uniformly():
    samples = Splitter(9, 3, False, 2, 1).draw(splitmix64(np.arange(84_000)))
    subsets, counts = np.unique(samples, axis=0, return_counts=True)
    assert list(map(tuple, subsets)) == list(itertools.combinations(range(9), 3))
    assert ((counts - 1000) ** 2 / 1000).sum() < 130


def test_shuffled_row_count_grows_sublinearly_with_tree_count(spark, monkeypatch):
    rng = np.random.default_rng(1)
    features = 1.0 * (rng.random((1500, 36)) < 0.08)
    labels = features @ rng.normal(size=36) + rng.normal(0, 0.5, 1500) > 0
    data = matrices.make_dataset(spark, features, labels.astype(int), folds=False)
    original_shuffle = Passes.shuffle
    shuffled_counts = []

    def count_and_shuffle(self, scatter, finish, state, n_shards, *keep):
        if keep:
            shuffled_counts.extend(
                self.sum(
                    lambda block, block_state: (
                        sum(len(batch) for _, batch in scatter([block], block_state)),
                    ),
                    state,
                )
            )
        return original_shuffle(self, scatter, finish, state, n_shards, *keep)

    monkeypatch.setattr(forest, "SUBTREE_CELLS", 1500)
    monkeypatch.setattr(forest, "GROVE_CELLS", 2000)
    monkeypatch.setattr(Passes, "shuffle", count_and_shuffle)
    for n_trees in (20, 400):
        Forest(n_trees, max_depth=5).fit(data)
    assert (
        0 < shuffled_counts[1] < 3 * shuffled_counts[0]
        and shuffled_counts[1] < 1.3 * features.sum()
    )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_stumps_match_exhaustive_search(rows, data, monkeypatch, as_if_huge):
    monkeypatch.setattr(boosting, "STUMPS_PER_UPDATE", 4)
    if as_if_huge:
        for name, limit in {
            "LISTED_CELLS": 0,
            "WATCHED_COLUMNS": 1,
            "CUTS_PER_PASS": 100,
        }.items():
            monkeypatch.setattr(boosting, name, limit)
    with patch.object(
        Passes, "sum_each", autospec=True, side_effect=Passes.sum_each
    ) as mock_sum_each:
        models = boost_together(
            [(AdaBoost(14), data), (GradientBoosting(11, learning_rate=0.5), data)]
        )
    for model, learning_rate in zip(models, (None, 0.5)):
        expected_splits, log_odds = plain_trees.fit_boosted_stumps(
            *(array[:200] for array in rows), 11 if learning_rate else 14, learning_rate
        )
        assert [stump[:2] for stump in model.stumps] == expected_splits
        np.testing.assert_allclose(
            collect_predictions(data, stumps=model).score[:200], log_odds, atol=1e-9
        )
    requests = [
        step.keywords["question"]
        for call in mock_sum_each.call_args_list[1:]
        for step in call.args[1].values()
    ]
    assert max(len(request.model.stumps) for request in requests) < 4
    assert as_if_huge or mock_sum_each.call_count == 1 + 14
