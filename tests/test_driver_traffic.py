"""Tests that training does not collect wide aggregates to the driver, regardless of the number of passes."""

import pickle

import numpy as np
import pytest
from pyspark import RDD, SparkContext, cloudpickle

from reeltone import storage
from reeltone.models import dataset, linear, passes
from reeltone.models.boosting import GradientBoosting
from reeltone.models.linear import LinearClassifier
from tests.support import matrices

N_COLUMNS = 1500


@pytest.fixture(autouse=True)
def several_tasks(monkeypatch):
    monkeypatch.setattr(dataset, "MIN_ROWS_PER_TASK", 10)


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(0)
    features = rng.random((120, N_COLUMNS)) * (rng.random((120, N_COLUMNS)) < 0.05)
    labels = np.arange(120) % 2
    features[:, 0] = labels + rng.normal(0, 0.5, 120)
    return matrices.make_dataset(spark, features, labels)


@pytest.fixture
def collected_bytes(monkeypatch):
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(self):
        sizes.append(len(pickle.dumps(result := original_collect(self))))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def test_cross_validation_collects_no_samples_or_gradients_and_cleans_up(
    spark, data, collected_bytes, monkeypatch
):
    expected = LinearClassifier().cross_validate(data, [0.05], 3)
    monkeypatch.setattr(linear, "SAMPLE_CELLS", 3000)
    np.testing.assert_array_equal(
        LinearClassifier().cross_validate(data, [0.05], 3).correct, expected.correct
    )
    assert max(collected_bytes) < 2 * N_COLUMNS
    scratch_names = storage.list_child_names(
        spark, storage.scratch_path(spark, "any").rpartition("/")[0]
    )
    assert not [
        name for name in scratch_names if name.startswith(("fits-", "profiles-"))
    ]


def test_tree_aggregation_matches_single_level_fit(data, monkeypatch):
    single_level_model = LinearClassifier().fit(data)
    monkeypatch.setattr(passes, "_MAX_FAN_IN", 2)
    np.testing.assert_allclose(
        LinearClassifier().fit(data).weights, single_level_model.weights, atol=1e-9
    )


def test_boosting_collects_no_bounds_or_histograms(data, collected_bytes):
    assert len(GradientBoosting(3).fit(data).stumps) == 3
    # Skip the first pass, which collects per-column cell counts once for all stumps.
    assert max(collected_bytes[1:]) < 2 * N_COLUMNS


def test_column_list_is_not_serialised_with_every_pass(data):
    assert len(cloudpickle.dumps(data._get_reader)) < 2 * N_COLUMNS


def test_state_broadcasts_are_destroyed_when_passes_finish(data, monkeypatch):
    broadcasts, original = [], SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: broadcasts.append(original(*args)) or broadcasts[-1],
    )
    with data.training.passes() as runner:
        for _ in range(3):
            runner.advance(lambda block, _: block, np.zeros(10_000))
        assert runner.sum(lambda block, _: (len(block),)) == (120,)
    assert [broadcast._jbroadcast.isValid() for broadcast in broadcasts] == [False] * 3


@pytest.mark.parametrize("deal", [passes.deal_in_bulk, passes.deal_one_by_one])
def test_driver_unregisters_shuffle_after_pass_finishes(spark, data, deal):
    tracker = spark._jsc.sc().env().mapOutputTracker()
    with data.training.passes() as runner:
        start_id = spark._jsc.sc().newShuffleId()
        result = runner.shuffle(
            lambda blocks, _: ((0, len(block)) for block in blocks),
            lambda pairs, _: pairs,
            None,
            2,
            deal=deal,
        )
        shuffle_ids = range(start_id + 1, spark._jsc.sc().newShuffleId())
        assert shuffle_ids and not any(map(tracker.containsShuffle, shuffle_ids))
        assert (
            runner.sum(lambda block, _: (len(block),))
            == (sum(size for _, size in result),)
            == (120,)
        )
