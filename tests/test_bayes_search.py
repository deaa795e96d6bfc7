"""Tests for aggregation reuse and broadcast size in the naive Bayes smoothing grid search."""

from unittest.mock import patch

import numpy as np
import pytest

from reeltone.models import bayes
from reeltone.models.base import GridSearch
from reeltone.operators import joins
from tests.support import matrices

N_COLUMNS = 400


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(0)
    features = rng.random((60, N_COLUMNS)) * (rng.random((60, N_COLUMNS)) < 0.2)
    return matrices.make_dataset(spark, features, np.arange(60) % 2, n_fit=50)


@pytest.mark.parametrize("kind", ["multinomial", "bernoulli"])
def test_grid_search_aggregates_once_and_matches_refit(data, kind):
    with patch.object(bayes.ClassSums, "of", wraps=bayes.ClassSums.of) as sums_spy:
        tuned = GridSearch(bayes.NaiveBayes(kind), (0.01, 1.0, 100.0)).fit(data)
    assert sums_spy.call_count == 1
    refitted = bayes.NaiveBayes(kind, tuned.strength).fit(data)
    np.testing.assert_allclose(
        *(
            matrices.collect_predictions(data, only=model).score
            for model in (tuned, refitted)
        ),
        atol=1e-9
    )


def test_broadcast_size_accounts_for_sums_of_all_folds(data, monkeypatch):
    sums = bayes.NaiveBayes("bernoulli").sums(data, 10)
    max_bytes = 100 * N_COLUMNS
    expected = sums.cross_validate(data.as_cells(), [0.3])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", max_bytes)
    with patch.object(joins.F, "broadcast", wraps=joins.F.broadcast) as broadcast_spy:
        actual = sums.cross_validate(data.as_cells(), [0.3])
    assert (
        max(call.args[0].count() for call in broadcast_spy.call_args_list) * 22 * 8
        <= max_bytes
    )
    np.testing.assert_array_equal(actual.correct, expected.correct)
