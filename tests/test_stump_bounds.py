"""Test that computing split gain bounds for all columns needs little memory beyond the block itself."""

import tracemalloc

import numpy as np
import pytest

from reeltone.models import boosting
from reeltone.models.blocks import Block


@pytest.fixture(scope="module")
def weighed():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 300))
    signs = rng.choice([-1.0, 1.0], 2000)
    block = Block(
        np.arange(2000), signs, {}, *np.int32(features.nonzero()), features.ravel(), 300
    )
    weights = rng.random(2000) * [signs < 0, signs > 0]
    return block.by_column, weights, weights.sum(axis=1, keepdims=True)


def test_peak_working_memory_is_below_block_size(weighed):
    tracemalloc.start()
    try:
        gains, (_, peak_bytes) = (
            boosting._best_gains(*weighed),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert len(gains) == 300 and peak_bytes < weighed[0].values.nbytes


def test_gains_are_independent_of_chunk_size(weighed, monkeypatch):
    results = []
    for n_cells in (1, 10**9):
        monkeypatch.setattr(boosting, "_CELLS_PER_STEP", n_cells)
        results.append(boosting._best_gains(*weighed))
    np.testing.assert_allclose(*results, rtol=1e-7)
