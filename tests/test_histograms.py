"""Tests that histogram merge memory depends mainly on the number of distinct bins, not input cells."""

import tracemalloc

import numpy as np

from reeltone.models.cuts import Histogram


def test_merges_histograms_incrementally_with_bounded_memory():
    groups = np.arange(10_000) % 10
    histograms = (
        Histogram.of_cells(groups.copy(), np.ones(10_000), np.ones((2, 10_000), int))
        for _ in range(100)
    )
    tracemalloc.start()
    try:
        merged, (_, peak_bytes) = (
            Histogram.merge(histograms),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(merged.sums, np.full((2, 10), 100_000))
    assert peak_bytes < 40e6
