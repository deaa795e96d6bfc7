"""Tests that length-limited Huffman codes are optimal and token files round-trip losslessly."""

import itertools

import numpy as np
import pandas as pd
import pytest
from reeltone.llm.batches import lengths_to_bounds, parent_indices
from reeltone.llm.huffman import HuffmanCode, checkpoint_bounds
from tests.llm import plain
from tests.llm.rows import table


def expected_token_file_rows(rows, name):
    doc_ids, texts = zip(*sorted(rows, key=lambda row: (row[0] is None, row[0])))
    documents = [[*ids, 1] for ids in plain.encode_with_library(name, texts)]
    return list(
        zip(
            doc_ids,
            itertools.accumulate(map(len, documents), initial=0),
            map(len, documents),
            documents,
        )
    )


@pytest.mark.parametrize("max_bits", [3, 4, 6])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    candidates = np.array(list(itertools.product(range(1, max_bits + 1), repeat=7)))
    prefix_codes = candidates[(0.5**candidates).sum(axis=1) <= 1]
    skewed_counts = 2 ** np.random.default_rng(0).integers(12, size=(20, 7))
    for counts in [np.array([1, 1, 2, 3, 5, 8, 13]), np.ones(7, int), *skewed_counts]:
        lengths = HuffmanCode.for_counts(np.append(counts, 0), max_bits).lengths
        assert (
            lengths[-1] == 0
            and lengths.max() <= max_bits
            and (0.5 ** lengths[:-1]).sum() == 1
        )
        assert lengths[:-1] @ counts == (prefix_codes @ counts).min()


def test_raises_when_max_bits_is_too_small():
    with pytest.raises(ValueError, match="9 ids"):
        HuffmanCode.for_counts(np.ones(9, int), 3)


@pytest.mark.parametrize(
    ("counts", "max_bits"),
    [([0, 5], 1), (2 ** np.arange(40), 25), (np.arange(3000) ** 3, 13)],
)
def test_encoding_round_trips_across_checkpoints(counts, max_bits):
    code = HuffmanCode.for_counts(np.array(counts), max_bits)
    n_ids = np.array([1, 0, 511, 512, 513, 5000, 2])
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), n_ids.sum())
    encoded, byte_bounds, checkpoints = code.encode(ids, lengths_to_bounds(n_ids))
    bit_offsets = (
        checkpoints + 8 * byte_bounds[parent_indices(checkpoint_bounds(n_ids))]
    )
    np.testing.assert_array_equal(
        code.decode(encoded[: byte_bounds[-1]].tobytes(), bit_offsets, n_ids), ids
    )


def test_codes_are_canonical():
    encoded, _, _ = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([0, 1, 2, 3]), np.array([0, 4])
    )
    assert "".join(map(str, np.unpackbits(encoded)[:9])) == "10" + "0" + "110" + "111"
