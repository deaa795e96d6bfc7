"""Tests that best-fit decreasing packing preserves all token IDs and leaves no gaps between chunks."""

import itertools
import random
from collections import defaultdict
from reeltone.llm.packing import BestFitPacker, PackingConfig
from tests.llm.rows import EDGE_CASE_DOCUMENTS, prose, table

ROWS = [*EDGE_CASE_DOCUMENTS, *((key, prose(key % 23, key)) for key in range(100, 400))]
SMALL_PACKING = PackingConfig(window=100, documents_per_shard=100)


def group_and_check_sequences(chunks, window):
    """Group chunks by sequence, asserting that they are contiguous from offset 0 and fit in the window."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sum(prev.length for prev in sequences[chunk.sequence_id])
            <= window - chunk.length
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_packer_selects_best_fit_window():
    rng = random.Random(0)
    for window in (1, 7, 64, 100):
        packer, free_space = BestFitPacker(window), []
        for length in sorted(rng.choices(range(1, window + 1), k=500), reverse=True):
            best_fit = min(
                (space for space in free_space if space >= length), default=window
            )
            index, offset = packer.place(length)
            free_space += [window] * (index == len(free_space))
            assert free_space[index] == best_fit == window - offset
            free_space[index] -= length
