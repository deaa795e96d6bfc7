"""Global shingle orderings and shingle set prefixes for prefix filtering.

Under any total order shared by all documents, two similar sets have overlapping prefixes. Each ordering
puts rare shingles first and uses its own hash to break ties between shingles of similar frequency.
Frequencies are estimated over all documents with a fixed number of counters. Estimation errors can
slow down a join but do not affect its correctness.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reeltone.llm.batches import (
    Batches,
    as_binary,
    lengths_to_bounds,
    chunk_ranges,
    flatten,
    map_batches,
    ranges,
)
from reeltone.llm.words import splitmix64, shingle_sets

N_COUNTERS = 2**21

# Number of segments the counters are split into. Each segment is aggregated by a single task.
_SEGMENTS = 256
_LEVEL_BITS = 6
# A counter indicates a frequent shingle if it is this many standard deviations above the median.
_DEVIATIONS = 4


@dataclass(frozen=True)
class ShingleOrders:
    """Frequency-based shingle orderings. ``levels`` holds the bit length of each counter's excess over the noise floor."""

    levels: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, shingle_words: int) -> "ShingleOrders":
        counts = _count_document_frequencies(texts, shingle_words, N_COUNTERS)
        median_count = np.median(counts)
        excess = np.maximum(
            counts - median_count - _DEVIATIONS * np.sqrt(median_count + 1), 0
        )
        return cls(np.frexp(np.floor(excess))[1].astype(np.uint8))

    def prefixes(
        self,
        order: int,
        shingles: np.ndarray,
        bounds: np.ndarray,
        percent: int,
        min_overlap: np.ndarray | int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys of each set's prefix and the offsets of the prefixes.

        The prefix length is ``min_overlap`` plus the number of the set's shingles that a similar set may lack,
        so the prefix contains the first ``min_overlap`` shingles that the two sets share.
        """
        levels = self.levels.take(_counter_indices(shingles, len(self.levels))).astype(
            np.uint64
        )
        sort_keys = levels << np.uint64(64 - _LEVEL_BITS) | splitmix64(
            shingles + np.uint64(order)
        ) >> np.uint64(_LEVEL_BITS)
        for start, end in itertools.pairwise(bounds.tolist()):
            sort_keys[start:end].sort()
        set_sizes = np.diff(bounds)
        prefix_lengths = np.minimum(
            set_sizes * (100 - percent) // 100 + min_overlap, set_sizes
        )
        return sort_keys[ranges(bounds[:-1], prefix_lengths)], lengths_to_bounds(
            prefix_lengths
        )


def _counter_indices(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    return shingles.view(np.int64) & (n_counters - 1)


def _count_document_frequencies(
    texts: DataFrame, shingle_words: int, n_counters: int
) -> np.ndarray:
    """Count the (document, shingle) pairs whose shingle hashes to each counter."""
    schema = "segment int, loads binary"
    segment_size = n_counters // _SEGMENTS

    def count_partition(batches: Batches) -> Iterator[dict]:
        counts = np.zeros(n_counters, np.int64)
        for batch in batches:
            for row_range in chunk_ranges(batch["text"]):
                np.add.at(
                    counts,
                    _counter_indices(
                        shingle_sets(batch["text"][row_range], shingle_words)[0],
                        n_counters,
                    ),
                    1,
                )
        if max_count := counts.max():
            downcast_counts = counts.astype(np.min_scalar_type(max_count))
            yield {
                "segment": np.arange(_SEGMENTS),
                "loads": as_binary(
                    downcast_counts, segment_size * np.arange(_SEGMENTS + 1)
                ),
            }

    def merge_counts(batches: Batches) -> Iterator[dict]:
        totals = defaultdict(lambda: np.zeros(segment_size, np.uint64))
        for batch in batches:
            for segment, packed_counts in zip(
                batch["segment"].to_pylist(), batch["loads"].to_pylist()
            ):
                totals[segment] += np.frombuffer(
                    packed_counts, f"u{len(packed_counts) // segment_size}"
                )
        yield {
            "segment": list(totals),
            "loads": [counts.tobytes() for counts in totals.values()],
        }

    partial_counts = map_batches(
        texts.select("text"), count_partition, schema
    ).repartition("segment")
    segments = (
        map_batches(partial_counts, merge_counts, schema).toArrow().sort_by("segment")
    )
    return (
        flatten(segments["loads"].combine_chunks(), np.int64)[0]
        if len(segments)
        else np.zeros(n_counters)
    )
