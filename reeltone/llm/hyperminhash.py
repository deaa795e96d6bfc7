"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017), vectorised over batches of texts.

The high bits of a shingle's hash select one of ``N_BUCKETS`` buckets. Each bucket's 16-bit register encodes the
remaining bits of its minimum hash: the number of leading zeros plus one, and the ``MANTISSA_BITS`` bits
after the first 1. The register of an empty bucket is 0.
"""

import functools

import numpy as np

from reeltone.llm.batches import parent_indices, run_starts
from reeltone.llm.words import splitmix64

BUCKET_BITS = 8
N_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# The number of hash bits that a float64 can represent exactly.
_FRACTION_BITS = 53
# The target probability that a pair exactly at the similarity threshold shares no LSH band.
_FALSE_NEGATIVE_RATE = 1e-5


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set returned by ``shingle_sets``."""
    slots = parent_indices(bounds) * N_BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = run_starts(slots)
    remaining_bits = (hashes[min_indices] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _FRACTION_BITS
    )
    fractions, exponents = np.frexp(remaining_bits.astype(np.float64))
    mantissas = (fractions * 2 ** (MANTISSA_BITS + 1)).astype(
        np.int32
    ) % 2**MANTISSA_BITS
    registers = np.zeros((len(bounds) - 1) * N_BUCKETS, np.uint16)
    registers[slots[min_indices]] = (
        _FRACTION_BITS - exponents + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, N_BUCKETS)


@functools.cache
def band_size(percent: int) -> int:
    """Return the largest band size, in registers, that meets the false negative target at ``percent`` similarity."""
    sizes = range(1, N_BUCKETS // 8 + 1)
    false_negative_rates = {
        size: (1 - (percent / 100) ** size) ** (N_BUCKETS // size) for size in sizes
    }
    return max(
        (size for size in sizes if false_negative_rates[size] <= _FALSE_NEGATIVE_RATE),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of ``band_size`` registers in each sketch.

    Empty buckets would make all short texts collide, so sketches are densified: each empty bucket takes the
    value of the first non-empty one in its own fixed random probe order (Shrivastava, 2017).
    """
    tagged_registers = registers.astype(np.uint32) << BUCKET_BITS | np.arange(
        N_BUCKETS, dtype=np.uint32
    )
    densified = tagged_registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in _densification_order():
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = tagged_registers[
            rows, probe_buckets[buckets]
        ]
        is_empty = fill_values < N_BUCKETS
        rows, buckets = rows[is_empty], buckets[is_empty]
    n_bands = N_BUCKETS // band_size
    keys = splitmix64(np.arange(n_bands))
    for i in range(band_size):
        keys = splitmix64(keys ^ densified[:, i * n_bands : (i + 1) * n_bands])
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one non-empty set and each of several others.

    Counts matching registers and subtracts the collisions expected for sets of these sizes. Returns the
    estimates and the number of buckets each is based on.
    """
    n_matches = np.count_nonzero(
        (other_registers == registers) & (registers != 0), axis=1
    )
    n_filled = np.count_nonzero(other_registers | registers, axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_filled, n_filled


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed, with the set's load factor as its rate. Between 2**-k
    and twice that, registers have a resolution of 2**-(k + MANTISSA_BITS).
    """
    distinct_sizes, inverse_indices = np.unique(other_sizes, return_inverse=True)
    rate = size / N_BUCKETS
    other_rates = distinct_sizes / N_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, 32)
    p_both_above = np.exp(-np.outer(rate + other_rates, lower_bounds))
    mean_widths = (p_both_above - p_both_above**2) @ lower_bounds / 2**MANTISSA_BITS
    return (N_BUCKETS * rate * other_rates / (rate + other_rates) * mean_widths)[
        inverse_indices
    ]


@functools.cache
def _densification_order() -> np.ndarray:
    """Return a matrix whose column b is the order in which buckets are probed to fill empty bucket b."""
    return np.argsort(
        splitmix64(np.arange(N_BUCKETS**2)).reshape(N_BUCKETS, N_BUCKETS), axis=0
    )
