"""Vectorised word splitting, rolling hashes and shingling for batches of texts."""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reeltone.llm.batches import lengths_to_bounds, ranges

# An odd 64-bit base for polynomial hashes: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as a dictionary-encoded array, and each text's bounds within it.

    Words are delimited by ASCII whitespace (space and U+0009 to U+000D). A null text has no words.
    """
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.dictionary_encode().filter(is_word),
        lengths_to_bounds(is_word)[parts.offsets.to_numpy()],
    )


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    ).take(words.indices.to_numpy())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on 64-bit integers in which each input bit affects every output bit."""
    mixed = values.astype(np.uint64) + HASH_BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def roll(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each polynomial rolling hash by the corresponding element of ``following``."""
    return hashes * HASH_BASE + following


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their bounds.

    ASCII letters are lowercased. A text with fewer than ``n_words`` words yields one shingle, and a text
    with no words yields none.
    """
    words, bounds = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(hash_words(words), np.repeat(bounds[1:], n_words - 1), 0)
    n_windows = len(padded) - n_words + 1
    window_hashes = functools.reduce(
        roll, (padded[shift : shift + n_windows] for shift in range(n_words))
    )
    lengths = np.diff(bounds)
    shingle_counts = np.maximum(lengths - n_words + 1, lengths > 0)
    hashes = splitmix64(
        window_hashes[
            ranges(lengths_to_bounds(lengths + n_words - 1)[:-1], shingle_counts)
        ]
    )
    bounds = lengths_to_bounds(shingle_counts)
    for start, end in itertools.pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], lengths_to_bounds(is_first[:-1])[bounds]


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each set produced by ``shingle_sets``."""
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, bounds[1:-1])
    ]
