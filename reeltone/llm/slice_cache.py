"""Cache the token ids of words so that each worker encodes a frequent word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CAPACITY_BYTES = 48 * 2**20

_ENTRY_OVERHEAD = 16


class SliceCache:
    """An LFU cache of encoded byte strings that calls ``encode_fn`` only on distinct cache misses.

    Entries are stored in Arrow arrays and looked up in batches. When the cache is full, it shrinks to half
    its capacity, retaining the entries requested by the most batches.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], capacity: int = CAPACITY_BYTES
    ):
        self._encode_new = encode_fn
        self._capacity = capacity
        self._slices = self._ids = pa.array([], pa.large_binary())
        self._hits = np.zeros(0, np.int32)

    @property
    def n_bytes(self) -> int:
        return self._slices.nbytes + self._ids.nbytes

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token."""
        dict_encoded = pretokens.dictionary_encode()
        dict_indices = pc.index_in(self._slices, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._slices) + np.arange(len(misses))
            self._add(dict_encoded.dictionary.take(misses))
        self._hits[cache_indices] += 1
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        if self.n_bytes > self._capacity:
            self._evict()
        return token_ids

    def _add(self, pretokens: pa.Array) -> None:
        self._ids = pa.concat_arrays([self._ids, self._encode_new(pretokens)])
        self._slices = pa.concat_arrays([self._slices, pretokens])
        self._hits = np.pad(self._hits, (0, len(pretokens)))

    def _evict(self) -> None:
        entry_sizes = (
            pc.binary_length(self._slices).to_numpy()
            + pc.binary_length(self._ids).to_numpy()
            + _ENTRY_OVERHEAD
        )
        by_frequency = np.argsort(-self._hits, kind="stable")
        retained = by_frequency[
            np.cumsum(entry_sizes[by_frequency]) <= self._capacity // 2
        ]
        self._slices, self._ids, self._hits = (
            self._slices.take(retained),
            self._ids.take(retained),
            self._hits[retained] // 2,
        )
