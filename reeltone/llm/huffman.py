"""Canonical, length-limited Huffman coding of token ids, vectorised over batches of documents."""

import functools
from dataclasses import dataclass

import numpy as np

from reeltone.llm.batches import lengths_to_bounds, parent_indices, places, run_starts

# A checkpoint is a bit offset, recorded at a document's first id and at this interval after it.
IDS_PER_CHECKPOINT = 512
# A code must fit in a four-byte read, regardless of its bit offset in the first byte.
MAX_CODE_BITS = 25

_LENGTH_BITS = 5


def checkpoint_bounds(n_ids: np.ndarray) -> np.ndarray:
    """Return each document's bounds in the checkpoint array, given its token count."""
    return lengths_to_bounds(-(-n_ids.astype(np.int64) // IDS_PER_CHECKPOINT))


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code, where ``lengths[i]`` is the code length of id i in bits, or 0 if it has no code.

    Codes are assigned in ascending order of length and then id, so the lengths fully determine them.
    """

    lengths: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray, max_bits: int) -> "HuffmanCode":
        """Build the optimal code with at most ``max_bits`` per id by package-merge (Larmore and Hirschberg, 1990)."""
        used_ids = np.flatnonzero(counts)
        if not max(len(used_ids) - 1, 1).bit_length() <= max_bits <= MAX_CODE_BITS:
            raise ValueError(
                f"{len(used_ids):,} ids cannot be coded with a limit of {max_bits} bits"
            )
        ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
        weights, leaf_masks = np.zeros(0, np.int64), []
        for _ in range(max_bits):
            packages = weights[:-1:2] + weights[1::2]
            merged = np.concatenate([counts[ids_by_count], packages])
            order = np.argsort(merged, kind="stable")
            weights = merged[order]
            leaf_masks.append(order < len(used_ids))
        lengths = np.zeros(len(counts), np.uint8)
        n_selected = max(2 * len(used_ids) - 2, 1)
        for is_leaf in reversed(leaf_masks):
            n_leaves = np.count_nonzero(is_leaf[:n_selected])
            lengths[ids_by_count[:n_leaves]] += 1
            n_selected = 2 * (n_selected - n_leaves)
        return cls(lengths)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the encoded bytes, each document's byte bounds, and checkpoints relative to each document's start."""
        bit_offsets = lengths_to_bounds(self.lengths.take(ids))
        n_ids = np.diff(bounds)
        bit_bounds = bit_offsets[bounds]
        byte_bounds = lengths_to_bounds(-(-np.diff(bit_bounds) // 8))
        positions = bit_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - bit_bounds[:-1], n_ids
        )
        # Pack codes that start in the same 32-bit word into 64 bits; the lower half carries over to the next word.
        word_indices = positions >> 5
        word_starts = run_starts(word_indices)
        packed = np.bitwise_or.reduceat(
            self._top_aligned.take(ids) >> (positions & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        words[word_indices[word_starts]] = packed >> np.uint64(32)
        words[word_indices[word_starts] + 1] |= packed.astype(np.uint32)
        ckpt_bounds = checkpoint_bounds(n_ids)
        doc_indices = parent_indices(ckpt_bounds)
        checkpoints = (
            bit_offsets[bounds[doc_indices] + places(ckpt_bounds) * IDS_PER_CHECKPOINT]
            - bit_bounds[doc_indices]
        )
        return words.astype(">u4").view(np.uint8), byte_bounds, checkpoints

    def decode(
        self, encoded: bytes, checkpoints: np.ndarray, n_ids: np.ndarray
    ) -> np.ndarray:
        """Decode documents of ``n_ids`` token ids each, given checkpoints as bit offsets into ``encoded``.

        Decoding advances from all checkpoints in lockstep, with one table lookup per id.
        """
        ckpt_bounds = checkpoint_bounds(n_ids)
        run_lengths = np.minimum(
            n_ids[parent_indices(ckpt_bounds)]
            - places(ckpt_bounds) * IDS_PER_CHECKPOINT,
            IDS_PER_CHECKPOINT,
        )
        byte_windows = np.ndarray(
            len(encoded) + 1, ">u4", encoded + bytes(4), strides=1
        ).astype(np.uint32)
        table = self._table
        unused_bits = 32 - self._longest
        entries = np.empty((run_lengths.max(initial=0), len(checkpoints)), np.uint32)
        positions = checkpoints.astype(np.int64)
        for step_entries in entries:
            next_bits = byte_windows.take(positions >> 3, mode="clip") >> (
                unused_bits - (positions & 7)
            )
            step_entries[:] = table.take(next_bits & (len(table) - 1))
            positions += step_entries & (2**_LENGTH_BITS - 1)
        return entries.T[np.arange(len(entries)) < run_lengths[:, None]] >> _LENGTH_BITS

    @functools.cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @functools.cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that have a code, in canonical order, and the number of lookup table entries for each."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @functools.cached_property
    def _top_aligned(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        ids, n_patterns = self._in_code_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_bounds(n_patterns)[:-1]
        return codes << np.uint64(64 - self._longest)

    @functools.cached_property
    def _table(self) -> np.ndarray:
        """The lookup table from each maximum-length bit pattern to the packed id and length of its leading code."""
        ids, n_patterns = self._in_code_order
        entries = np.repeat(
            (ids << _LENGTH_BITS | self.lengths[ids]).astype(np.uint32), n_patterns
        )
        return np.pad(entries, (0, 2**self._longest - len(entries)))
