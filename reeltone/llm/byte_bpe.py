"""Byte-level BPE encoding and decoding from a rank file, compatible with the ``tiktoken`` library.

Texts are split into slices by ``pretokens``. A worker encodes each distinct slice once and caches its ids.
Encoding and decoding both run per partition, without a shuffle.
"""

import base64
import functools
import heapq
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from reeltone.llm.batches import (
    as_binary,
    lengths_to_bounds,
    batch_to_columns,
    flatten,
    map_chunks,
    parent_indices,
    ranges,
)
from reeltone.llm.pretokens import slice_bounds
from reeltone.llm.slice_cache import SliceCache
from reeltone.llm.tables import sanitise_utf8
from reeltone.llm.tokens import ID_TYPE

# The start of a slice within its document, as a byte offset and a token offset.
OFFSET_TYPE = np.dtype([("byte", "<u4"), ("id", "<u4")])

_NO_MERGE = np.iinfo(np.int64).max
# Slices up to this many bytes use the vectorised merge, which is quadratic in their length.
_SHORT_SLICE_BYTES = 48


@dataclass(frozen=True)
class Ranks:
    """A rank file, read once and broadcast to the executors. Each line is a base64 token and its rank (token id)."""

    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> "Ranks":
        return cls(spark.sparkContext.broadcast(Path(path).read_bytes()))

    @property
    def vocabulary(self) -> "Vocabulary":
        return _get_vocabulary(self.content.value)


def encode_texts(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode each input row as ``doc_id, n_tokens, ids`` and ``offsets``, which has one ``OFFSET_TYPE`` per slice.

    There are no special tokens. A null text is treated as empty and has no ids, invalid UTF-8 is read
    as U+FFFD, duplicate rows are each encoded, and other columns are ignored.
    """

    def encode(batch: pa.RecordBatch) -> dict:
        content, bounds = flatten(batch["text"])
        splits = slice_bounds(content, bounds)
        ids, id_offsets = flatten(
            ranks.vocabulary.encode(as_binary(content, splits)), ID_TYPE
        )
        doc_slice_bounds = np.searchsorted(splits, bounds)
        doc_indices = parent_indices(doc_slice_bounds)
        id_bounds = id_offsets[doc_slice_bounds]
        offsets = np.empty(len(doc_indices), OFFSET_TYPE)
        offsets["byte"], offsets["id"] = (
            splits[:-1] - bounds[doc_indices],
            id_offsets[:-1] - id_bounds[doc_indices],
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(id_bounds),
            "ids": as_binary(ids, id_bounds),
            "offsets": as_binary(offsets, doc_slice_bounds),
        }

    texts = documents.select("doc_id", sanitise_utf8("text"))
    return map_chunks(
        texts,
        "text",
        encode,
        "doc_id bigint, n_tokens bigint, ids binary, offsets binary",
    )


def decode_ids(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id, ids`` and the ``decoded`` bytes. Null ids are treated as empty; unknown ids raise an error."""

    def decode(batch: pa.RecordBatch) -> dict:
        return batch_to_columns(batch) | {
            "decoded": ranks.vocabulary.decode(*flatten(batch["ids"], ID_TYPE))
        }

    return map_chunks(
        encoded.select("doc_id", "ids"),
        "ids",
        decode,
        "doc_id bigint, ids binary, decoded binary",
    )


def decode_spans(
    encoded: DataFrame, ranks: Ranks, start: Column, end: Column
) -> DataFrame:
    """Decode only the slices that overlap the byte range ``[start, end)`` of each text, located by their offsets.

    Returns ``doc_id``, the ``start`` of the first such slice and their concatenated ``text``. Unlike
    tokens, slices never split a character.
    """

    def decode(batch: pa.RecordBatch) -> dict:
        ids, id_bounds = flatten(batch["ids"], ID_TYPE)
        offsets, doc_slice_bounds = flatten(batch["offsets"], OFFSET_TYPE)
        spans = np.zeros((3, len(batch)), np.int64)
        for row, (start_byte, end_byte) in enumerate(
            zip(batch["start"].to_pylist(), batch["end"].to_pylist())
        ):
            doc_offsets = offsets[doc_slice_bounds[row] : doc_slice_bounds[row + 1]]
            if len(doc_offsets) and start_byte < end_byte:
                slice_start, id_start = doc_offsets[
                    np.searchsorted(doc_offsets["byte"], start_byte, "right") - 1
                ].tolist()
                id_offsets = np.append(
                    doc_offsets["id"], id_bounds[row + 1] - id_bounds[row]
                )
                spans[:, row] = (
                    slice_start,
                    id_start,
                    id_offsets[np.searchsorted(doc_offsets["byte"], end_byte)]
                    - id_start,
                )
        starts, id_starts, n_ids = spans
        texts = ranks.vocabulary.decode(
            ids[ranges(id_bounds[:-1] + id_starts, n_ids)], lengths_to_bounds(n_ids)
        )
        return {"doc_id": batch["doc_id"], "start": starts, "text": texts}

    limits = (
        greatest(limit, lit(0)).alias(name)
        for name, limit in (("start", start), ("end", end))
    )
    spans = encoded.select("doc_id", "ids", "offsets", *limits)
    return map_chunks(spans, "ids", decode, "doc_id bigint, start bigint, text string")


class Vocabulary:
    """A BPE vocabulary. Adjacent parts merge if their concatenation is a token: lowest rank first, then leftmost."""

    def __init__(self, rank_file: bytes):
        fields = rank_file.split()
        self._ranks = ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (_NO_MERGE, _NO_MERGE)]).T.copy()
        self._cache = SliceCache(self._merge)

    def encode(self, slices: pa.Array) -> pa.Array:
        """Return the token ids of each slice."""
        return self._cache.encode(slices)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id to be decoded is not in the vocabulary")
        content, byte_offsets = flatten(tokens)
        return as_binary(content, byte_offsets[bounds])

    def _merge(self, slices: pa.Array) -> pa.Array:
        """Apply BPE merges, writing each slice's ids to a buffer at its byte offset and then dropping unused slots."""
        content, bounds = flatten(slices)
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        ids = np.full(len(content), -1)
        exact_ids = pc.index_in(slices, self._tokens).fill_null(-1).to_numpy()
        ids[starts] = exact_ids
        is_short = lengths <= _SHORT_SLICE_BYTES
        self._merge_short(
            content,
            starts[(exact_ids < 0) & is_short],
            lengths[(exact_ids < 0) & is_short],
            ids,
        )
        for index in np.flatnonzero((exact_ids < 0) & ~is_short):
            merged = self._merge_long(slices[index].as_py())
            ids[starts[index] : starts[index] + len(merged)] = merged
        return as_binary(
            ids[ids >= 0].astype(ID_TYPE), lengths_to_bounds(ids >= 0)[bounds]
        )

    def _merge_short(
        self,
        content: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge slices with equal part counts as matrix rows; each merge moves a row to the next narrower matrix."""
        max_length = lengths.max(initial=0)
        row_starts = np.zeros(0, np.int64)
        # ``merges[row, i]`` is the token id produced by merging parts i and i + 1.
        parts = merges = np.zeros((0, max_length), np.int64)
        for width in range(max_length, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            new_parts = self._byte_ids[content[new_starts[:, None] + columns]]
            row_starts, parts = np.concatenate(
                [row_starts, new_starts]
            ), np.concatenate([parts, new_parts])
            merges = np.concatenate(
                [merges, self._merge_of(new_parts, np.roll(new_parts, -1, axis=1))]
            )
            merges[:, -1] = _NO_MERGE
            best = merges.argmin(axis=1)
            merged = merges[np.arange(len(best)), best]
            can_merge = merged != _NO_MERGE
            ids[row_starts[~can_merge, None] + columns] = parts[~can_merge]
            keep_mask = can_merge[:, None] & (columns != best[:, None] + 1)
            row_starts, best, rows = (
                row_starts[can_merge],
                best[can_merge],
                np.arange(np.count_nonzero(can_merge)),
            )
            parts, merges = (
                matrix[keep_mask].reshape(len(rows), width - 1)
                for matrix in (parts, merges)
            )
            parts[rows, best] = merged[can_merge]
            for left in (np.maximum(best - 1, 0), best):
                merges[rows, left] = self._merge_of(
                    parts[rows, left], parts[rows, np.minimum(left + 1, width - 2)]
                )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges in O(n log n), using a linked list of parts and a heap of candidate merges."""
        size, ranks, heap = len(piece), self._ranks, []
        # The part that starts at byte i ends at ``ends[i]``, which is 0 once it is merged into its predecessor.
        ends = list(range(1, size + 1))
        previous = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and ends[start] < size
                and (rank := ranks.get(piece[start : ends[ends[start]]])) is not None
            ):
                heapq.heappush(heap, (rank, start, ends[ends[start]]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], previous[end] = end, 0, start
                push_candidate(previous[start])
                push_candidate(start)
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


_get_vocabulary = functools.lru_cache(maxsize=1)(Vocabulary)
