"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer than
the context window are split, into full windows and a remainder. Pieces are hash-partitioned into
shards that are packed independently, which takes one shuffle. The shard count depends only on the
document count, so the output is the same on any cluster.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, pmod, xxhash64

from reeltone.llm.batches import (
    Batches,
    as_binary,
    as_lists,
    lengths_to_bounds,
    batch_to_columns,
    flatten,
    map_batches,
    map_chunks,
    parent_indices,
    places,
    run_starts,
)
from reeltone.llm.tables import sanitise_utf8
from reeltone.llm.tokens import ID_TYPE, SharedTokenizer
from reeltone.session import shuffle_partitions

_FULL_WINDOWS_PER_BATCH = 1024
_PIECE_FIELDS = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SEQUENCE_FIELDS = (
    "sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>, "
    "input_ids array<int>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold at most ``window`` tokens. ``end_id`` is both the end-of-document and the padding token."""

    window: int = 1024
    end_id: int = 0
    documents_per_shard: int = 4096


class BestFitPacker:
    """Best-fit bin packer for one shard. Segment tree leaf r is r if an open window has remaining capacity r."""

    def __init__(self, window: int):
        self._window = window
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._windows_by_room: dict[int, list[int]] = defaultdict(list)
        self._n_windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting window, or a new one if none fits. Return the window id and offset."""
        if self._most_room[1] < length:
            window_id = self._n_windows
            capacity = self._window
            self._n_windows += 1
        else:
            capacity = self._tightest_room(length)
            window_id = self._windows_by_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._windows_by_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def retire(self, max_open: int) -> list[int]:
        """Close all but the ``max_open`` windows with the most remaining capacity, and return the ids left open."""
        open_ids = []
        for capacity, window_ids in sorted(self._windows_by_room.items(), reverse=True):
            del window_ids[max_open - len(open_ids) :]
            open_ids += window_ids
            self._refresh(capacity)
        return open_ids

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        tree = self._most_room
        node = self._first_leaf + capacity
        tree[node] = capacity if self._windows_by_room[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_pieces(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per piece: ``doc_id, start, length, doc_tokens, ids`` and its position, ``sequence_id, offset``.

    Every token belongs to exactly one piece, and the pieces of a sequence are contiguous from offset 0.
    A null or empty text yields only the end token. Duplicate rows are each packed, pieces of equal
    length are assigned in ``doc_id`` order, and other columns are ignored.
    """

    def upcast_ids(
        pieces: pa.RecordBatch, token_ids: np.ndarray, bounds: np.ndarray
    ) -> dict:
        return batch_to_columns(pieces) | {
            "ids": as_binary(token_ids.astype(ID_TYPE), bounds)
        }

    return _pack_documents(
        documents,
        tokenizer,
        config,
        upcast_ids,
        f"{_PIECE_FIELDS}, sequence_id bigint, offset bigint",
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return training-ready sequences, laid out as in ``pack_pieces``.

    Each row has ``sequence_id``, ``n_tokens`` (excluding padding), its pieces' ``doc_ids``, ``starts`` and
    ``lengths``, and ``input_ids``, which is padded to the window size unless ``n_tokens`` is a power of two.
    """

    def build_sequences(
        pieces: pa.RecordBatch, token_ids: np.ndarray, bounds: np.ndarray
    ) -> dict:
        sequence_bounds = np.append(
            run_starts(pieces["sequence_id"].to_numpy()), len(pieces)
        )
        n_tokens = np.diff(bounds[sequence_bounds])
        padded_bounds = lengths_to_bounds(
            np.where(np.bitwise_count(n_tokens) == 1, n_tokens, config.window)
        )
        padded = np.full(padded_bounds[-1], config.end_id, np.int32)
        for start, sequence in zip(
            padded_bounds.tolist(), np.split(token_ids, bounds[sequence_bounds[1:-1]])
        ):
            padded[start : start + len(sequence)] = sequence
        return {
            "sequence_id": pieces["sequence_id"].take(sequence_bounds[:-1]),
            "n_tokens": n_tokens,
            "input_ids": as_lists(padded, padded_bounds),
            **{
                f"{name}s": as_lists(pieces[name], sequence_bounds)
                for name in ("doc_id", "start", "length")
            },
        }

    return _pack_documents(
        documents, tokenizer, config, build_sequences, _SEQUENCE_FIELDS
    )


def _pack_documents(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    config: PackingConfig,
    build_output: Callable,
    schema: str,
) -> DataFrame:
    """Pack documents, passing each batch of complete sequences to ``build_output`` as pieces, token ids and bounds."""
    n_shards = max(math.ceil(documents.count() / config.documents_per_shard), 1)
    shuffle_dtype = tokenizer.narrow_type(config.end_id)

    def tokenize_and_split(rows: pa.RecordBatch) -> dict:
        token_ids, bounds = tokenizer.encode(rows["text"], config.end_id)
        doc_tokens = np.diff(bounds)
        piece_bounds = lengths_to_bounds(-(-doc_tokens // config.window))
        doc_indices = parent_indices(piece_bounds)
        starts = places(piece_bounds) * config.window
        split_points = np.append(bounds[doc_indices] + starts, len(token_ids))
        return {
            "doc_id": rows["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(split_points),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": as_binary(token_ids.astype(shuffle_dtype), split_points),
        }

    def pack_partition(batches: Batches) -> Iterator[dict]:
        for shard, shard_batches in itertools.groupby(
            _batch_pieces(batches, config), lambda batch: batch["shard"][0].as_py()
        ):
            for pieces in _pack_shard(shard_batches, config):
                columns = batch_to_columns(pieces) | {
                    "sequence_id": pieces["sequence_id"].to_numpy() * n_shards + shard
                }
                yield build_output(
                    pa.record_batch(columns), *flatten(pieces["ids"], shuffle_dtype)
                )

    sorted_pieces = (
        map_chunks(
            documents.select("doc_id", sanitise_utf8("text")),
            "text",
            tokenize_and_split,
            _PIECE_FIELDS,
        )
        .withColumn("shard", pmod(xxhash64("doc_id", "start"), n_shards).cast("int"))
        .repartitionById(shuffle_partitions(documents.sparkSession), "shard")
        .sortWithinPartitions("shard", desc("length"), "doc_id", "start", "ids")
    )
    return map_batches(sorted_pieces, pack_partition, schema)


def _pack_shard(batches: Batches, config: PackingConfig) -> Batches:
    """Pack one shard batch by batch. Pieces in windows that remain open are buffered for the next batch."""
    packer, buffer = BestFitPacker(config.window), []
    for batch, next_batch in itertools.pairwise(itertools.chain(batches, [None])):
        window_ids, offsets = np.array(
            list(map(packer.place, batch["length"].to_pylist()))
        ).T
        assigned = pa.record_batch(
            batch_to_columns(batch) | {"sequence_id": window_ids, "offset": offsets}
        )
        pieces = pa.concat_batches([*buffer, assigned]).sort_by("sequence_id")
        open_ids = (
            [] if next_batch is None else packer.retire(config.documents_per_shard)
        )
        is_open = np.isin(pieces["sequence_id"].to_numpy(), open_ids)
        buffer = [pieces.filter(is_open)]
        if not is_open.all():
            yield pieces.filter(~is_open) if open_ids else pieces


def _batch_pieces(batches: Batches, config: PackingConfig) -> Batches:
    """Yield batches of pieces to pack together: some of a shard's full windows, or all of its remainders.

    Only a heavily duplicated row can skew a shard to more than twice its expected number of remainders. These
    are then packed in several batches, with a limited number of windows left open, to keep memory bounded.
    """

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = 2 * batch["shard"].to_numpy() + (
                batch["length"].to_numpy() < config.window
            )
            for start, end in itertools.pairwise([*run_starts(keys), len(batch)]):
                yield keys[start], batch[start:end]

    for key, group in itertools.groupby(split_by_key(), lambda item: item[0]):
        buffer = []
        max_rows = (
            2 * config.documents_per_shard if key % 2 else _FULL_WINDOWS_PER_BATCH
        )
        for _, batch_slice in group:
            buffer = [pa.concat_batches([*buffer, batch_slice])]
            while len(buffer[0]) > max_rows:
                yield buffer[0][:max_rows]
                buffer = [buffer[0][max_rows:]]
        yield from buffer
