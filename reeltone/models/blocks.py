"""Task-local representation of a dataset: blocks of a few thousand rows, stored as NumPy arrays."""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A cross-validation fold as (k, fold index), or None for no fold.
Fold = tuple[int, int] | None


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - (ends - lengths), lengths
    )


def run_starts(*sorted_arrays: np.ndarray) -> np.ndarray:
    """Return the indices where a run of equal values starts in any of the sorted arrays."""
    is_start = np.arange(len(sorted_arrays[0]), dtype=np.int32) == 0
    for values in sorted_arrays:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.append(starts[1:], end)[: len(starts)] - starts


def batch_by_cost(
    items: np.ndarray, costs: np.ndarray, budget: float
) -> list[np.ndarray]:
    """Split ``items`` into consecutive batches with a total cost of about ``budget`` each."""
    return np.split(items, run_starts((np.cumsum(costs) - costs) // budget))[1:]


def splitmix64(*keys: np.ndarray | int) -> np.ndarray:
    """Compute an element-wise 64-bit hash of the arguments (SplitMix64)."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (
            state
            + np.uint64(0x9E3779B97F4A7C15)
            + np.asarray(key).astype(np.uint64, copy=False)
        )
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> np.uint64(shift)
            state *= np.uint64(factor)
    return state


def hash_uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Return uniform pseudorandom numbers in [0, 1) that depend only on the arguments."""
    return (splitmix64(*keys) >> np.uint64(11)).view(np.int64) * 2.0**-53


def training_mask(
    folds: dict[int, np.ndarray], n_rows: int, held_out: Sequence[Fold]
) -> np.ndarray:
    """Return a (rows, models) mask of training rows, given each model's held-out fold."""
    masks = {
        fold: np.ones(n_rows, bool) if fold is None else folds[fold[0]] != fold[1]
        for fold in set(held_out)
    }
    return np.column_stack([masks[fold] for fold in held_out])


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def _sorted_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into 64-bit integers and sort them in ascending order."""
    pairs = high.astype(np.int64)
    pairs <<= 32
    pairs |= low
    pairs.sort()
    return pairs


class KeyIndex:
    """An index over sorted keys. Most lookups miss, so a single-hash Bloom filter runs before the binary search."""

    _KEYS_PER_STEP = 2**16

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._shift = np.uint64(60 - len(keys).bit_length())
        self._is_used = np.zeros(2 ** (61 - int(self._shift)), np.uint8)
        for start in range(0, len(keys), self._KEYS_PER_STEP):
            np.bitwise_or.at(
                self._is_used, *self._slots(keys[start : start + self._KEYS_PER_STEP])
            )

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query indices, key indices) for the queries that match a key."""
        slots, bits = self._slots(queries)
        candidates = np.flatnonzero(self._is_used.take(slots) & bits != 0)
        key_indices = np.searchsorted(self._keys[:-1], queries[candidates])
        is_match = self._keys[key_indices] == queries[candidates]
        return candidates[is_match], key_indices[is_match]

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's byte offset and bit mask in the Bloom filter."""
        hashes = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift
        ).view(np.int64)
        return hashes >> 3, 1 << (hashes.astype(np.uint8) & 7)


class SortedColumns(NamedTuple):
    """A block's cells sorted by column and value. Cell i of the block is at index ``places[i]``.

    The cells of column ``used[i]`` start at ``starts[i]``. The last entry of ``used`` is a sentinel with no cells.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    places: np.ndarray
    used: np.ndarray
    starts: np.ndarray

    def cells_in(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices into ``columns``, cell indices) for all cells in the given columns."""
        starts, ends = self._bounds(columns)
        return np.repeat(np.arange(len(columns)), ends - starts), ranges(
            starts, ends - starts
        )

    def cells_between(
        self, columns: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> Iterator[tuple]:
        """Like ``cells_in``, but yield only values in [``lows``, ``highs``], in one or more batches of bounded size."""
        bounds = self._bounds(columns)
        indices = np.arange(len(columns))
        starts = self._first_above(*bounds, np.nextafter(lows, -np.inf))
        ends = self._first_above(*bounds, highs)
        for batch in batch_by_cost(indices, ends - starts, 2**20) or [indices]:
            yield np.repeat(batch, ends[batch] - starts[batch]), ranges(
                starts[batch], ends[batch] - starts[batch]
            )

    def in_runs(self, n_cells: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of whole columns with about ``n_cells`` cells each, and the column offsets in each slice."""
        for batch in batch_by_cost(
            np.arange(len(self.used) - 1), np.diff(self.starts[:-1]), n_cells
        ):
            start = self.starts[batch[0]]
            yield slice(start, self.starts[batch[-1] + 1]), self.starts[batch] - start

    def _bounds(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(columns) > self.used[-1] / 16:
            starts = np.repeat(self.starts[:-1], np.diff(self.used, prepend=-1))
            return starts[columns], starts[columns + 1]
        indices = np.searchsorted(self.used, columns)
        return (
            self.starts[indices],
            self.starts[indices + (self.used[indices] == columns)],
        )

    def _first_above(
        self, starts: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        while (is_active := starts < ends).any():
            mids = (starts + ends) // 2
            is_above = ~is_active | (self.values.take(mids, mode="clip") > thresholds)
            starts = np.where(is_above, starts, mids + 1)
            ends = np.where(is_above, mids, ends)
        return starts


@dataclass(frozen=True)
class Block:
    """Sparse rows in COO format. ``signs`` is +1 for class 1, else -1; ``folds`` maps k to each row's k-fold index.

    Cell i stores ``values[i]`` at ``rows[i], columns[i]``. Cells are sorted by row, then column.
    """

    row_ids: np.ndarray
    signs: np.ndarray
    folds: dict[int, np.ndarray]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    def __len__(self) -> int:
        return len(self.row_ids)

    @classmethod
    def stacked(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate the rows of one or more blocks."""
        offsets = np.cumsum([0, *map(len, blocks)], dtype=np.int32)
        parts = (
            (b.row_ids, b.signs, b.rows + offset, b.columns, b.values)
            for b, offset in zip(blocks, offsets)
        )
        row_ids, signs, *cells = map(np.concatenate, zip(*parts))
        folds = {
            k: np.concatenate([b.folds[k] for b in blocks]) for k in blocks[0].folds
        }
        return cls(row_ids, signs, folds, *cells, blocks[0].n_columns)

    @functools.cached_property
    def row_starts(self) -> np.ndarray:
        return np.searchsorted(
            self.rows, np.arange(len(self) + 1, dtype=self.rows.dtype)
        )

    @functools.cached_property
    def by_column(self) -> SortedColumns:
        order = np.argsort(self.values).astype(np.int32)
        inverse_order = np.empty(len(self.rows), np.int32)
        order = order[
            _sorted_pairs(
                self.columns[order], np.arange(len(order), dtype=np.int32)
            ).astype(np.int32)
        ]
        inverse_order[order], columns = (
            np.arange(len(order), dtype=np.int32),
            self.columns[order],
        )
        starts = run_starts(columns)
        used_columns = np.append(columns[starts], self.n_columns)
        starts = np.append(starts, [len(order)] * 2)
        return SortedColumns(
            self.rows[order],
            columns,
            self.values[order],
            inverse_order,
            used_columns,
            starts,
        )

    def rows_with(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices into ``columns``, row indices) for all cells in the given columns."""
        starts, ends = (
            np.searchsorted(self._column_index, (columns + np.int64(offset)) << 32)
            for offset in (0, 1)
        )
        rows = self._column_index[ranges(starts, ends - starts)].astype(np.int32)
        return np.repeat(np.arange(len(columns)), ends - starts), rows

    @functools.cached_property
    def _column_index(self) -> np.ndarray:
        return _sorted_pairs(self.columns, self.rows)

    def sorted(self) -> "Block":
        """Return this block with ``by_column`` precomputed, so that serialized copies include it."""
        _ = self.by_column
        return self

    def cells_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices into ``rows``, cell indices) for all cells in the given rows."""
        lengths = self.row_starts[rows + 1] - self.row_starts[rows]
        return np.repeat(np.arange(len(rows)), lengths), ranges(
            self.row_starts[rows], lengths
        )

    def values_at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        matches, cells = self._cell_index.find(
            rows * np.int64(self.n_columns) + columns
        )
        values = np.zeros(len(rows))
        values[matches] = self.values[cells]
        return values

    @functools.cached_property
    def _cell_index(self) -> KeyIndex:
        return KeyIndex(self.rows * np.int64(self.n_columns) + self.columns)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_cell_index", "_column_index")
        }

    def take(self, indices: np.ndarray) -> "Block":
        """Return a block of the rows at ``indices``, in that order."""
        rows, cells = self.cells_of(indices)
        metadata = (
            self.row_ids[indices],
            self.signs[indices],
            {k: fold[indices] for k, fold in self.folds.items()},
        )
        return Block(
            *metadata,
            rows.astype(np.int32),
            self.columns[cells],
            self.values[cells],
            self.n_columns,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this block by ``weights``, a matrix with one row per block column."""
        return SparseOperator(self.rows, self.columns, self.values, len(self)).times(
            weights
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self), self.n_columns))
        matrix[self.rows, self.columns] = self.values
        return matrix

    def mini_batches(
        self, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, used columns, dense values in those columns) for every ``batch_size`` rows."""
        row_offsets = np.arange(0, len(self) + batch_size, batch_size)
        bounds = np.searchsorted(self.rows, row_offsets)
        for row_offset, start, end in zip(row_offsets, bounds, bounds[1:]):
            used_columns, column_indices = np.unique(
                self.columns[start:end], return_inverse=True
            )
            values = np.zeros(
                (min(batch_size, len(self) - row_offset), len(used_columns)), np.float32
            )
            values[self.rows[start:end] - row_offset, column_indices] = self.values[
                start:end
            ]
            yield slice(row_offset, row_offset + batch_size), used_columns, values


@dataclass(frozen=True)
class ColumnSums:
    """Sparse column sums. The last axis of ``values`` holds only the sorted ``columns``, out of ``width`` in total.

    A task's rows use few columns of a wide matrix, so this keeps the task's output small. Instances
    can be added to each other and to arrays, and ``np.asarray`` converts them to dense arrays.
    """

    columns: np.ndarray
    values: np.ndarray
    width: int

    __array_ufunc__ = None

    @classmethod
    def of(
        cls, columns: np.ndarray, values: np.ndarray, width: int
    ) -> "ColumnSums | np.ndarray":
        """Return sparse sums, or a dense array if that would be about as small."""
        sums = cls(columns, values, width)
        return sums if 4 * len(columns) < width else np.asarray(sums)

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        return self._spread(self.columns, self.width)

    def __add__(self, other: "ColumnSums | np.ndarray") -> "ColumnSums | np.ndarray":
        if not isinstance(other, ColumnSums):
            return np.asarray(self) + other
        columns = np.union1d(self.columns, other.columns)
        left, right = (
            sums._spread(np.searchsorted(columns, sums.columns), len(columns))
            for sums in (self, other)
        )
        return self.of(columns, left + right, self.width)

    __radd__ = __add__

    def _spread(self, indices: np.ndarray, width: int) -> np.ndarray:
        dense = np.zeros((*self.values.shape[:-1], width), self.values.dtype)
        dense[..., indices] = self.values
        return dense


class SparseOperator:
    """A sparse matrix optimized for multiplication by many vectors at once.

    Rows of similar length are bucketed and padded into tiles that fit in the CPU cache, which turns
    the product into a few batched BLAS calls.
    """

    _CELLS_PER_CALL = 4096
    _WIDTHS = np.unique(np.round(1.25 ** np.arange(100))).astype(np.int64)

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
    ):
        row_order = np.argsort(rows, kind="stable")
        lengths = np.bincount(rows, minlength=n_rows)
        starts = np.cumsum(lengths) - lengths
        nonempty_rows = np.flatnonzero(lengths)
        widths = self._WIDTHS[np.searchsorted(self._WIDTHS, lengths[nonempty_rows])]
        self._n_rows = n_rows
        self._rectangles = []
        for width in np.unique(widths):
            bucket_rows = nonempty_rows[widths == width]
            is_cell = np.arange(width) < lengths[bucket_rows, None]
            cells = row_order[starts[bucket_rows, None] + np.arange(width) * is_cell]
            self._rectangles.append(
                (bucket_rows, columns[cells], (values[cells] * is_cell)[:, None, :])
            )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        product = np.zeros((self._n_rows, vectors.shape[1]), vectors.dtype)
        for bucket_rows, columns, values in self._rectangles:
            step = max(self._CELLS_PER_CALL // columns.shape[1], 1)
            for start in range(0, len(bucket_rows), step):
                tile = slice(start, start + step)
                product[bucket_rows[tile]] = np.matmul(
                    values[tile], vectors.take(columns[tile], axis=0)
                )[:, 0]
        return product

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        squared_norms = np.zeros(self._n_rows)
        for bucket_rows, _, values in self._rectangles:
            squared_norms[bucket_rows] = np.square(values[:, 0], dtype=float).sum(
                axis=1
            )
        return squared_norms
