"""Exact split finding for columns whose values are distributed across many tasks.

Tasks aggregate their rows into coarse bins that track their minimum and maximum values. This gives the exact
gain of a split between two bins and an upper bound for any split inside a bin. Only bins whose bound could beat
the best split are re-aggregated into finer bins, until none remain. Only stored cells are scanned;
the sums for implicit zeros are derived from the totals.

Split statistics have one row for class 0, one for class 1, and optionally one for weight in neither class.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reeltone.models.blocks import run_lengths, run_starts

# A column starts with 2 ** COARSE_BIN_BITS bins per power of two; refining a bin gives about 2 ** FINER_BITS bins.
COARSE_BIN_BITS = 2
FINER_BITS = 8
# Differences between float sums below this fraction of their total may be rounding error.
ROUNDING_TOLERANCE = 1e-12

_MANTISSA_BITS = 52
# Number of bins to buffer before merging, which takes about 200 bytes per bin.
_MERGE_AFTER_BINS = 2**17


class Cuts(NamedTuple):
    """Candidate splits ``value <= at`` on ``columns`` in ``nodes``, with their ``left`` child sums and ``gains``.

    An unresolved (*open*) split represents all thresholds from ``lows`` to ``highs``, or only ``at`` if that is
    not NaN. It holds the sums for all lower values and an upper bound on its gain.
    """

    nodes: np.ndarray
    columns: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    at: np.ndarray
    left: np.ndarray
    gains: np.ndarray

    @classmethod
    def anywhere_in(
        cls, nodes: np.ndarray, columns: np.ndarray, n_sums: int = 2
    ) -> "Cuts":
        inf = np.full(len(nodes), np.inf)
        return cls(
            nodes,
            columns,
            -inf,
            inf,
            inf * np.nan,
            np.zeros((n_sums, len(nodes)), int),
            inf,
        )

    @classmethod
    def none(cls) -> "Cuts":
        return cls.anywhere_in(*np.zeros((2, 0), int))

    @classmethod
    def joined(cls, parts: Iterable["Cuts"]) -> "Cuts":
        return cls(*map(np.hstack, zip(*parts)))

    @property
    def is_open(self) -> np.ndarray:
        return self.lows < self.highs

    def take(self, places: np.ndarray) -> "Cuts":
        places = np.flatnonzero(places) if places.dtype == bool else places
        return Cuts(*(field.take(places, axis=-1) for field in self))

    def shifts(self) -> np.ndarray:
        """Return the number of low-order value bits that the next histogram drops for each unresolved split."""
        widths = (_ranks(self.highs) - _ranks(self.lows)).astype(float)
        return np.where(
            np.isinf(self.lows),
            coarse_shift(),
            np.maximum(np.frexp(widths)[1] - FINER_BITS, 0),
        )


@dataclass(frozen=True)
class Histogram:
    """Bins sorted by ``groups`` and ``codes``, each with the value range and ``sums`` of its cells."""

    groups: np.ndarray
    codes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_cells(
        cls,
        groups: np.ndarray,
        values: np.ndarray,
        sums: np.ndarray,
        shifts: np.ndarray | int = 0,
    ):
        """Create one bin per cell. Merging combines a group's bins that differ only in the lowest ``shifts`` bits."""
        return cls(groups, _ranks(values) >> shifts, values, values, sums)

    @classmethod
    def merge(cls, parts: Iterable["Histogram"]) -> "Histogram | None":
        buffer = []
        for part in parts:
            buffer.append(part)
            if sum(len(histogram.codes) for histogram in buffer[1:]) > max(
                _MERGE_AFTER_BINS, len(buffer[0].codes)
            ):
                buffer = [cls._add_up(buffer)]
        return cls._add_up(buffer) if buffer else None

    def __add__(self, other: "Histogram") -> "Histogram":
        return self._add_up([self, other])

    def take(self, bins: np.ndarray) -> "Histogram":
        return Histogram(*(field.take(bins, axis=-1) for field in vars(self).values()))

    def deal(self, shards: np.ndarray) -> Iterator[tuple[int, "Histogram"]]:
        """Partition the bins by their shard IDs and yield (shard ID, histogram) pairs."""
        order = np.argsort(shards, kind="stable")
        for bins in np.split(order, run_starts(shards[order]))[1:]:
            yield int(shards[bins[0]]), self.take(bins)

    def outline(self) -> "Outline":
        encoded = np.vstack(
            [np.diff(self.groups, prepend=0), np.diff(self.codes, prepend=0), self.sums]
        )
        byte_planes = np.ascontiguousarray(encoded.view(np.uint8).reshape(-1, 8).T)
        return Outline(encoded.shape, pa.compress(byte_planes, "zstd", asbytes=True))

    @classmethod
    def _add_up(cls, parts: list["Histogram"]) -> "Histogram":
        bins = cls(*map(np.hstack, zip(*(vars(part).values() for part in parts))))
        bins = bins.take(np.lexsort((bins.codes, bins.groups)))
        starts = run_starts(bins.groups, bins.codes)
        lows = np.minimum.reduceat(bins.lows, starts)
        highs = np.maximum.reduceat(bins.highs, starts)
        return cls(
            bins.groups[starts],
            bins.codes[starts],
            lows,
            highs,
            np.add.reduceat(bins.sums, starts, axis=1),
        )


class Outline(NamedTuple):
    """A coarse count histogram without exact bin ranges, compressed to two or three bytes per bin.

    This is enough to identify candidate columns, but not their split thresholds.
    """

    shape: tuple[int, int]
    packed: bytes

    def unpack(self, shift: int) -> Histogram:
        byte_planes = np.frombuffer(
            pa.decompress(self.packed, 8 * self.shape[0] * self.shape[1], "zstd"),
            np.uint8,
        )
        encoded = (
            np.ascontiguousarray(byte_planes.reshape(8, -1).T)
            .view(np.int64)
            .reshape(self.shape)
        )
        groups, codes = np.cumsum(encoded[:2], axis=1)
        edges = (codes << shift) + (codes == 0), (codes + 1 << shift) - 1
        return Histogram(
            groups,
            codes,
            *(np.copysign(np.abs(edge).view(float), edge) for edge in edges),
            encoded[2:]
        )


def coarse_shift() -> int:
    return _MANTISSA_BITS - COARSE_BIN_BITS


def refine_splits(
    pending: Cuts,
    histogram: Histogram,
    totals: np.ndarray,
    fractions: np.ndarray | None = None,
) -> Cuts:
    """Refine unresolved splits, one per group of the fully merged ``histogram``, into splits between and within bins.

    ``totals`` holds each node's sums. If ``fractions`` is given, a column is split only at that fraction of its range.
    """
    starts = run_starts(histogram.groups)
    lengths = run_lengths(starts, len(histogram.groups))
    node_totals = totals.take(pending.nodes, axis=1)
    zero_sums = np.maximum(
        node_totals - np.add.reduceat(histogram.sums, starts, axis=1), 0
    )
    has_zeros = np.isinf(pending.lows) & (
        zero_sums.sum(axis=0) > ROUNDING_TOLERANCE * node_totals.sum(axis=0)
    )
    zero_indices = (starts + np.add.reduceat(histogram.lows < 0, starts, dtype=int))[
        has_zeros
    ]
    lows, highs = (
        np.insert(values, zero_indices, 0)
        for values in (histogram.lows, histogram.highs)
    )
    sums = np.insert(histogram.sums, zero_indices, zero_sums[:, has_zeros], axis=1)
    lengths = lengths + has_zeros

    groups = np.repeat(np.arange(len(starts)), lengths)
    starts = np.cumsum(lengths) - lengths
    sampled = pending.at
    if fractions is not None:
        lowest = lows[starts]
        highest = highs[starts + lengths - 1]
        sampled = np.clip(
            (1 - fractions) * lowest + fractions * highest,
            lowest,
            np.nextafter(highest, lowest),
        )
    sampled = sampled[groups]
    prefix_sums = np.cumulative_sum(sums, axis=1, include_initial=True)
    offsets = pending.left - prefix_sums.take(starts, axis=1)

    def build_splits(
        bins: np.ndarray, *threshold_fields: np.ndarray, corners: Iterable = (0,)
    ) -> Cuts:
        group = groups[bins]
        left = prefix_sums.take(bins, axis=1) + offsets.take(group, axis=1)
        parent = node_totals.take(group, axis=1)
        gains = np.max([gain(left + corner, parent) for corner in corners], axis=0)
        return Cuts(
            pending.nodes[group], pending.columns[group], *threshold_fields, left, gains
        )

    def can_split(
        lower: np.ndarray, upper: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        return (lower < upper) & ~((thresholds < lower) | (thresholds >= upper))

    edges = 1 + np.flatnonzero(
        (groups[:-1] == groups[1:]) & can_split(highs[:-1], lows[1:], sampled[1:])
    )
    thresholds = np.where(
        np.isnan(sampled[edges]),
        _midpoint(highs[edges - 1], lows[edges]),
        sampled[edges],
    )
    exact = build_splits(edges, thresholds, thresholds, thresholds)
    mixed = np.flatnonzero(can_split(lows, highs, sampled))
    if not len(mixed):
        return exact
    # The gain is convex, so its maximum is at a corner, where each of a bin's statistics goes entirely left or right.
    corners = [
        np.array(sides)[:, None] * sums[:, mixed]
        for sides in itertools.product((0, 1), repeat=len(sums))
    ]
    return Cuts.joined(
        [
            exact,
            build_splits(
                mixed, lows[mixed], highs[mixed], sampled[mixed], corners=corners
            ),
        ]
    )


def gain(part: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting ``part`` off ``parent``. For counts, this is twice the Gini impurity decrease."""
    weight = part.sum(axis=0, dtype=float)
    total = parent.sum(axis=0, dtype=float)
    deviation = (part[1] - part[0]) * total - (parent[1] - parent[0]) * weight
    min_weight = ROUNDING_TOLERANCE * total
    return (
        deviation
        * deviation
        / (np.maximum(weight, min_weight) * np.maximum(total - weight, min_weight))
        / total
    )


def _midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        middle = (lower + upper) / 2
    return np.where((lower <= middle) & (middle < upper), middle, lower)


def _ranks(values: np.ndarray) -> np.ndarray:
    """Map float64 ``values`` to integers with the same sort order."""
    magnitudes = np.abs(values).view(np.int64)
    return np.where(values < 0, -magnitudes, magnitudes)
