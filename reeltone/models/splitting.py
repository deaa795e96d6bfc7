"""Level-wise decision tree growth, for rows held by one task or distributed across many.

All randomness comes from hashing a node's key, which is derived from its tree and path, and splits are exact.
A node is therefore split the same way wherever it is processed.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from reeltone.models.blocks import (
    Block,
    KeyIndex,
    batch_by_cost,
    splitmix64,
    run_starts,
    hash_uniform,
)
from reeltone.models.cuts import ROUNDING_TOLERANCE, Cuts, Histogram, refine_splits
from reeltone.models.trees import NO_INDEX, Level, Trees

_CELLS_PER_STEP = 2**19
# For nodes with at most this many rows, floating-point gains compare the same way as exact fractions.
_FLOAT_EXACT_LIMIT = 512


class Nodes(NamedTuple):
    """Tree nodes with their per-class row ``counts`` and remaining depth (``headroom``)."""

    trees: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    headroom: np.ndarray

    def take(self, indices: np.ndarray) -> "Nodes":
        return Nodes(*(field[..., indices] for field in self))


class Frontier(NamedTuple):
    """A level's nodes and the indices to split (``due``). ``any_column`` means their sampled columns gave no split."""

    nodes: Nodes
    due: np.ndarray
    any_column: bool = False


class Seats(NamedTuple):
    """Row-to-node assignments at the current level: row ``rows[i]`` is in ``nodes[i]`` with weight ``times[i]``."""

    block: Block
    rows: np.ndarray
    nodes: np.ndarray
    times: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Seats"]) -> "Seats":
        blocks, rows, nodes, weights = zip(*parts)
        rows = [
            local_rows + offset
            for local_rows, offset in zip(rows, np.cumsum([0, *map(len, blocks)]))
        ]
        return cls(Block.stacked(blocks), *map(np.concatenate, (rows, nodes, weights)))

    def moved_on(self, level: Level) -> "Seats":
        """Return the assignments for the next level, dropping rows that have reached a leaf."""
        active = np.flatnonzero(level.columns[self.nodes] != NO_INDEX)
        rows = self.rows[active]
        return Seats(
            self.block,
            rows,
            level.children_for(self.block, rows, self.nodes[active]),
            self.times[active],
        )

    def chart(
        self, trees: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Build a lookup that returns which (node, sorted cell) pairs have an assignment, and its index for each."""
        unique_trees, tree_indices = np.unique(trees, return_inverse=True)
        offsets = tree_indices * len(self.block)
        index = np.full(len(unique_trees) * len(self.block), NO_INDEX, np.int32)
        index[offsets[self.nodes] + self.rows] = np.arange(len(self.rows))
        assigned_nodes = np.append(self.nodes, NO_INDEX)

        def lookup(
            nodes: np.ndarray, cells: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            assignment_ids = index.take(
                offsets.take(nodes) + self.block.by_column.rows.take(cells)
            )
            matches = np.flatnonzero(assigned_nodes.take(assignment_ids) == nodes)
            return matches, assignment_ids[matches]

        return lookup

    def histogram(
        self, groups: np.ndarray, assignment_ids: np.ndarray, cells: np.ndarray, shifts
    ) -> Histogram:
        weights = self.times[assignment_ids].astype(int)
        positives = weights * (self.block.signs[self.rows[assignment_ids]] > 0)
        class_counts = np.stack([weights - positives, positives])
        return Histogram.of_cells(
            groups, self.block.by_column.values[cells], class_counts, shifts
        )

    def count_within(
        self, candidates: Cuts, shifts: np.ndarray, trees: np.ndarray
    ) -> Iterator[Histogram]:
        """Yield partial histograms with one group per unresolved split in ``candidates``."""
        lookup = self.chart(trees)
        for groups, cells in self.block.by_column.cells_between(
            candidates.columns, candidates.lows, candidates.highs
        ):
            matches, assignment_ids = lookup(candidates.nodes[groups], cells)
            yield self.histogram(
                groups[matches], assignment_ids, cells[matches], shifts[groups[matches]]
            )


@dataclass(frozen=True)
class Splitter:
    """Splits each node by Gini impurity on the best of ``n_drawn`` columns sampled for that node.

    If none of them gives a valid split, sampling continues until a column does. Ties in gain are broken by
    sampling order, or by column index if all columns are used, and then by the lower threshold.
    """

    n_columns: int
    n_drawn: int
    random_cuts: bool
    min_split_rows: int
    min_leaf_rows: int

    def is_open(self, nodes: Nodes) -> np.ndarray:
        has_enough_rows = nodes.counts.sum(axis=0) >= max(
            self.min_split_rows, 2 * self.min_leaf_rows
        )
        return (
            nodes.counts.all(axis=0)
            & has_enough_rows
            & (nodes.headroom > 0)
            & (self.n_columns > 0)
        )

    def grow(
        self,
        roots: Nodes,
        find_splits: Callable[[Frontier], Cuts],
        route_rows: Callable[[Level], None],
        row_cutoff: int = 0,
    ) -> tuple[Trees, Nodes]:
        """Split all eligible nodes with more than ``row_cutoff`` rows. ``route_rows`` moves rows to the next level."""
        nodes, grown, n_grown = roots, [], 0
        while len(nodes.trees):
            to_split = np.flatnonzero(
                self.is_open(nodes) & (nodes.counts.sum(axis=0) > row_cutoff)
            )
            splits = (
                find_splits(Frontier(nodes, to_split)) if len(to_split) else Cuts.none()
            )
            if len(splits.nodes) < len(to_split) and self.n_drawn < self.n_columns:
                splits = Cuts.joined(
                    [
                        splits,
                        find_splits(
                            Frontier(
                                nodes,
                                np.setdiff1d(to_split, splits.nodes),
                                any_column=True,
                            )
                        ),
                    ]
                )
            level = Level.of_leaves(nodes.counts)
            n_grown = n_grown + len(nodes.trees)
            level.columns[splits.nodes], level.cuts[splits.nodes] = (
                splits.columns,
                splits.at,
            )
            level.gains[splits.nodes] = splits.gains
            level.children[splits.nodes] = np.arange(2 * len(splits.nodes)).reshape(
                -1, 2
            )
            global_children = level.children + np.int32(n_grown) * (
                level.children != NO_INDEX
            )
            grown.append((level._replace(children=global_children), nodes))
            parents = nodes.take(np.repeat(splits.nodes, 2))
            sides = np.tile([0, 1], len(splits.nodes))
            counts = np.abs(sides * parents.counts - np.repeat(splits.left, 2, axis=1))
            nodes = Nodes(
                parents.trees,
                splitmix64(parents.keys, sides),
                counts,
                parents.headroom - 1,
            )
            if len(splits.nodes):
                route_rows(level)
        levels, all_nodes = zip(*grown)
        return Trees.of(len(roots.trees), *levels), Nodes(
            *map(np.hstack, zip(*all_nodes))
        )

    def grow_in_task(self, roots: Nodes, assignments: Seats) -> Trees:
        """Grow complete trees on this task's rows, using exact values rather than coarse bins."""

        def find_splits(frontier: Frontier) -> Cuts:
            return Cuts.joined(
                self.cuts_in_columns(part, frontier)
                for part in self.count(assignments, frontier, shift=0)
            )

        def route_rows(level: Level) -> None:
            nonlocal assignments
            assignments = assignments.moved_on(level)

        return self.grow(roots, find_splits, route_rows)[0]

    def count(
        self, assignments: Seats, frontier: Frontier, shift: int
    ) -> Iterator[Histogram]:
        """Yield one sorted histogram per batch of whole nodes, grouped by node * ``n_columns`` + column."""
        columns = assignments.block.by_column.columns
        for indices, cells in self._drawn_cells(assignments, frontier):
            nodes = assignments.nodes[indices].astype(np.int64)
            order = np.argsort(nodes * len(columns) + cells, kind="stable")
            yield assignments.histogram(
                (nodes * self.n_columns + columns[cells])[order],
                indices[order],
                cells[order],
                shift,
            )

    def cuts_in_columns(self, histogram: Histogram, frontier: Frontier) -> Cuts:
        """Return the ``leading`` splits, given fully aggregated ``count`` results for some (node, column) pairs."""
        nodes, columns = np.divmod(
            histogram.groups[run_starts(histogram.groups)], self.n_columns
        )
        uniforms = (
            hash_uniform(frontier.nodes.keys[nodes], ~columns)
            if self.random_cuts
            else None
        )
        splits = refine_splits(
            Cuts.anywhere_in(nodes, columns), histogram, frontier.nodes.counts, uniforms
        )
        return self.leading(splits, frontier)

    def leading(self, splits: Cuts, frontier: Frontier) -> Cuts:
        """Return each node's best resolved split and the unresolved candidates that could still beat it."""
        counts = frontier.nodes.counts
        n_left = splits.left.sum(axis=0)
        sizes = counts.sum(axis=0)
        if self.min_leaf_rows > 1:
            splits = splits.take(
                splits.is_open
                | (
                    np.minimum(n_left, sizes[splits.nodes] - n_left)
                    >= self.min_leaf_rows
                )
            )

        def get_priorities(candidates: Cuts) -> np.ndarray:
            if self.n_drawn == self.n_columns:
                return 1 - candidates.columns / self.n_columns
            return hash_uniform(
                frontier.nodes.keys[candidates.nodes], candidates.columns + 2
            )

        def drop_dominated(candidates: Cuts, scores: np.ndarray) -> Cuts:
            best_scores = np.zeros(len(sizes))
            np.maximum.at(best_scores, candidates.nodes, scores * ~candidates.is_open)
            return candidates.take(
                scores >= (1 - ROUNDING_TOLERANCE) * best_scores[candidates.nodes]
            )

        splits = (
            drop_dominated(splits, get_priorities(splits))
            if frontier.any_column
            else splits
        )
        splits = drop_dominated(splits, splits.gains)
        resolved = splits.take(~splits.is_open)
        is_near_tie = (np.bincount(resolved.nodes)[resolved.nodes] > 1) & (
            sizes[resolved.nodes] > _FLOAT_EXACT_LIMIT
        )
        scores = resolved.gains.copy()
        scores[is_near_tie] = _exact_ranks(
            resolved.left[:, is_near_tie], counts[:, resolved.nodes[is_near_tie]]
        )
        order = np.lexsort(
            (resolved.at, -get_priorities(resolved), -scores, resolved.nodes)
        )
        return Cuts.joined(
            [
                resolved.take(order[run_starts(resolved.nodes[order])]),
                splits.take(splits.is_open),
            ]
        )

    def draw(self, keys: np.ndarray) -> np.ndarray:
        """Sample ``n_drawn`` columns uniformly without replacement, returning one sorted row per node."""
        sampled = np.zeros((len(keys), self.n_drawn), np.int32)
        pending = np.arange(len(keys))
        nodes = pending[:, None]
        positions = np.arange(self.n_drawn)
        for attempt in itertools.count():
            uniforms = hash_uniform(
                keys[nodes] + (attempt * self.n_drawn + positions).astype(np.uint64)
            )
            sampled[(nodes, positions) if attempt else ...] = uniforms * self.n_columns
            sampled[pending] = cols = np.sort(sampled[pending])
            duplicates, positions = np.divmod(
                np.flatnonzero(cols[:, 1:] == cols[:, :-1]), max(self.n_drawn - 1, 1)
            )
            if not len(positions):
                return sampled
            nodes = pending[duplicates]
            pending = pending[duplicates[run_starts(duplicates)]]

    def _drawn_cells(
        self, assignments: Seats, frontier: Frontier
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (assignment, sorted cell) index pairs. Large nodes are scanned by column and small nodes by row."""
        block, (trees, keys, *_) = assignments.block, frontier.nodes
        n_cells = np.bincount(
            assignments.nodes,
            1 + np.diff(block.row_starts)[assignments.rows],
            len(keys),
        )
        to_split = frontier.due[n_cells[frontier.due] > 0]
        use_all_columns = frontier.any_column or self.n_drawn == self.n_columns
        column_scan_cost = self.n_drawn * (1 + len(block.rows) / self.n_columns)
        scan_by_row = use_all_columns | (n_cells[to_split] < column_scan_cost)

        large_nodes = to_split[~scan_by_row]
        lookup = None if scan_by_row.all() else assignments.chart(trees)
        for batch in batch_by_cost(
            large_nodes, np.full(len(large_nodes), column_scan_cost), _CELLS_PER_STEP
        ):
            sample_positions, cells = block.by_column.cells_in(
                self.draw(keys[batch]).ravel()
            )
            matches, indices = lookup(batch[sample_positions // self.n_drawn], cells)
            yield indices, cells[matches]

        for batch in batch_by_cost(
            to_split[scan_by_row],
            n_cells[to_split[scan_by_row]] + self.n_drawn * (not use_all_columns),
            _CELLS_PER_STEP,
        ):
            indices = np.flatnonzero(
                np.bincount(batch, minlength=len(keys)).astype(bool)[assignments.nodes]
            )
            row_positions, cells = block.cells_of(assignments.rows[indices])
            if not use_all_columns:
                sampled_index = KeyIndex(
                    (batch[:, None] * self.n_columns + self.draw(keys[batch])).ravel()
                )
                offsets = assignments.nodes[indices].astype(np.int64) * self.n_columns
                matches, _ = sampled_index.find(
                    offsets[row_positions] + block.columns[cells]
                )
                row_positions = row_positions[matches]
                cells = cells[matches]
            yield indices[row_positions], block.by_column.places[cells]


def _exact_ranks(left_counts: np.ndarray, total_counts: np.ndarray) -> np.ndarray:
    """Return ranks that order each node's splits by gain, using exact rational arithmetic."""
    child_counts = zip(*left_counts.tolist(), *(total_counts - left_counts).tolist())
    gains = [
        Fraction((a * d - b * c) ** 2, (a + b) * (c + d)) for a, b, c, d in child_counts
    ]
    return np.unique(np.array(gains, object), return_inverse=True)[1]
