"""Random forests, extremely randomised trees and single decision trees, trained on all rows and exact values.

The trees are trained together in two phases (as in PLANET; Panda et al., VLDB 2009). The *top tree* (``crown``),
made up of the nodes with many rows, is split level by level using histograms (see ``cuts``) without shuffling
rows. Each task then trains one *subtree group* (``groves``) below it.

With sparse data, a subtree only holds rows containing the terms on its path, and many trees split on the
same terms. Such subtrees share a group, and each row is sent to a group only once. Once all informative
terms are in use, adding trees therefore increases only the histogram size, not the row shuffle volume.
A task spills its group's rows to local disk and keeps in memory only those of the subtrees it is training.
"""

import functools
import itertools
import math
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from reeltone import storage
from reeltone.frames import small_frame
from reeltone.models.blocks import (
    Block,
    ColumnSums,
    splitmix64,
    run_lengths,
    run_starts,
    hash_uniform,
)
from reeltone.models.cuts import Cuts, Histogram, Outline, coarse_shift, refine_splits
from reeltone.models.dataset import Dataset
from reeltone.models.passes import Passes, deal_one_by_one
from reeltone.models.splitting import Frontier, Nodes, Seats, Splitter
from reeltone.models.trees import NO_INDEX, TREE_CHUNK_FIELDS, ForestModel, Level, Trees
from reeltone.worker_memory import release_unused_memory

# Approximate cell counts for a subtree trained within one task, and for a whole subtree group.
SUBTREE_CELLS = 2**21
GROVE_CELLS = 2**23
# Maximum trees per batch. Batches are smaller if their top trees could exceed MAX_TOP_TREE_NODES.
MAX_WAVE_TREES = 512
MAX_TOP_TREE_NODES = 2**21

# Data that fits in one task is still replicated to this many, cores permitting, to train trees in parallel.
_MIN_SUBTREE_GROUPS = 64
_ASSIGNMENTS_PER_CHUNK = 2**18
# Approximate cells per block when reading a subtree group's rows back from disk.
_SPOOLED_CELLS = 2**18
# CDF of the number of times a row appears in a bootstrap sample: Poisson with mean 1.
_BOOTSTRAP_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(12)]
)

# Input to a top-tree histogram pass: the frontier, any unresolved splits, and the number of shards.
_HistogramRequest = tuple[Frontier, Cuts | None, int]


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that splits by Gini impurity until a leaf is pure, cannot be split, or reaches ``max_depth``.

    A ``max_depth`` of 0 means unlimited; each top-tree level takes two or three passes, and sparse data
    produces deep trees. A split requires ``min_split_rows`` in the node and ``min_leaf_rows`` in each child.
    Increase these to limit tree size on very large datasets.
    """

    n_trees: int
    bootstrap: bool = True
    random_cuts: bool = False
    all_columns: bool = False
    max_depth: int = 30
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    seed: int = 0

    @classmethod
    def extra_trees(cls, n_trees: int, **limits: int) -> "Forest":
        """Use no bootstrapping and one random split per candidate column (Geurts, Ernst and Wehenkel, 2006)."""
        return cls(n_trees, bootstrap=False, random_cuts=True, **limits)

    @classmethod
    def single_tree(cls, **limits: int) -> "Forest":
        return cls(1, bootstrap=False, all_columns=True, **limits)

    def fit(self, data: Dataset) -> ForestModel:
        spark = data.spark
        n_columns = data.n_columns
        n_rows = data.examples.n_training
        max_features = n_columns if self.all_columns else math.isqrt(n_columns)
        splitter = Splitter(
            n_columns,
            max_features,
            self.random_cuts,
            self.min_split_rows,
            self.min_leaf_rows,
        )
        path = storage.qualify_path(spark, storage.scratch_path(spark, "forest"))
        n_fitted_trees = 0
        with data.training.kept():
            # The last entry, at NO_INDEX, holds the total row count.
            rows_by_column = np.append(
                data.training.sum(_count_rows_by_column)[0], n_rows
            )
            subtree_rows = _estimate_rows_for_cells(SUBTREE_CELLS, rows_by_column)
            top_tree_nodes = (
                2 * (self.max_depth or Forest.max_depth) * (n_rows // subtree_rows) + 1
            )
            batch_size = min(
                max(MAX_TOP_TREE_NODES // top_tree_nodes, 1), MAX_WAVE_TREES
            )
            for trees in itertools.batched(range(self.n_trees), batch_size):
                n_fitted_trees += _TreeBatch(
                    self, splitter, np.array(trees), subtree_rows
                ).grow(data, rows_by_column, path)
        return ForestModel(n_fitted_trees, path)


def _estimate_rows_for_cells(n_cells: int, rows_by_column: np.ndarray) -> int:
    return math.ceil(
        n_cells * (rows_by_column[NO_INDEX] + 1.0) / (rows_by_column.sum() + 1)
    )


def _count_rows_by_column(block: Block, _) -> tuple[ColumnSums]:
    return (
        ColumnSums.of(*np.unique(block.columns, return_counts=True), block.n_columns),
    )


def _shard_histograms(
    parts: Iterable[Histogram], n_shards: int
) -> Iterable[tuple[int, Histogram]]:
    """Merge partial histograms and shard them by (node, column), so that root nodes do not become hot keys."""
    histogram = Histogram.merge(parts)
    return (
        histogram.deal((hash_uniform(histogram.groups) * n_shards).astype(int))
        if histogram
        else ()
    )


class _SubtreePlan(NamedTuple):
    """Maps top-tree ``leaves`` to subtree roots (``nodes``) and groups (``groves``); ``entries`` is as in ``Trees``.

    ``own_rows`` is each subtree's row count, discounted for the rows it shares with neighbouring subtrees.
    """

    crown: Trees
    leaves: np.ndarray
    nodes: Nodes
    entries: np.ndarray
    groves: np.ndarray
    own_rows: np.ndarray


def _plan_subtree_groups(
    top_trees: Trees,
    nodes: Nodes,
    leaves: np.ndarray,
    rows_by_column: np.ndarray,
    min_groups: int,
) -> _SubtreePlan:
    """Sort subtrees by the columns their rows must contain, rarest first, and partition them into groups."""
    entries = np.full(len(leaves), NO_INDEX)
    fingerprints = np.zeros(len(leaves), np.uint64)
    for idx, ancestors, sides in top_trees.climb(leaves):
        is_required = sides != (top_trees.nodes.cuts[ancestors] < 0)
        idx = idx[is_required]
        columns = top_trees.nodes.columns[ancestors[is_required]]
        entries[idx] = np.where(
            rows_by_column[columns] < rows_by_column[entries[idx]],
            columns,
            entries[idx],
        )
        fingerprints[idx] += splitmix64(columns)
    order = np.lexsort((fingerprints, entries))
    leaves, entries, starts = leaves[order], entries[order], run_starts(entries[order])
    sizes = nodes.counts[:, leaves].sum(axis=0)
    entry_rows = rows_by_column[entries[starts]]
    group_rows, subtree_rows = (
        _estimate_rows_for_cells(n_cells, rows_by_column)
        for n_cells in (GROVE_CELLS, SUBTREE_CELLS)
    )

    def estimate_distinct_ratio(max_rows: int) -> np.ndarray:
        """Estimate each subtree's distinct row fraction, as a shared column's row count bounds their combined rows."""
        ratios = np.where(
            entry_rows <= max_rows,
            np.minimum(entry_rows / np.add.reduceat(sizes, starts), 1),
            1,
        )
        return ratios.repeat(run_lengths(starts, len(sizes)))

    loads = sizes * np.maximum(
        estimate_distinct_ratio(group_rows) / group_rows,
        min_groups / max(sizes.sum(), 1),
    )
    _, groups = np.unique(
        (np.cumsum(loads) - loads / 2).astype(int), return_inverse=True
    )
    return _SubtreePlan(
        top_trees,
        leaves,
        nodes.take(leaves),
        entries,
        groups,
        sizes * estimate_distinct_ratio(subtree_rows),
    )


def _pack_subtrees(subtrees: np.ndarray, loads: np.ndarray) -> Iterator[np.ndarray]:
    """Yield consecutive chunks of ``subtrees`` whose ``loads`` sum to at most 1. A larger subtree is yielded alone."""
    cumulative_loads = np.cumulative_sum(loads, include_initial=True)
    start = 0
    while start < len(subtrees):
        end = max(
            np.searchsorted(cumulative_loads, cumulative_loads[start] + 1, side="right")
            - 1,
            start + 1,
        )
        yield subtrees[start:end]
        start = end


def _rebatch_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    buffer, n_cells = [], 0
    for block in blocks:
        buffer.append(block)
        if (n_cells := n_cells + len(block) + len(block.values)) >= _SPOOLED_CELLS:
            yield Block.stacked(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield Block.stacked(buffer)


@contextmanager
def _spool_blocks(
    blocks: Iterable[Block],
) -> Iterator[tuple[Callable[[], Iterator[Block]], int]]:
    """Spill blocks to a temporary file and yield a reusable reader function and the total row count."""
    with tempfile.TemporaryFile() as file:
        sizes = []
        for block in _rebatch_blocks(blocks):
            pickle.dump(block, file, pickle.HIGHEST_PROTOCOL)
            sizes.append(len(block))

        def read_blocks() -> Iterator[Block]:
            file.seek(0)
            return (pickle.load(file) for _ in sizes)

        yield read_blocks, sum(sizes)


@dataclass(frozen=True)
class _TreeBatch:
    """Runs both training phases for one batch of a forest's ``trees``."""

    forest: Forest
    splitter: Splitter
    trees: np.ndarray
    subtree_rows: int

    def grow(self, data: Dataset, rows_by_column: np.ndarray, path: str) -> int:
        """Train the trees, append their chunks to the table at ``path``, and return the number of non-empty trees."""
        spark = data.spark
        with data.training.passes() as passes:
            (counts,) = passes.sum(self._root_counts)
            remaining_depth = np.full(len(self.trees), self.forest.max_depth or 2**62)
            roots = Nodes(
                self.trees,
                splitmix64(self.forest.seed, ~self.trees),
                counts,
                remaining_depth,
            )
            passes.advance(self._seat)
            find_splits = functools.partial(self._find_cuts, passes)
            apply_splits = functools.partial(passes.advance, Seats.moved_on)
            top_trees, nodes = self.splitter.grow(
                roots, find_splits, apply_splits, self.subtree_rows
            )
        unfinished = np.flatnonzero(
            self.splitter.is_open(nodes)
            & (nodes.counts.sum(axis=0) <= self.subtree_rows)
        )
        min_groups = min(spark.sparkContext.defaultParallelism, _MIN_SUBTREE_GROUPS)
        plan = _plan_subtree_groups(
            top_trees, nodes, unfinished, rows_by_column, min_groups
        )

        def write_chunks(chunks: RDD) -> None:
            top_df = small_frame(
                spark, [top_trees.without(unfinished).as_row()], TREE_CHUNK_FIELDS
            )
            spark.createDataFrame(chunks, TREE_CHUNK_FIELDS, verifySchema=False).union(
                top_df
            ).write.parquet(path, "append")

        n_groups = int(plan.groves.max(initial=0)) + 1
        with data.training.passes() as passes:
            passes.shuffle(
                self._deal_rows,
                self._finish_grove,
                plan,
                n_groups,
                write_chunks,
                deal_one_by_one,
            )
        return int(counts.any(axis=0).sum())

    def _times(self, trees: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return each row's sample weight in its tree: the bootstrap count, or 1 without bootstrapping."""
        if not self.forest.bootstrap:
            return np.ones(np.broadcast(trees, row_ids).shape, np.uint8)
        return np.searchsorted(
            _BOOTSTRAP_CDF, hash_uniform(self.forest.seed, trees, row_ids)
        ).astype(np.uint8)

    def _root_counts(self, block: Block, _) -> tuple[np.ndarray]:
        weights = self._times(self.trees[:, None], block.row_ids)
        return (
            np.array(
                [
                    weights[:, block.signs == sign].sum(axis=1, dtype=int)
                    for sign in (-1, 1)
                ]
            ),
        )

    def _seat(self, block: Block, _=None) -> Seats:
        """Assign each row to the root of every tree that samples it."""
        weights = self._times(self.trees[:, None], block.row_ids)
        roots, rows = np.int32(weights.nonzero())
        return Seats(block.sorted(), rows, roots, weights[weights > 0])

    def _find_cuts(self, passes: Passes, frontier: Frontier) -> Cuts:
        """Find splits with one pass over the sampled columns, then refine bins that could contain a better split."""

        def run_split_pass(
            map_fn: Callable,
            reduce_fn: Callable,
            requested: Cuts | None,
            *resolved: Cuts,
        ) -> Cuts:
            results = passes.shuffle(
                map_fn,
                reduce_fn,
                (frontier, requested, passes.n_partitions),
                passes.n_partitions,
            )
            return self.splitter.leading(
                Cuts.joined([Cuts.none(), *resolved, *results]), frontier
            )

        splits = run_split_pass(self._deal_columns, self._judge_columns, None)
        if not self.splitter.random_cuts:
            # An Outline identifies the bins around the best split, but not the exact threshold.
            best = splits.take(~splits.is_open)
            splits = Cuts.joined(
                [
                    splits.take(splits.is_open),
                    Cuts.anywhere_in(best.nodes, best.columns),
                ]
            )
        while splits.is_open.any():
            splits = run_split_pass(
                self._deal_bins,
                self._judge_bins,
                splits.take(splits.is_open),
                splits.take(~splits.is_open),
            )
        return splits

    def _deal_columns(
        self, blocks: Iterable[Seats], request: _HistogramRequest
    ) -> Iterator[tuple[int, Histogram | Outline]]:
        """Emit an ``Outline`` per shard, or a full histogram for random splits, which need exact ranges up front."""
        frontier, _, n_shards = request
        parts = (
            part
            for assignments in blocks
            for part in self.splitter.count(assignments, frontier, coarse_shift())
        )
        return (
            (shard, hist if self.splitter.random_cuts else hist.outline())
            for shard, hist in _shard_histograms(parts, n_shards)
        )

    def _judge_columns(
        self,
        pairs: Iterable[tuple[int, Histogram | Outline]],
        request: _HistogramRequest,
    ) -> Iterator[Cuts]:
        parts = (
            part if self.splitter.random_cuts else part.unpack(coarse_shift())
            for _, part in pairs
        )
        if histogram := Histogram.merge(parts):
            yield self.splitter.cuts_in_columns(histogram, request[0])

    def _deal_bins(
        self, blocks: Iterable[Seats], request: _HistogramRequest
    ) -> Iterable[tuple[int, Histogram]]:
        (nodes, *_), requested, n_shards = request
        shifts = requested.shifts()
        return _shard_histograms(
            (
                part
                for assignments in blocks
                for part in assignments.count_within(requested, shifts, nodes.trees)
            ),
            n_shards,
        )

    def _judge_bins(
        self, pairs: Iterable[tuple[int, Histogram]], request: _HistogramRequest
    ) -> Iterator[Cuts]:
        """Refine the requested splits. Whole-column results omit unresolved bins, as those were already requested."""
        frontier, requested, _ = request
        histogram = Histogram.merge(part for _, part in pairs)
        for is_whole_column in (False, True) if histogram else ():
            subset = histogram.take(
                np.flatnonzero(
                    np.isinf(requested.lows)[histogram.groups] == is_whole_column
                )
            )
            splits = refine_splits(
                requested.take(np.unique(subset.groups)), subset, frontier.nodes.counts
            )
            yield self.splitter.leading(
                splits.take(~splits.is_open) if is_whole_column else splits, frontier
            )

    def _deal_rows(
        self, blocks: Iterable[Block], plan: _SubtreePlan
    ) -> Iterator[tuple[int, Block]]:
        """Emit each row once per subtree group it reaches. The receiving task routes it to its subtrees again."""
        group_by_node = np.full(len(plan.crown.nodes.cuts), NO_INDEX)
        group_by_node[plan.leaves] = plan.groves
        for block in blocks:
            roots, rows = self._times(self.trees[:, None], block.row_ids).nonzero()
            traversals = plan.crown.walk(block, rows, roots)
            keys = np.sort(
                np.hstack(
                    [
                        NO_INDEX,
                        *(
                            group_by_node[leaves] * len(block) + idx
                            for idx, leaves in traversals
                        ),
                    ]
                )
            )
            keys = keys[run_starts(keys)]
            groups, rows = np.divmod(keys[keys >= 0], max(len(block), 1))
            for start, group_rows in zip(
                run_starts(groups), np.split(rows, run_starts(groups)[1:])
            ):
                yield int(groups[start]), replace(block.take(group_rows), folds={})

    def _finish_grove(
        self, pairs: Iterable[tuple[int, Block]], plan: _SubtreePlan
    ) -> Iterator[tuple]:
        """Train each group's subtrees a few at a time from the rows routed to it, and yield the tree chunks."""
        for group, group_pairs in itertools.groupby(pairs, lambda pair: pair[0]):
            subtrees = np.flatnonzero(plan.groves == group)
            with _spool_blocks(block for _, block in group_pairs) as (
                read_blocks,
                n_rows,
            ):
                # The assignment lookup table spans all rows for each tree, regardless of subtree size.
                n_assignments = (
                    plan.nodes.counts[:, subtrees].sum(axis=0)
                    + min(n_rows, self.subtree_rows) / 64
                )
                loads = np.maximum(
                    n_assignments / _ASSIGNMENTS_PER_CHUNK,
                    plan.own_rows[subtrees] / self.subtree_rows,
                )
                for chunk in _pack_subtrees(subtrees, loads):
                    yield self._grow_piece(read_blocks(), plan, chunk).as_row()

    def _grow_piece(
        self, blocks: Iterable[Block], plan: _SubtreePlan, subtrees: np.ndarray
    ) -> Trees:
        roots = plan.nodes.take(subtrees)
        prepend_paths = functools.partial(
            plan.crown.leading_to, plan.leaves[subtrees], plan.entries[subtrees]
        )
        paths = prepend_paths(Trees.of(len(subtrees), Level.of_leaves(roots.counts)))

        def assign_rows(block: Block) -> Seats:
            rows, nodes = map(
                np.concatenate, zip(np.zeros((2, 0), int), *paths.leaves_of(block))
            )
            weights = self._times(roots.trees[nodes], block.row_ids[rows])
            sampled_rows, row_indices = np.unique(
                rows[weights > 0], return_inverse=True
            )
            return Seats(
                block.take(sampled_rows),
                row_indices,
                nodes[weights > 0],
                weights[weights > 0],
            )

        assignments = Seats.joined(map(assign_rows, blocks))
        release_unused_memory()  # Small blocks and the previous chunk leave memory too fragmented for the new arrays.
        return prepend_paths(self.splitter.grow_in_task(roots, assignments))
