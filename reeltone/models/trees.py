"""Array-based decision trees and their traversal.

A forest is stored as a table of *chunks* of bounded size. A chunk holds either the top levels of some trees or
some subtrees, each prefixed with its ancestor splits. In each tree a row reaches a leaf in exactly one chunk, so
tasks can read the chunks sequentially and sum their votes without shuffling the rows.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from reeltone import storage
from reeltone.models.base import Model
from reeltone.models.blocks import Block, batch_by_cost
from reeltone.models.dataset import Dataset

NO_INDEX = -1
# Schema of a stored chunk: its pickled ``Trees`` and the impurity decrease attributed to each column.
TREE_CHUNK_FIELDS = "piece binary, columns array<int>, gains array<double>"

_TRAVERSALS_PER_BATCH = 2**17
# Votes are rounded to multiples of this, so their sum does not depend on the order of addition.
_VOTE_UNIT = 2.0**-36


class Level(NamedTuple):
    """Nodes that route a row to the first of their two ``children`` if its value is at most the threshold in ``cuts``.

    A leaf's column is ``NO_INDEX``, and ``shares`` holds its fraction of class 1 rows.
    """

    columns: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    gains: np.ndarray

    @classmethod
    def of_leaves(cls, counts: np.ndarray) -> "Level":
        probs = (
            np.round(counts[1] / np.maximum(counts.sum(axis=0), 1) / _VOTE_UNIT)
            * _VOTE_UNIT
        )
        columns, children = (
            np.full(shape, NO_INDEX, np.int32)
            for shape in (len(probs), (len(probs), 2))
        )
        return cls(columns, np.zeros(len(probs)), children, probs, np.zeros(len(probs)))

    def children_for(
        self, block: Block, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        return self.children.take(
            2 * nodes
            + (block.values_at(rows, self.columns.take(nodes)) > self.cuts.take(nodes))
        )


class Trees(NamedTuple):
    """A chunk of trees or subtrees. A child of ``NO_INDEX`` is stored in another chunk.

    Unless ``entries[i]`` is ``NO_INDEX``, only rows with a value in that column can reach a leaf from ``roots[i]``.
    """

    nodes: Level
    roots: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, n_roots: int, *levels: Level) -> "Trees":
        """Concatenate ``levels`` into trees whose roots are the first ``n_roots`` nodes."""
        return cls(
            Level(*map(np.concatenate, zip(*levels))),
            np.arange(n_roots),
            np.full(n_roots, NO_INDEX),
        )

    def leaves_of(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of rows and the leaves they reach."""
        for batch in batch_by_cost(
            np.arange(len(self.roots)),
            np.full(len(self.roots), len(block)),
            _TRAVERSALS_PER_BATCH,
        ):
            unfiltered, filtered = (
                batch[(self.entries[batch] == NO_INDEX) == scan_all]
                for scan_all in (True, False)
            )
            yield from self.walk(
                block,
                np.tile(np.arange(len(block)), len(unfiltered)),
                self.roots[unfiltered].repeat(len(block)),
            )
            if len(filtered):
                root_positions, rows = block.rows_with(self.entries[filtered])
                yield from self.walk(block, rows, self.roots[filtered][root_positions])

    def walk(
        self, block: Block, rows: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``leaves_of``, for rows that start at the given nodes."""
        while len(rows):
            in_chunk = nodes != NO_INDEX
            is_internal = self.nodes.columns.take(nodes) != NO_INDEX
            at_leaf = np.flatnonzero(in_chunk & ~is_internal)
            active = np.flatnonzero(in_chunk & is_internal)
            yield rows[at_leaf], nodes[at_leaf]
            rows = rows[active]
            nodes = self.nodes.children_for(block, rows, nodes[active])

    def climb(
        self, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse up from ``targets``, yielding per level the indices not yet at a root, their parents and sides."""
        parent_slots = np.full(len(self.nodes.cuts) + 1, NO_INDEX)
        active = np.arange(len(targets))
        parent_slots[self.nodes.children.ravel()] = np.arange(self.nodes.children.size)
        while (has_parent := parent_slots[targets] != NO_INDEX).any():
            active, (targets, sides) = active[has_parent], np.divmod(
                parent_slots[targets[has_parent]], 2
            )
            yield active, targets, sides

    def leading_to(
        self, targets: np.ndarray, required_columns: np.ndarray, subtrees: "Trees"
    ) -> "Trees":
        """Return ``subtrees`` attached at the leaves ``targets``, keeping only the paths from the roots to them."""
        levels = [subtrees.nodes]
        roots = subtrees.roots.copy()
        for active, ancestors, sides in self.climb(targets):
            level = Level.of_leaves(np.zeros((2, len(active))))
            indices = np.arange(len(active))
            level.children[indices, sides], roots[active] = (
                roots[active],
                sum(len(lvl.cuts) for lvl in levels) + indices,
            )
            levels.append(
                level._replace(
                    columns=self.nodes.columns[ancestors],
                    cuts=self.nodes.cuts[ancestors],
                )
            )
        return Trees(Trees.of(0, *levels).nodes, roots, required_columns)

    def without(self, leaves: np.ndarray) -> "Trees":
        children = self.nodes.children.copy()
        root_mask = ~np.isin(self.roots, leaves)
        children[np.isin(children, leaves)] = NO_INDEX
        return Trees(
            self.nodes._replace(children=children),
            self.roots[root_mask],
            self.entries[root_mask],
        )

    def paths(self) -> np.ndarray:
        """Return each node's path: T followed by an L or R for every branch taken from its root."""
        paths = np.full(len(self.nodes.cuts) + 1, "T", object)
        nodes = self.roots
        while len(nodes):
            children = self.nodes.children[nodes]
            paths[children], nodes = (
                paths[nodes, None] + np.array(["L", "R"], object),
                children[children != NO_INDEX],
            )
        return paths[:-1]

    def as_row(self) -> tuple:
        is_split = self.nodes.columns != NO_INDEX
        columns, inverse = np.unique(self.nodes.columns[is_split], return_inverse=True)
        return (
            pickle.dumps(self),
            columns.tolist(),
            np.bincount(inverse, self.nodes.gains[is_split]).tolist(),
        )


@dataclass(frozen=True)
class ForestModel(Model):
    """A forest stored as chunks in ``table``. ``n_voters`` is the number of trees that had training rows."""

    n_voters: int
    table: str

    reads_table = True

    def pieces(self) -> Iterator[Trees]:
        return map(pickle.loads, storage.scan_in_task(self.table, "piece"))

    def score(self, block: Block) -> np.ndarray:
        votes = np.zeros(len(block))
        for chunk in self.pieces():
            for rows, leaves in chunk.leaves_of(block):
                np.add.at(votes, rows, chunk.nodes.shares[leaves])
        return votes / self.n_voters - 0.5 if self.n_voters else votes

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return np.clip(scores + 0.5, 0, 1)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ``column, importance``: each split column's fraction of the total impurity decrease."""
        gains_df = self._stored(spark).select(
            inline(arrays_zip("columns", "gains")).alias("column", "gain")
        )
        total_gain = gains_df.agg(F.sum("gain")).first()[0] or 1
        return gains_df.groupBy("column").agg(
            (F.sum("gain") / total_gain).alias("importance")
        )

    def splits(self, spark: SparkSession) -> DataFrame:
        """Return ``path, column, cut`` for the internal nodes of a single tree."""

        def extract_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                pickle.loads(pickled.as_py())
                for batch in batches
                for pickled in batch["piece"]
            ):
                nodes = pa.record_batch(
                    {
                        "path": chunk.paths(),
                        "column": chunk.nodes.columns,
                        "cut": chunk.nodes.cuts,
                    }
                )
                yield nodes.filter(chunk.nodes.columns != NO_INDEX)

        chunks_df = self._stored(spark).select("piece")
        return chunks_df.mapInArrow(
            extract_splits, "path string, column int, cut double"
        ).distinct()

    def leaves(self, dataset: Dataset) -> DataFrame:
        """Return ``row_id, split_name, label`` and the ``path`` of each row's leaf in a single tree."""
        return dataset.score(self._paths_of, "path string", large_blocks=True)

    def _paths_of(self, block: Block) -> list[dict]:
        leaf_paths = np.empty(len(block), object)
        for chunk in self.pieces():
            paths = chunk.paths()
            for rows, leaves in chunk.leaves_of(block):
                leaf_paths[rows] = paths[leaves]
        return [{"path": pa.array(leaf_paths, pa.string())}]

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TREE_CHUNK_FIELDS).parquet(self.table)
