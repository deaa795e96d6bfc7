"""Verify similarity between candidate documents in bounded-size tiles, without materializing all pairs.

Candidates are grouped into *cells*, given as rows of ``cell, doc_id, n_shingles, label, is_core``.
Documents with the same label are already in the same connected component. Core members of a cell need
not be compared with each other; non-core (outer) members are compared with every member. A cell too
large for one task is hash-partitioned into blocks, and each pair of blocks to compare forms a tile.
A tile emits only the links that merge two components, so it never emits more links than it has documents.
"""

import itertools
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reeltone.llm.batches import (
    Batches,
    lengths_to_bounds,
    chunk_ranges,
    flatten,
    map_batches,
    map_chunks,
    parent_indices,
    ranges,
    align_batches_to_groups,
)
from reeltone.llm.tables import SideTable
from reeltone.session import shuffle_partitions
from reeltone.storage import materialize

CELL_FIELDS = (
    "cell bigint, doc_id bigint, n_shingles bigint, label bigint, is_core boolean"
)

# Block size limits, in shingles. Within these limits, a tile holds roughly one partition's share of the work.
MAX_BLOCK_SHINGLES = 2**20
MIN_BLOCK_SHINGLES = 2**15

# Fixed per-document overhead, in shingles, which also caps the number of documents in a block.
_DOCUMENT_WEIGHT = 256
# Tiles with at least this many documents prefilter pairs using parity bitmaps.
_MANY_MEMBERS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80


def find_links_in_cells(
    cells: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    members_cls: type["Members"],
) -> DataFrame:
    """Return enough verified ``node, parent`` links to span the connected components within each cell.

    ``shingle_sets`` is a materialized table of ``doc_id, shingles`` plus any other columns that ``members_cls`` reads.
    """

    def find_tile_links(rows: pa.RecordBatch, bounds: np.ndarray) -> dict:
        members = members_cls(rows, similarity)
        links = [
            pair
            for start, end in itertools.pairwise(bounds.tolist())
            for pair in members.link_tile(start, end)
        ]
        nodes, parents = rows["doc_id"].to_numpy()[
            np.array(links, np.int64).reshape(-1, 2).T
        ]
        return {"node": nodes, "parent": parents}

    cells = materialize(cells)
    large_cells = _find_large_cells(cells)
    # Members of an oversized cell would be replicated across several tiles even at the maximum block size.
    oversized_cells = large_cells.frame.where(col("outer_weight") > MAX_BLOCK_SHINGLES)
    if (
        members_cls.may_be_loners
        and large_cells.n_rows
        and not oversized_cells.isEmpty()
    ):
        cells = materialize(
            _prune_unmatchable_members(
                cells, SideTable.of(oversized_cells), shingle_sets, similarity
            )
        )
        large_cells = _find_large_cells(cells)
    return map_tiles(
        cells, shingle_sets, find_tile_links, "node bigint, parent bigint", large_cells
    )


def map_tiles(
    cells: DataFrame,
    shingle_sets: DataFrame,
    step: Callable[[pa.RecordBatch, np.ndarray], Mapping],
    schema: str,
    large_cells: SideTable | None = None,
) -> DataFrame:
    """Apply ``step(rows, bounds)`` to complete tiles of the materialized ``cells``, joined to ``shingle_sets`` on ``doc_id``."""

    def process_partition(batches: Batches) -> Iterator[Mapping]:
        chunks = (
            batch[row_range]
            for batch in batches
            for row_range in chunk_ranges(batch[binary_column])
        )
        return itertools.starmap(
            step,
            align_batches_to_groups(
                chunks if binary_column else batches, ["cell", "low", "high"]
            ),
        )

    large_cells = large_cells or _find_large_cells(cells)
    binary_column = next(
        (name for name, dtype in shingle_sets.dtypes if dtype == "binary"), None
    )
    with_block_counts = large_cells.join_to(
        cells, ["cell"], "left", uses="n_members"
    ).fillna(1, ["n_outer", "n_core"])
    n_outer = col("n_outer")
    n_core = col("n_core")
    is_core = col("is_core")
    doc_hash = xxhash64("doc_id")
    n_paired_blocks = when(is_core, n_outer).otherwise(n_outer + n_core)
    n_tasks = shuffle_partitions(cells.sparkSession)
    tiles = (
        _join_shingle_sets(
            with_block_counts,
            shingle_sets,
            ["cell", "label", "is_core", "n_outer", "n_core"],
        )
        .withColumn(
            "block",
            when(is_core, n_outer + pmod(doc_hash, n_core)).otherwise(
                pmod(doc_hash, n_outer)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        # Pairs within an outer block are compared in the tile it shares with the first core block.
        .where(col("partner") != col("block"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            *("cell", "low", "high", "label", "is_core", *shingle_sets.columns),
            (col("block") == col("low")).alias("is_left"),
            (col("high") == n_outer).alias("pairs_left"),
            # Assign a cell's tiles to consecutive tasks to avoid skew from hash collisions.
            pmod(F.hash("cell") + col("high") * n_outer + col("low"), n_tasks)
            .cast("int")
            .alias("task"),
        )
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("cell", "low", "high", desc("is_left"), "doc_id")
    )
    return map_batches(tiles, process_partition, schema)


def _find_large_cells(cells: DataFrame) -> SideTable:
    """Return the cells that need multiple outer or core blocks, along with their block counts."""
    weight = col("n_shingles") + _DOCUMENT_WEIGHT
    is_core = col("is_core")
    weight_per_partition = (
        cells.agg(F.sum(weight)).first()[0] or 0
    ) / shuffle_partitions(cells.sparkSession)
    block_weight = min(
        max(weight_per_partition / 2, MIN_BLOCK_SHINGLES), MAX_BLOCK_SHINGLES
    )

    def count_blocks(condition: Column) -> Column:
        target_blocks = ceil(F.sum(when(condition, weight)) / block_weight)
        return greatest(least(target_blocks, count_if(condition)), lit(1))

    cell_sizes = cells.groupBy("cell").agg(
        count_blocks(~is_core).alias("n_outer"),
        count_blocks(is_core).alias("n_core"),
        F.sum(when(~is_core, weight)).alias("outer_weight"),
        count("*").alias("n_members"),
    )
    return SideTable.of(cell_sizes.where("n_outer > 1 OR n_core > 1"))


def _join_shingle_sets(
    members: DataFrame, shingle_sets: DataFrame, columns: list[str]
) -> DataFrame:
    """Return each member's shingle set and ``columns``. A document has at most one cell per bucket, and its set is read once."""
    memberships = SideTable.of(
        members.groupBy("doc_id").agg(collect_list(struct(*columns)).alias("seats"))
    )
    return memberships.join_to(shingle_sets, ["doc_id"]).select(
        *shingle_sets.columns, inline("seats")
    )


def _prune_unmatchable_members(
    cells: DataFrame,
    oversized_cells: SideTable,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop members of oversized cells that have too many unshared shingles to reach the similarity threshold.

    The filter is exact and runs in linear time. It removes documents that only share a common passage.
    """

    def explode_shingles(rows: pa.RecordBatch) -> dict:
        shingles, bounds = flatten(rows["shingles"], np.int64)
        row_indices = parent_indices(bounds)
        return {"shingle": shingles} | {
            name: rows[name].take(row_indices) for name in ("cell", "doc_id")
        }

    oversized_cell_members = oversized_cells.join_to(cells, ["cell"], uses="n_members")
    member_shingles = _join_shingle_sets(
        oversized_cell_members, shingle_sets.select("doc_id", "shingles"), ["cell"]
    )
    unshared_counts = (
        map_chunks(
            member_shingles,
            "shingles",
            explode_shingles,
            "cell bigint, shingle bigint, doc_id bigint",
        )
        .groupBy("cell", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_holders"))
        .where("n_holders = 1")
        .groupBy("cell", "doc_id")
        .count()
    )
    with_counts = (
        SideTable.of(unshared_counts)
        .join_to(cells, ["cell", "doc_id"], "left")
        .fillna(0, ["count"])
    )
    can_reach_threshold = 100 * (
        col("n_shingles") - col("count")
    ) >= similarity.percent * col("n_shingles")
    return with_counts.where(can_reach_threshold).drop("count")


def count_shared(
    content: np.ndarray, bounds: np.ndarray, row: int, other_rows: np.ndarray
) -> np.ndarray:
    """Count the elements of each sequence in ``other_rows`` that occur in the sorted sequence ``row``. All must be non-empty."""
    row_values = content[bounds[row] : bounds[row + 1]]
    sizes = bounds[other_rows + 1] - bounds[other_rows]
    other_values = content[ranges(bounds[other_rows], sizes)]
    is_shared = (
        row_values.take(np.searchsorted(row_values, other_values), mode="clip")
        == other_values
    )
    return np.add.reduceat(is_shared, lengths_to_bounds(sizes)[:-1], dtype=np.int64)


class Members:
    """The rows of a batch of complete tiles. Subclasses add filters by overriding ``plausible`` or ``linked``."""

    # Whether oversized cells may consist of documents that only share a passage and can be pruned.
    may_be_loners = True

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig):
        self.percent = similarity.percent
        self._shingles, self._bounds = flatten(rows["shingles"], np.uint64)
        self.sizes = np.diff(self._bounds)
        self._labels = rows["label"].to_numpy().copy()
        self._is_left = np.asarray(rows["is_left"])
        self._pairs_left = np.asarray(rows["pairs_left"])

    def plausible(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the candidates in ``other_rows`` to verify against ``row``, in priority order."""
        return other_rows

    def linked(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the ``other_rows`` whose exact Jaccard similarity to ``row``, over the full sets, meets the threshold."""
        n_shared = count_shared(self._shingles, self._bounds, row, other_rows)
        return other_rows[
            100 * n_shared
            >= self.percent * (self.sizes[row] + self.sizes[other_rows] - n_shared)
        ]

    def link_tile(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield the row pairs that merge two connected components within the tile."""
        labels = self._labels
        for row, other_rows in self._within_reach(start, end):
            size = self.sizes[row]
            other_sizes = self.sizes[other_rows]
            passes_length_filter = 100 * np.minimum(
                size, other_sizes
            ) >= self.percent * np.maximum(size, other_sizes)
            other_rows = other_rows[
                passes_length_filter & (labels[other_rows] != labels[row])
            ]
            batch_size = 4
            candidates = (
                self.plausible(row, other_rows) if len(other_rows) else other_rows
            )
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                for other_row in self.linked(row, batch).tolist():
                    if labels[other_row] != labels[row]:
                        labels[start:end][labels[start:end] == labels[other_row]] = (
                            labels[row]
                        )
                        yield row, other_row
                candidates = candidates[labels[candidates] != labels[row]]
                batch_size = 4 * batch_size

    def _within_reach(self, start: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left row with its candidates in the tile that pass the bitmap filter.

        Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of
        the sets' symmetric difference (Sandes, Teodoro and Melo, 2017). The filter has no false negatives, takes
        a few machine words per pair, and is vectorized over many pairs.
        """
        right_start = start + np.count_nonzero(self._is_left[start:end])
        if end - start < _MANY_MEMBERS:
            for row in range(start, right_start):
                yield row, np.arange(
                    row + 1 if self._pairs_left[row] else right_start, end
                )
            return
        bitmaps = self._parities(start, end)
        distance_budget = (
            self.sizes[start:end] * (100 - self.percent) // (100 + self.percent)
        ).astype(np.int32)
        for rows in itertools.batched(
            range(start, right_start), max(2**15 // (end - start), 1)
        ):
            candidate_start = rows[0] + 1 if self._pairs_left[start] else right_start
            left = slice(rows[0] - start, rows[-1] + 1 - start)
            right = slice(candidate_start - start, None)
            slack = distance_budget[left, None] + 1 + distance_budget[right]
            for words in bitmaps:
                slack -= np.bitwise_count(words[left, None] ^ words[right])
            for index in np.flatnonzero(slack.max(axis=1, initial=-1) >= 0):
                other_rows = candidate_start + np.flatnonzero(slack[index] >= 0)
                yield rows[index], other_rows[other_rows > rows[index]]

    def _parities(self, start: int, end: int) -> np.ndarray:
        """Build each row's parity bitmap as a column of 64-bit words, with about as many bits as the mean shingle count."""
        bounds = self._bounds[start : end + 1]
        shingles = self._shingles[bounds[0] : bounds[-1]]
        n_rows = end - start
        n_words = len(shingles) // (64 * n_rows) + 1
        word_indices, bit_offsets = np.divmod(
            shingles % np.uint64(64 * n_words), np.uint64(64)
        )
        bitmaps = np.zeros(n_words * n_rows, np.uint64)
        np.bitwise_xor.at(
            bitmaps,
            word_indices.view(np.int64) * n_rows + parent_indices(bounds),
            np.uint64(1) << bit_offsets,
        )
        return bitmaps.reshape(n_words, n_rows)
