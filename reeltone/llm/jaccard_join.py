"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Uses prefix filtering with multiple global orderings (Rong et al., 2013): similar documents share a prefix token
under every ordering, while documents that overlap by chance rarely do.

1. Bucket documents by their prefix tokens under the first ordering (see ``buckets``). These prefixes are
   slightly extended, so that similar documents share several buckets rather than just one.
2. For unresolved buckets, shuffle only the members' short prefixes under the other orderings.
   Prune a member unless it shares a token with another component under each of them.
3. Verify the remaining candidate pairs on their full shingle sets if they pass every ordering's prefix filter.

The result is exact, barring collisions between 64-bit shingle hashes.
"""

import functools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least

from reeltone.llm import buckets
from reeltone.llm.batches import (
    as_binary,
    as_lists,
    batch_to_columns,
    flatten,
    map_chunks,
    parent_indices,
    run_starts,
)
from reeltone.llm.components import connected_components
from reeltone.llm.shingle_orders import ShingleOrders
from reeltone.llm.similar_sets import (
    CELL_FIELDS,
    Members,
    SimilarityConfig,
    count_shared,
    find_links_in_cells,
    map_tiles,
)
from reeltone.llm.tables import SideTable, deduplicate_by_key
from reeltone.llm.words import set_digests, shingle_sets
from reeltone.sharing import share
from reeltone.storage import materialize

_PREFIX_COLUMN_PREFIX = "prefix_"


class JaccardJoinResult(NamedTuple):
    """``groups`` has one row per document: ``doc_id, n_shingles, component_id``.

    ``links`` has verified similar pairs ``doc_id, other_id``. They span every group, but pairs that are
    already transitively connected are skipped, so a large group never yields all its pairs.
    """

    groups: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_orders: int = 3,
) -> JaccardJoinResult:
    """Group similar documents into connected components, using the smallest ``doc_id`` as the ``component_id``.

    Text is split on ASCII whitespace, with A to Z lowercased, and is never truncated. A text shorter than one
    shingle yields a single shingle. A text that is null or has no words yields none and matches nothing.
    The similarity threshold is inclusive. Rows are deduplicated by ``doc_id``, keeping the greatest text.
    Rows with a null id and extra columns are ignored, and empty input produces no rows. ``n_orders`` affects
    performance but not the groups.
    """
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    get_orders = share(
        texts.sparkSession, ShingleOrders.of(texts, similarity.shingle_words)
    ).get
    build_index = functools.partial(_build_prefix_index, similarity, get_orders)
    prefix_index = materialize(
        map_chunks(
            texts,
            "text",
            build_index,
            "doc_id bigint, n_shingles bigint, digest binary, tokens array<bigint>",
        )
    )
    exact_duplicates = buckets.find_exact_duplicates(prefix_index)
    members = materialize(
        _find_candidate_members(
            exact_duplicates.join_to(prefix_index, ["doc_id"], "left_anti"), similarity
        )
    )

    prefix_columns = [f"{_PREFIX_COLUMN_PREFIX}{order}" for order in range(n_orders)]
    schema = ", ".join(
        [
            "doc_id bigint, n_shingles bigint, shingles binary",
            *(f"{name} binary" for name in prefix_columns),
        ]
    )
    candidates = SideTable.of(members.select("doc_id").distinct()).join_to_texts(
        texts, ["doc_id"], "left_semi"
    )
    compute_sets = functools.partial(
        _compute_sets_and_prefixes, similarity, get_orders, prefix_columns
    )
    sets = materialize(map_chunks(candidates, "text", compute_sets, schema))

    pivot_links = materialize(
        find_links_in_cells(
            buckets.build_pivot_cells(members), sets, similarity, _PrefixFilteredMembers
        )
    )
    initial_components = connected_components(pivot_links)
    cells = buckets.build_unresolved_bucket_cells(
        members, buckets.to_document_components(initial_components)
    )
    filtered_cells = map_tiles(
        materialize(cells),
        sets.drop("shingles", prefix_columns[0]),
        _apply_prefix_filter,
        CELL_FIELDS,
    ).distinct()
    remaining_links = materialize(
        find_links_in_cells(filtered_cells, sets, similarity, _PrefixFilteredMembers)
    ).union(exact_duplicates.frame)
    components = buckets.to_document_components(
        connected_components(initial_components.union(remaining_links))
    )
    link_columns = greatest("node", "parent").alias("doc_id"), least(
        "node", "parent"
    ).alias("other_id")
    return JaccardJoinResult(
        buckets.assign_component_ids(prefix_index, components),
        pivot_links.union(remaining_links).select(*link_columns).distinct(),
    )


def _required_prefix_overlap(
    size: np.ndarray | Column, percent: int
) -> np.ndarray | Column:
    """Return the overlap required in a set's first prefix: 1 plus 1/32 of its minimum overlap. Callers round down."""
    return 1 + size * percent / 3200


def _build_prefix_index(
    similarity: SimilarityConfig,
    get_orders: Callable[[], ShingleOrders],
    rows: pa.RecordBatch,
) -> dict:
    shingles, bounds = shingle_sets(rows["text"], similarity.shingle_words)
    min_overlap = _required_prefix_overlap(np.diff(bounds), similarity.percent).astype(
        int
    )
    tokens, token_bounds = get_orders().prefixes(
        0, shingles, bounds, similarity.percent, min_overlap
    )
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": np.diff(bounds),
        "digest": set_digests(shingles, bounds),
        "tokens": as_lists(tokens.view(np.int64), token_bounds),
    }


def _find_candidate_members(
    prefix_index: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of shared buckets, with most false positives pruned.

    A document is kept only if it shares as many buckets as a match requires. It can then be dropped from fewer
    than half that number, since a similar document pruned the same way still shares one of the remaining buckets.
    It is dropped from the buckets whose pivot (``first``) documents it overlaps least.
    """
    eligible_docs = prefix_index.where(
        buckets.can_have_near_duplicates(similarity.percent)
    )
    postings = eligible_docs.selectExpr(
        "explode(tokens) AS bucket", "doc_id", "n_shingles", "1 AS weight"
    )
    doc_window = Window.partitionBy("doc_id")
    weight_sum = F.sum("weight")
    members = buckets.get_shared_bucket_members(postings).withColumn(
        "n_shared", weight_sum.over(doc_window)
    )
    members = members.withColumn(
        "closeness", weight_sum.over(Window.partitionBy("doc_id", "first"))
    )
    members = members.withColumn(
        "n_so_far", weight_sum.over(doc_window.orderBy("closeness", "bucket"))
    )
    min_overlap = floor(
        _required_prefix_overlap(
            floor(col("n_shingles") * similarity.percent / 100), similarity.percent
        )
    )
    candidates = members.where(
        (col("n_shared") >= min_overlap) & (2 * col("n_so_far") >= min_overlap)
    )
    return buckets.get_shared_bucket_members(
        materialize(candidates.select(postings.columns))
    )


def _compute_sets_and_prefixes(
    similarity: SimilarityConfig,
    get_orders: Callable[[], ShingleOrders],
    prefixes: list[str],
    rows: pa.RecordBatch,
) -> dict:
    """Compute the full shingle sets and their prefixes as sorted 32-bit tokens.

    Token collisions can only cause false positives in the prefix filter.
    """
    orders, (shingles, bounds) = get_orders(), shingle_sets(
        rows["text"], similarity.shingle_words
    )
    columns = {
        "doc_id": rows["doc_id"],
        "n_shingles": np.diff(bounds),
        "shingles": as_binary(shingles, bounds),
    }
    for order, name in enumerate(prefixes):
        keys, key_bounds = orders.prefixes(order, shingles, bounds, similarity.percent)
        columns[name] = as_binary(
            np.sort(parent_indices(key_bounds) << 32 | keys.astype(np.uint32)).astype(
                "u4"
            ),
            key_bounds,
        )
    return columns


def _extract_prefixes(rows: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        flatten(rows[name], np.uint32)
        for name in rows.schema.names
        if name.startswith(_PREFIX_COLUMN_PREFIX)
    ]


def _apply_prefix_filter(rows: pa.RecordBatch, tile_bounds: np.ndarray) -> dict:
    """Keep the rows that share a prefix token with another component in their tile under every ordering."""
    tiles = parent_indices(tile_bounds)
    labels = rows["label"].to_numpy()
    keep_mask = np.ones(len(rows), bool)
    for tokens, bounds in _extract_prefixes(rows):
        row_indices = parent_indices(bounds)
        keys = tiles[row_indices] << 32 | tokens
        sort_order = np.argsort(keys)
        row_indices = row_indices[sort_order]
        starts = run_starts(keys[sort_order])
        spans_components = np.minimum.reduceat(
            labels[row_indices], starts
        ) != np.maximum.reduceat(labels[row_indices], starts)
        keep_mask &= (
            np.bincount(
                row_indices,
                np.repeat(spans_components, np.diff(starts, append=len(keys))),
                len(rows),
            )
            > 0
        )
    return batch_to_columns(rows.filter(keep_mask))


class _PrefixFilteredMembers(Members):
    may_be_loners = False

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig):
        super().__init__(rows, similarity)
        self._prefixes = _extract_prefixes(rows)

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        for tokens, bounds in self._prefixes:
            candidates = candidates[count_shared(tokens, bounds, row, candidates) > 0]
        return super().linked(row, candidates)
