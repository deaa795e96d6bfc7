"""Approximate nearest neighbour search by inner product, merging the results of one HNSW graph per shard.

Vectors are hash-partitioned by id, so duplicates and clusters cannot skew the shards. Each task
searches one shard for one block of queries, and both are bounded in size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from reeltone.llm.batches import as_lists, lengths_to_bounds, places, ranges, run_starts
from reeltone.llm.hnsw import NO_NODE, Graph
from reeltone.llm.tables import deduplicate_by_key
from reeltone.llm.words import splitmix64
from reeltone.session import ship_package, shuffle_partitions
from reeltone.storage import materialize

# Maximum number of vectors, and of total vector components, per shard or query block.
MAX_PART_ROWS = 2**17
MAX_PARTITION_VALUES = 2**23

_PROBE_QUERIES = 48
_WORKING_MEMORY_VALUES = 2**21


@dataclass(frozen=True)
class HnswConfig:
    """HNSW parameters. Each node gets ``degree`` links from a search with beam width ``build_beam``.

    Queries start with beam width ``search_beam``. Each task measures recall against brute force on a
    sample of its queries and doubles the width until recall reaches ``target_recall``, or until the
    beam covers the whole shard and the search is exact.
    """

    degree: int = 16
    build_beam: int = 64
    search_beam: int = 64
    target_recall: float = 0.95


def build_index(
    embeddings: DataFrame, settings: HnswConfig = HnswConfig()
) -> DataFrame:
    """Build an index from ``vec_id, embedding``. The result has one row per shard and can be stored as Parquet.

    Each shard holds ``n_dimensions``, its graph's flattened ``vectors`` and ``links``, and ``vec_ids``. Identical
    vectors share a node, and ``id_bounds`` holds each node's offsets into ``vec_ids``.

    Rows with a null id are dropped, as are vectors that are null, all zero, or have a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts last. Other columns are ignored.
    """
    rows, n_rows, min_shards = _prepare_embeddings(embeddings)
    # Every query searches every shard, so shard size grows with the table until it reaches the limit.
    n_shards = max(min_shards, math.ceil(math.sqrt(n_rows) / 20))

    def build_shard(shard: pa.Table) -> pa.Table:
        vec_ids, vectors = _to_sorted_arrays(
            shard, splitmix64(shard["vec_id"].to_numpy())
        )
        _, first_indices, inverse = np.unique(
            vectors.view(f"V{vectors.strides[0]}"),
            return_index=True,
            return_inverse=True,
        )
        first_occurrences = first_indices[inverse.ravel()]
        node_order = np.lexsort((vec_ids, first_occurrences))
        unique_vectors = vectors[np.sort(first_indices)]
        flat_arrays = {
            "vectors": unique_vectors.ravel(),
            "links": Graph.build(
                _scale_to_float32(unique_vectors), settings.degree, settings.build_beam
            ).links,
            "vec_ids": vec_ids[node_order],
            "id_bounds": np.append(
                run_starts(first_occurrences[node_order]), len(vec_ids)
            ),
        }
        metadata = {name: shard[name][:1] for name in ("n_dimensions", "shard")}
        metadata["degree"] = pa.array([settings.degree], pa.int32())
        return pa.table(
            metadata
            | {
                name: as_lists(values, [0, len(values)])
                for name, values in flat_arrays.items()
            }
        )

    schema = (
        f"n_dimensions int, shard int, degree int, vectors {rows.schema['embedding'].dataType.simpleString()}, "
        "links array<int>, vec_ids array<bigint>, id_bounds array<bigint>"
    )
    sharded = _repartition_evenly(
        rows.withColumn("shard", _hash_partition_id(n_shards)), "shard"
    )
    return sharded.groupBy("shard", "n_dimensions").applyInArrow(build_shard, schema)


def search_index(
    index: DataFrame, queries: DataFrame, k: int, settings: HnswConfig = HnswConfig()
) -> DataFrame:
    """Search a stored index for each query's ``k`` nearest neighbours and return ``query_id, rank, vec_id, score``.

    ``queries`` has ``vec_id, embedding`` and is cleaned as in ``build_index``. A query's candidates are the
    vectors of the same dimension, excluding the one with its own id; if there are at most ``k``, all are
    returned. Scores are exact inner products in double precision. Ranks start at 1, and ties are broken
    by ascending ``vec_id``.
    """
    rows, _, n_blocks = _prepare_embeddings(queries)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(shard) and len(block):
            results = _Shard(shard).nearest(
                *_to_sorted_arrays(block, splitmix64(block["vec_id"].to_numpy())),
                k,
                settings,
            )
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    def replicate_and_group(df: DataFrame, column_name: str, count: int):
        replicated = df.withColumn(
            column_name, explode(sequence(lit(0), lit(count - 1)))
        )
        task_id = (
            col("block").cast("bigint") * n_shards + col("shard")
        ) % shuffle_partitions(df.sparkSession)
        partitioned = _repartition_evenly(
            replicated.withColumn("task", task_id.cast("int")), "task"
        )
        return partitioned.groupBy("task", "shard", "block", "n_dimensions")

    blocks = rows.withColumn("block", _hash_partition_id(n_blocks))
    cogrouped = replicate_and_group(index, "block", n_blocks).cogroup(
        replicate_and_group(blocks, "shard", n_shards)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: HnswConfig = HnswConfig(),
) -> DataFrame:
    """Build an index of ``embeddings`` in scratch storage and search it."""
    return search_index(
        materialize(build_index(embeddings, settings)), queries, k, settings
    )


def _prepare_embeddings(embeddings: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid, deduplicated rows, their count, and the partition count that the size limits require."""
    ship_package(embeddings.sparkSession)
    # Spark orders NaN above infinity.
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        "embedding",
        size("embedding").alias("n_dimensions"),
    )
    rows = rows.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    id_stats = rows.groupBy("vec_id").agg(
        F.count("*").alias("n_rows"), F.max("n_dimensions").alias("n_dimensions")
    )
    n_ids, n_rows, n_values = (
        id_stats.agg(F.count("*"), F.sum("n_rows"), F.sum("n_dimensions"))
        .fillna(0)
        .first()
    )
    n_parts = max(
        math.ceil(n_ids / MAX_PART_ROWS), math.ceil(n_values / MAX_PARTITION_VALUES), 1
    )
    return (
        (rows if n_rows == n_ids else deduplicate_by_key(rows, "vec_id", "embedding")),
        n_ids,
        n_parts,
    )


def _hash_partition_id(n_parts: int) -> Column:
    return pmod(xxhash64("vec_id"), n_parts).cast("int")


def _repartition_evenly(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition by group id. Groups are small but compute-intensive, so they must not be coalesced."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), id_column)


def _to_sorted_arrays(
    rows: pa.Table, sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and the vector matrix, sorted so that results do not depend on input row order."""
    sorted_rows = rows.take(np.argsort(sort_keys))
    components = sorted_rows["embedding"].combine_chunks().flatten().to_numpy()
    return sorted_rows["vec_id"].to_numpy(), components.reshape(len(rows), -1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Cast to float32, rescaling to avoid overflow. Scaling a query, or all nodes equally, preserves the ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


class _Shard:
    """A searchable shard, loaded from one row of the index."""

    def __init__(self, row: pa.Table):
        vectors, links, self._vec_ids, self._id_bounds = (
            row[name][0].values.to_numpy()
            for name in ("vectors", "links", "vec_ids", "id_bounds")
        )
        self._vectors = vectors.reshape(-1, row["n_dimensions"][0].as_py())
        self._graph = Graph(
            _scale_to_float32(self._vectors), row["degree"][0].as_py(), links
        )

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, settings: HnswConfig
    ) -> list[np.ndarray]:
        """Return the query ids, vector ids and scores of each query's ``k`` nearest neighbours."""
        # Search for ``k + 1`` nodes, since the nearest may be the query itself.
        beam_width = self._sufficient_beam(queries[:_PROBE_QUERIES], k + 1, settings)
        batch_size = max(
            _WORKING_MEMORY_VALUES // (beam_width * max(queries.shape[1], k)), 1
        )
        results = []
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes = self._graph.search(_scale_to_float32(batch, 1), beam_width)
            results.append(
                self._best_rows(
                    query_ids[start : start + batch_size],
                    nodes,
                    self._exact_scores(batch, nodes),
                    k,
                )
            )
        return [np.concatenate(column) for column in zip(*results)]

    def _sufficient_beam(
        self, probes: np.ndarray, count: int, settings: HnswConfig
    ) -> int:
        """Return the beam width, doubled as needed for the probe queries to reach the target recall at ``count``."""
        true_scores = self._exact_scores(probes, self._true_nearest(probes, count))
        beam_width = max(settings.search_beam, count)
        while beam_width < len(self._vectors):
            scores = self._exact_scores(
                probes,
                self._graph.search(_scale_to_float32(probes, 1), beam_width)[:, :count],
            )
            if (
                np.mean(scores >= true_scores.min(axis=1, keepdims=True))
                >= settings.target_recall
            ):
                return beam_width
            beam_width *= 2
        return len(self._vectors)

    def _true_nearest(self, probes: np.ndarray, count: int) -> np.ndarray:
        """Find the nearest nodes by brute force, as ground truth for measuring recall."""
        vectors = self._vectors.astype(np.float64)
        return np.array([np.argsort(-(vectors @ probe))[:count] for probe in probes])

    def _exact_scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute inner products, summing sequentially so that identical vectors tie exactly across shards."""
        products = self._vectors[nodes] * queries[:, None, :].astype(np.float64)
        return np.where(
            nodes == NO_NODE, -np.inf, np.cumsum(products, axis=2)[:, :, -1]
        )

    def _best_rows(
        self, query_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
    ) -> list[np.ndarray]:
        query_indices, beam_indices = np.nonzero(nodes != NO_NODE)
        nodes = nodes[query_indices, beam_indices]
        scores = scores[query_indices, beam_indices]
        # A node's ids are sorted ascending, so only the first k + 1 can be in a query's top k.
        n_ids = np.minimum(self._id_bounds[nodes + 1] - self._id_bounds[nodes], k + 1)
        vec_ids = self._vec_ids[ranges(self._id_bounds[nodes], n_ids)]
        query_indices = np.repeat(query_indices, n_ids)
        scores = np.repeat(scores, n_ids)
        order = np.lexsort((vec_ids, -scores, query_indices))
        order = order[vec_ids[order] != query_ids[query_indices[order]]]
        top_k = order[places(lengths_to_bounds(np.bincount(query_indices[order]))) < k]
        return [query_ids[query_indices[top_k]], vec_ids[top_k], scores[top_k]]
