"""Connected components of a graph too large for a single task.

Each iteration hooks every node to its smallest neighbour, shortcuts to that node's parent, and rewires
the remaining edges (Liu and Tarjan, 2019). The edge count never grows, and path lengths roughly halve.
Before each iteration, every task contracts its local edges, which resolves most small components.
"""

import functools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from reeltone.llm.batches import Batches, map_batches
from reeltone.llm.tables import SideTable
from reeltone.storage import materialize

# Number of edges a task buffers before contracting them.
EDGES_AT_ONCE = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, identifying each component by its smallest node.

    The smallest nodes themselves are omitted. Every iteration is materialized to limit the cost of executor loss.
    """
    edges = edges.toDF("node", "parent")
    contract = functools.partial(_contract_batches, EDGES_AT_ONCE)
    while True:
        edges = materialize(
            map_batches(edges.distinct(), contract, "node bigint, parent bigint")
        )
        unconverged = SideTable.of(_find_unconverged_nodes(edges))
        if not unconverged.n_rows:
            return edges.toDF("node", "component")
        edges = _hook_and_shortcut(edges, unconverged)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a parent and at least one other edge, with their smallest parent (``least``) and ``degree``."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, null) AS (key, parent)"
    )
    nodes = endpoints.groupBy("key").agg(
        F.min("parent").alias("least"), count("*").alias("degree")
    )
    return nodes.where("least IS NOT NULL AND degree > 1")


def _hook_and_shortcut(edges: DataFrame, unconverged: SideTable) -> DataFrame:
    def join_min_parent(endpoint_col: str, df: DataFrame) -> DataFrame:
        return unconverged.join_to(
            df.withColumn("key", col(endpoint_col)), ["key"], "left", uses="degree"
        )

    rewired_node = when(col("least") < col("parent"), col("least")).otherwise(
        col("node")
    )
    hooked = join_min_parent("node", edges).select(rewired_node.alias("node"), "parent")
    return join_min_parent("parent", hooked).select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _contract_batches(n_at_once: int, batches: Batches) -> Iterator[dict]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += len(batch)
        if n_buffered >= n_at_once:
            yield _contract_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> dict:
    """Replace the edges with one from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
