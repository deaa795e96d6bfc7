"""Test that sharded HNSW search has high recall, exact scores and deterministic ordering."""

import math

import numpy as np
import pytest

from reeltone.llm import neighbours
from reeltone.llm.hnsw import NO_NODE, Graph
from reeltone.llm.neighbours import (
    HnswConfig,
    build_index,
    find_nearest_neighbours,
    search_index,
)
from tests.llm.rows import table
from tests.support.tables import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_synthetic_vectors(kind, count=2400, n_dimensions=32):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, n_dimensions))
    if kind == "clusters":
        vectors += 6 * rng.normal(size=(30, n_dimensions))[rng.integers(30, size=count)]
    elif kind == "unequal lengths":
        vectors *= rng.lognormal(size=(count, 1))
    elif kind in ("copies", "near copies"):
        vectors[::3] = vectors[0] + (kind == "near copies") * 0.01 * vectors[::3]
    return vectors.astype(np.float32)


def recall(result_df, vectors, query_ids, k):
    """Validate each query's scores and ranking, then return recall@k."""
    results_by_query = result_df.toPandas().sort_values("rank").groupby("query_id")
    hits = 0
    assert list(results_by_query.groups) == list(query_ids)
    for query_id, rows in results_by_query:
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        assert list(
            rows.sort_values(["score", "vec_id"], ascending=[False, True])["rank"]
        ) == list(range(1, k + 1))
        hits += len(set(rows.vec_id) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_single_graph_has_valid_structure_and_high_recall():
    vectors, queries = np.split(make_synthetic_vectors("random", 3100), [3000])
    graph = Graph.build(vectors, degree=16, beam=64)
    assert graph.links.ndim == 1 and [len(layer) for layer in graph.layers] == [
        3000,
        188,
        12,
    ]
    for layer in graph.layers:
        adjacency = [
            [link for link in links if link != NO_NODE] for links in layer.tolist()
        ]
        assert all(
            0 < len(ids) == len(set(ids) - {node}) and max(ids) < len(layer)
            for node, ids in enumerate(adjacency)
        )
    ground_truth = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, graph.search(queries, 64))
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("kind", ["clusters", "unequal lengths", "near copies"])
@pytest.mark.parametrize("count", [1, 2, 600])
def test_search_reaches_every_node_when_beam_width_equals_graph_size(kind, count):
    vectors = make_synthetic_vectors(kind, count)
    node_ids = Graph.build(vectors, degree=3, beam=4).search(vectors[:20], count)
    assert (np.sort(node_ids, axis=1) == np.arange(count)).all()


@pytest.mark.parametrize(
    "kind", ["random", "clusters", "unequal lengths", "copies", "near copies"]
)
def test_recall_against_brute_force(spark, kind):
    vectors = make_synthetic_vectors(kind)
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert (
        recall(
            find_nearest_neighbours(df, df.where("vec_id % 50 = 0"), 20),
            vectors,
            range(0, 2400, 50),
            20,
        )
        >= 0.95
    )


def test_saved_index_contains_all_rows_and_search_widens_narrow_beam(
    spark, output, monkeypatch
):
    vectors = make_synthetic_vectors("copies", 900)
    config = HnswConfig(degree=3, build_beam=4, search_beam=2)
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    build_index(df, config).write.parquet(output)
    index_df = spark.read.parquet(output)
    assert sorted(
        vec_id for shard in index_df.collect() for vec_id in shard.vec_ids
    ) == list(range(900))
    monkeypatch.setattr(neighbours, "MAX_PART_ROWS", 300)
    assert recall(search_index(index_df, df, 5, config), vectors, range(900), 5) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [-2.0, 2.0**100]),
        (3, None),
        (4, [1.0, 1.0, 1.0]),
    ]
    df = table(
        spark,
        [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *rows],
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        find_nearest_neighbours(df, df, 20),
        [
            (1, 1, 2, 1.0),
            (1, 2, 3, -2.0),
            (2, 1, 1, 1.0),
            (2, 2, 3, -2.0),
            (3, 1, 1, -2.0),
            (3, 2, 2, -2.0),
        ],
    )
    assert (
        find_nearest_neighbours(table(spark, [], VECTORS_SCHEMA), df, 20).collect()
        == []
    )
    assert (
        find_nearest_neighbours(df, table(spark, [], VECTORS_SCHEMA), 20).collect()
        == []
    )
