"""Test that the Jaccard join matches an all-pairs comparison on both the small- and large-input code paths."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from reeltone.llm import shingle_orders, similar_sets, tables
from reeltone.llm.batches import lengths_to_bounds
from reeltone.llm.jaccard_join import jaccard_join
from reeltone.llm.shingle_orders import ShingleOrders
from reeltone.llm.similar_sets import SimilarityConfig
from reeltone.llm.words import shingle_sets
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_DOCUMENTS, make_templated_texts, prose, table
from tests.support.tables import assert_same_rows


def assert_joined_exactly(result, texts, similarity):
    expected = [
        row[:3]
        for row in plain.near_duplicate_rows(
            texts, similarity.shingle_words, similarity.percent
        )
    ]
    assert_same_rows(result.groups, expected)
    edges = result.links.collect()
    assert plain.components(texts, edges) == {
        key: component for key, _, component in expected
    }
    for left, right in (
        (plain.build_shingles(texts[key], similarity.shingle_words) for key in edge)
        for edge in edges
    ):
        assert 100 * len(left & right) >= similarity.percent * len(left | right)
    assert len(edges) <= 4 * len(texts)


def prefix_sets(orders, order_index, shingles, bounds):
    keys, key_bounds = orders.prefixes(order_index, shingles, bounds, 80)
    return [set(prefix.tolist()) for prefix in np.split(keys, key_bounds[1:-1])]


def estimate_pair_pass_rate(n_unique, n_shared, n_orders):
    """Estimate the prefix filter pass rate for random set pairs with the given unique and shared shingle counts."""
    hashes = np.random.default_rng(0).integers(
        2**64, size=(2000, sum(n_unique) + n_shared), dtype=np.uint64
    )
    orders = ShingleOrders(np.zeros(256, np.uint8))
    passes = np.ones(2000, bool)
    for order_index in range(n_orders):
        sides = (hashes[:, : n_unique[0] + n_shared], hashes[:, n_unique[0] :])
        left_prefixes, right_prefixes = (
            prefix_sets(
                orders,
                order_index,
                side.ravel(),
                lengths_to_bounds([side.shape[1]] * 2000),
            )
            for side in sides
        )
        passes &= [
            bool(left & right) for left, right in zip(left_prefixes, right_prefixes)
        ]
    return passes.mean()


@pytest.mark.parametrize(
    ("n_own", "n_shared"), [((0, 1), 4), ((1, 1), 8), ((0, 5), 20), ((3, 4), 28)]
)
def test_pairs_at_threshold_pass_prefix_filter_for_every_ordering(n_own, n_shared):
    assert estimate_pair_pass_rate(n_own, n_shared, n_orders=4) == 1


def test_each_additional_ordering_prunes_most_false_positives():
    pass_rates = [
        estimate_pair_pass_rate((200, 200), 2, n_orders) for n_orders in (1, 2, 3)
    ]
    assert all(
        current < 0.45 * previous
        for previous, current in itertools.pairwise([1, *pass_rates])
    )


def test_prefixes_exclude_boilerplate_shingles(spark):
    texts = [f"{prose(60)} {prose(30, seed)}" for seed in range(1, 200)]
    orders = ShingleOrders.of(table(spark, enumerate(texts)).repartition(50), 5)
    for order_index in range(3):
        prefixes = prefix_sets(orders, order_index, *shingle_sets(pa.array(texts), 5))
        boilerplate_keys, _ = orders.prefixes(
            order_index, *shingle_sets(pa.array([prose(60)]), 5), percent=0
        )
        assert len(boilerplate_keys) == 56 and set.union(*prefixes).isdisjoint(
            boilerplate_keys.tolist()
        )


@pytest.mark.parametrize(
    ("similarity", "n_orders", "as_if_huge"),
    [
        (SimilarityConfig(), 3, False),
        (SimilarityConfig(2), 2, True),
        (SimilarityConfig(3, 60), 1, False),
    ],
)
def test_groups_match_brute_force(
    spark, hard_texts, monkeypatch, similarity, n_orders, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(similar_sets, "MAX_BLOCK_SHINGLES", 6000)
        monkeypatch.setattr(shingle_orders, "N_COUNTERS", 256)
        monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    texts = hard_texts | dict(enumerate(make_templated_texts(200, n_words=45), 10_000))
    assert_joined_exactly(
        jaccard_join(table(spark, texts.items()), similarity, n_orders),
        texts,
        similarity,
    )


def test_edge_case_rows_and_pairs_at_threshold(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (8, f"{prose(40_000, seed=1)} more"),
        (9, "ONE"),
        (9, "A lesser text"),
        (10, None),
    ]
    rows += [
        (100 * seed + n_words, prose(n_words, seed))
        for seed in range(11, 41)
        for n_words in (44, 54 + seed % 2)
    ]
    texts = {doc_id: text for doc_id, text in rows[::-1] if doc_id is not None}
    assert_joined_exactly(jaccard_join(table(spark, rows)), texts, SimilarityConfig())


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: " "}])
def test_tables_without_shingles(spark, texts):
    assert_joined_exactly(
        jaccard_join(table(spark, texts.items())), texts, SimilarityConfig()
    )
