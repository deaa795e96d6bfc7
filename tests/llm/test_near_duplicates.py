"""Test that near-duplicate groups match an all-pairs comparison on both the small- and large-input code paths."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reeltone.frames import small_frame
from reeltone.llm import components, similar_sets, tables
from reeltone.llm.batches import lengths_to_bounds
from reeltone.llm.components import connected_components
from reeltone.llm.hyperminhash import (
    band_keys,
    band_size,
    estimate_jaccard,
    expected_collisions,
    sketch,
)
from reeltone.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from reeltone.llm.similar_sets import SimilarityConfig
from reeltone.llm.words import shingle_sets
from tests.llm import plain
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    make_templated_texts,
    make_random_texts,
    prose,
    table,
)
from tests.support.tables import assert_same_rows


def compute_sketches(hash_sets):
    return sketch(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        lengths_to_bounds([len(hashes) for hashes in hash_sets]),
    )


def random_hashes(*shape):
    return np.random.default_rng(shape).integers(2**64, size=shape, dtype=np.uint64)


@pytest.mark.parametrize("n_words", [1, 2, 5])
def test_hashes_map_one_to_one_to_shingles(n_words):
    texts = [None, *make_random_texts(["a ", "A\n", "b\t", "É ", "é ", "\u00a0"], 500)]
    hashes, bounds = shingle_sets(pa.array(texts), n_words)
    expected = [plain.build_shingles(text, n_words) for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, expected)) and len(
        set(hashes)
    ) == len(frozenset.union(*expected))


def test_register_encodes_leading_zeros_and_mantissa_of_bucket_min_hash():
    min_hash = int("00000011" + "0001" + "1010000001" + "1" * 42, 2)
    (registers,) = compute_sketches([np.array([min_hash, min_hash + 2**55], np.uint64)])
    assert registers[3] == 4 << 10 | 0b1010000001 and np.count_nonzero(registers) == 1


def test_jaccard_estimates_are_corrected_for_random_collisions():
    registers = compute_sketches(random_hashes(300, 3000))
    sizes = np.full(299, 3000)
    collisions = [
        np.count_nonzero(np.delete(registers, row, 0) == registers[row]) / 299
        for row in range(300)
    ]
    assert np.mean(collisions) == pytest.approx(
        expected_collisions(3000, sizes)[0], rel=0.1
    )
    estimates = [
        estimate_jaccard(registers[row], 3000, np.delete(registers, row, 0), sizes)[0]
        for row in range(300)
    ]
    assert abs(np.mean(estimates)) < 0.1 * np.mean(collisions) / 256


@pytest.mark.parametrize("union", [5, 10, 50, 300, 2000])
def test_pairs_at_threshold_share_lsh_band_and_have_accurate_estimates(union):
    hashes = random_hashes(1000, union)
    supersets = compute_sketches(hashes)
    subsets = compute_sketches(hashes[:, : union * 4 // 5])
    assert (
        (band_keys(supersets, band_size(80)) == band_keys(subsets, band_size(80)))
        .any(axis=1)
        .all()
    )
    estimates = [
        estimate_jaccard(a, union, b[None], np.array([union * 0.8]))[0]
        for a, b in zip(supersets, subsets)
    ]
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.005) and np.std(estimates) < 0.03
    )


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 1)
    rng = random.Random(0)
    path = rng.sample(range(-300, 0), 300)
    edges = [
        *zip(path, path[1:]),
        *((3000, leaf) for leaf in range(2000, 2400)),
        (7, 7),
    ]
    edges += [(rng.randrange(1000), rng.randrange(1000)) for _ in range(600)]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(small_frame(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        result_df,
        [
            (node, component)
            for node, component in expected.items()
            if node != component
        ],
    )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_groups_match_brute_force(spark, hard_texts, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(similar_sets, "MAX_BLOCK_SHINGLES", 3000)
        monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    groups_df = group_near_duplicates(
        table(spark, hard_texts.items()), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(groups_df, plain.near_duplicate_rows(hard_texts, 2))


def test_templated_text_groups_match_brute_force(spark):
    texts = dict(enumerate(make_templated_texts(600, n_words=60)))
    expected = plain.near_duplicate_rows(texts, 2)
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 300
    assert_same_rows(
        group_near_duplicates(
            table(spark, texts.items()), SimilarityConfig(shingle_words=2)
        ),
        expected,
    )


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (8, f"{prose(40_000, seed=1)} more"),
        (9, "ONE"),
        (9, "A lesser text"),
        (10, None),
    ]
    texts = {doc_id: text for doc_id, text in rows[::-1] if doc_id is not None}
    documents_df = table(spark, rows)
    assert_same_rows(
        group_near_duplicates(documents_df), plain.near_duplicate_rows(texts, 5)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df,
        documents_df.where("doc_id IS NULL OR doc_id NOT IN (5, 8, 9)").distinct(),
    )


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
