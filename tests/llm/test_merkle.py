"""Test that Merkle manifests match the reference implementation and that audits detect every change."""

import re

import pytest
from pyspark.sql.functions import lit, replace
from reeltone.llm import merkle, tables
from reeltone.llm.merkle import (
    FIELDS,
    audit_copy,
    build_manifest,
    verify_proofs,
    leaf_digest,
    proof_digest,
)
from tests.llm.plain import sha256
from tests.llm.plain_merkle import compute_root_from_proof, leaf_of, manifest_of
from tests.llm.rows import EDGE_CASE_DOCUMENTS, get_query_plan, table
from tests.support.tables import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)
# Sorted by UTF-8 bytes, which differs from UTF-16 code unit order.
SOURCES = [None, "", "-", "Z", "a", "￮", "😀"]
EDGE_CASE_ROWS = [
    (doc_id, source, source, doc_id, text)
    for doc_id, text in EDGE_CASE_DOCUMENTS
    for source in SOURCES
]


def expected_manifest(rows):
    return [(*row[:2], leaf_of(row), *rest) for row, *rest in manifest_of(rows)]


def collect_manifest_rows(manifest_df):
    return [(*row[:-1], list(map(tuple, row.proof))) for row in manifest_df.collect()]


def make_source_rows(sizes):
    return [
        (7 * i - 20, f"s{source_id}", "en", 1, "x")
        for source_id, size in enumerate(sizes)
        for i in range(size)
    ]


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (4, "a", "en", 3, "another text under a used id")]
    assert_same_rows(
        collect_manifest_rows(build_manifest(table(spark, rows, DOCUMENTS_SCHEMA))),
        expected_manifest(rows),
    )


@pytest.mark.parametrize(
    ("block_levels", "sizes"),
    [
        (3, [1]),
        (3, [1, 2, 15, 16, 17, 256, 257, 4096, 4097]),
        (1, [1, 16, 17, 256, 257, 300, *[1, 2] * 130]),
    ],
)
def test_manifest_matches_reference_across_tree_heights_and_block_counts(
    spark, monkeypatch, block_levels, sizes
):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 100)
    rows = make_source_rows(sizes)
    assert_same_rows(
        collect_manifest_rows(
            build_manifest(table(spark, rows[::-1], DOCUMENTS_SCHEMA))
        ),
        expected_manifest(rows),
    )


def test_empty_table_produces_empty_manifest(spark):
    assert (
        verify_proofs(
            build_manifest(table(spark, [], DOCUMENTS_SCHEMA)), "leaf"
        ).collect()
        == []
    )


def test_plan_shuffles_once_per_tier_and_joins_only_ranks(spark, capsys):
    plan = get_query_plan(
        build_manifest(table(spark, make_source_rows([40, 3]), DOCUMENTS_SCHEMA)),
        capsys,
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert sorted(re.findall(r"Left keys \[1\]: \[(\w+)", plan)) == [
        "_range",
        "_range",
        "tree",
    ]
    assert not re.search(r"Python|Arrow|text#|Left keys \[2\]", plan)


def test_proofs_verify_only_unmodified_leaves(spark):
    received_leaf = leaf_digest([*FIELDS[:-1], replace("text", lit("x"), lit("y"))])
    manifest_df = build_manifest(
        table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA),
        carried={"received": received_leaf},
    )
    expected = []
    for (*metadata, text), _, root, proof in manifest_of(EDGE_CASE_ROWS):
        computed_root = compute_root_from_proof(
            leaf_of([*metadata, text and text.replace("x", "y")]), proof
        )
        expected.append(
            (sha256("".join(map("".join, proof))), computed_root, computed_root == root)
        )
    assert {verified for *_, verified in expected} == {False, True}
    assert_same_rows(
        verify_proofs(manifest_df, "received").select(
            proof_digest(), "folded_root", "verified"
        ),
        expected,
    )


def test_audit_detects_modified_deleted_and_inserted_rows(spark):
    intact, duplicate, original, deleted = make_source_rows([4])
    manifest_df = build_manifest(
        table(
            spark, [intact, duplicate, duplicate, original, deleted], DOCUMENTS_SCHEMA
        )
    )
    # Deliberately corrupt the copy. The inserted row also gets a forged manifest entry.
    modified = (*original[:-1], "y")
    inserted = (99, "s0", "en", 1, "z")
    forged_df = manifest_df.limit(1).withColumns(
        {"doc_id": lit(99), "leaf": lit(leaf_of(inserted))}
    )
    copy_df = table(spark, [intact, duplicate, modified, inserted], DOCUMENTS_SCHEMA)
    statuses = {
        "intact": [intact, duplicate],
        "foreign": [modified, inserted],
        "missing": [duplicate, original, deleted],
    }
    expected = [
        (row[0], leaf_of(row), status)
        for status, rows in statuses.items()
        for row in rows
    ]
    assert_same_rows(
        audit_copy(copy_df, manifest_df.union(forged_df), manifest_df.first().root),
        expected,
    )
