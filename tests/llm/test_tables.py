"""Tests that side tables too large to broadcast join correctly and most unmatched rows bypass the shuffle."""

import pytest
from pyspark.sql.functions import col

from reeltone.llm import tables
from reeltone.llm.tables import SideTable
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def side(spark):
    return SideTable.of(
        spark.range(0, 3000, 10).select(
            col("id").alias("key"), (-col("id")).alias("value")
        )
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows whose join key has a narrower type than the side table's, with duplicates and two nulls."""
    return spark.range(2500).selectExpr(
        "cast(nullif(id % 2000, 20) AS int) AS key", "string(id) AS text"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("most_keys", [0, 1000])
def test_joins_are_exact_with_undersized_or_disabled_bloom_filter(
    side, rows, monkeypatch, how, most_keys
):
    for name, limit in {
        "BROADCAST_ROWS": -1,
        "SIEVE_WORDS": 10,
        "SIEVE_KEYS": most_keys,
    }.items():
        monkeypatch.setattr(tables, name, limit)
    assert_same_rows(
        side.join_to_texts(rows, ["key"], how),
        rows.join(side.frame, "key", how).toArrow(),
    )


@pytest.mark.parametrize(("n_words", "share_let_through"), [(10, 0.5), (100, 0.02)])
def test_bloom_filter_rejects_most_unmatched_rows(
    side, rows, monkeypatch, n_words, share_let_through
):
    monkeypatch.setattr(tables, "SIEVE_WORDS", n_words)
    unmatched = rows.where("key % 10 > 0")
    assert (
        side.sift(unmatched, ["key"])[0].count() < share_let_through * unmatched.count()
    )
