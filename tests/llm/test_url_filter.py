"""Tests that URL verdicts match a brute-force evaluation of every rule."""

import random
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from reeltone.llm import tables, url_filter
from reeltone.llm.url_filter import evaluate_urls, create_rule_table
from tests.llm.rows import make_random_texts, table
from tests.support.tables import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string"


def expected_verdict_row(page_id, url, rules):
    host, path = (re.findall("://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.replace("A", "a")
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for verdict, suffix, prefix in rules
        if suffix and f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize(
    ("prefix_bytes", "broadcast_rows"), [(4, tables.BROADCAST_ROWS), (1, -1)]
)
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(
    spark, monkeypatch, prefix_bytes, broadcast_rows
):
    monkeypatch.setattr(url_filter, "HASH_PREFIX_BYTES", prefix_bytes)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    hosts = make_random_texts(["a", "b", ".", ".", "É"], 300, 5)
    paths = make_random_texts(["/", "/", "x", "é", "\n"], 300, 5)
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(400)
    ]
    url_suffixes = ["", "", "?q=://b/", "#/x"]
    urls = [
        "".join(map(rng.choice, (["x://", "x://A."], hosts, paths, url_suffixes)))
        for _ in range(3000)
    ]
    rows = [
        *enumerate(
            [*urls, None, "", "a.b/x", "://", f"x://{'a.' * 20_000}b{'/x' * 20_000}"]
        ),
        (None, "x://a/"),
    ]
    rows += rows[:5]
    result = evaluate_urls(
        table(spark, rows, PAGES_SCHEMA), create_rule_table(spark, rules)
    )
    assert_same_rows(result, [expected_verdict_row(*row, rules) for row in rows])
