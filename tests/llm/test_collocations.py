"""Test that collocation mining matches brute force while counting only a fraction of the phrases."""

import random
import re
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from reeltone.llm import collocations, phrase_counts, tables
from reeltone.llm.collocations import (
    CollocationConfig,
    cohesion_score,
    mine_collocations,
)
from reeltone.llm.slot_counts import find_frequent_slots
from tests.llm.rows import EDGE_CASE_DOCUMENTS, make_random_texts, table
from tests.support.tables import assert_same_rows

TEXTS_SCHEMA = "lang string, text string"


def extract_ngrams(words, max_n):
    return [
        tuple(words[start : start + n])
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    ]


def brute_force_collocations(rows, config):
    counts, result = {}, []
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            phrases = extract_ngrams(re.findall("[^ \t]+", segment), config.max_words)
            counts.setdefault("und" if lang is None else lang, Counter()).update(
                phrases
            )
    for lang, freq in counts.items():
        total_words, scored = (
            sum(count for words, count in freq.items() if len(words) == 1),
            [],
        )
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= config.min_count
        }
        subphrases = (
            (part, words)
            for words in candidates
            for part in extract_ngrams(words, len(words) - 1)
        )
        subsumed = {
            part
            for part, phrase in subphrases
            if 100 * freq[phrase] >= config.absorbing_percent * freq[part]
        }
        for words in candidates - subsumed:
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (2_000_000 * freq[words] // (left + right), k, left, right)
                for k, left, right in splits
            )
            scored.append(
                (" ".join(words), freq[words], *split_counts, total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return result


@pytest.fixture(scope="module")
def idiomatic():
    """Return synthetic texts with common words, overlapping idioms built from them, and many top-scoring tied bigrams."""
    rng = random.Random(0)
    words = [f"w{i}" for i in range(150)]
    idioms = [" ".join(rng.sample(words[20:], rng.randint(2, 6))) for _ in range(40)]
    weights = [1 / rank for rank in range(1, 151)] + [0.02] * len(idioms)
    texts = (" ".join(rng.choices(words + idioms, weights, k=60)) for _ in range(500))
    ties = [("xx", f"p{i} q{i}") for i in range(40)] * 5
    return [(rng.choice(["en", "en", "de", None]), text) for text in texts] + ties


@pytest.mark.parametrize(
    "search",
    [
        CollocationConfig(12, 4),
        CollocationConfig(25, 3, max_words=6, absorbing_percent=60),
    ],
)
def test_small_expansion_batches_return_exact_top_k(
    spark, idiomatic, monkeypatch, search
):
    monkeypatch.setattr(collocations, "WAVE_GROWTH", 2)
    with patch.object(
        collocations, "count_extensions", side_effect=phrase_counts.count_extensions
    ) as expand_spy:
        assert_same_rows(
            mine_collocations(table(spark, idiomatic, TEXTS_SCHEMA), search),
            brute_force_collocations(idiomatic, search),
        )
    n_expanded = sum(call.args[1].n_rows for call in expand_spy.call_args_list)
    n_candidates = len(
        brute_force_collocations(
            idiomatic, replace(search, top=10**6, absorbing_percent=101)
        )
    )
    assert expand_spy.call_count > 2 and n_expanded < n_candidates / 2


def test_bitmap_collisions_and_shuffle_joins_do_not_change_results(
    spark, idiomatic, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "MAX_BITMAP_POWER", 9)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    config = CollocationConfig(5, 4)
    assert_same_rows(
        mine_collocations(table(spark, idiomatic, TEXTS_SCHEMA), config),
        brute_force_collocations(idiomatic, config),
    )


def test_counts_are_merged_by_text_across_per_batch_vocabularies(
    spark, idiomatic, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [(lang or "und", text) for lang, text in idiomatic] + [("en", "")] * 40
    unigrams, bigrams = phrase_counts.count_words_and_pairs(
        table(spark, rows, TEXTS_SCHEMA), 4
    )
    counts = Counter(
        (lang, " ".join(ngram))
        for lang, text in rows
        for ngram in extract_ngrams(text.split(), 2)
    )
    counts.update((lang, "") for lang, text in rows for _ in text.split())
    assert_same_rows(
        unigrams.union(bigrams.frame),
        [(*key, count) for key, count in counts.items() if count >= 4],
    )


@pytest.mark.parametrize("min_count", [3, 300])
def test_finds_frequent_slots_across_pages_with_skewed_data(spark, min_count):
    slots = np.random.default_rng(0).zipf(1.5, 20_000) % 400 * (2**32 + 30_001)
    slots_df = table(spark, [(slot,) for slot in slots.tolist()], "slot bigint")
    result_df = find_frequent_slots(
        slots_df,
        lambda batches: (np.array(batch["slot"]) for batch in batches),
        min_count,
    )
    assert_same_rows(
        result_df,
        [
            (slot,)
            for slot, count in Counter(slots.tolist()).items()
            if count >= min_count
        ],
    )


def test_edge_case_rows(spark):
    fragments = [
        "A",
        "a ",
        "É ",
        "é\t",
        "￮ ",
        "😀 ",
        " ",
        "\x00",
        " ",
        *".,;:!?\n\x0b\x0c\r",
    ]
    texts = [
        *(text for _, text in EDGE_CASE_DOCUMENTS),
        *make_random_texts(fragments, 900, longest=30),
        "la " * 50_000,
    ]
    rows = [(lang, text) for text in texts for lang in (None, "und", "")]
    config = CollocationConfig(60, 3)
    assert_same_rows(
        mine_collocations(table(spark, rows, TEXTS_SCHEMA), config),
        brute_force_collocations(rows, config),
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", "alone. " * 40)]]
)
def test_returns_no_rows_without_candidates(spark, rows):
    assert mine_collocations(table(spark, rows, TEXTS_SCHEMA)).collect() == []


def test_cohesion_score_avoids_int64_overflow(spark):
    counts = [
        (2**62 - 1, 2**62, 2**62),
        (2**63 - 1,) * 3,
        (10**13, 3 * 10**13 + 1, 10**13),
        (30, 2**63 - 1, 30),
    ]
    scores_df = table(spark, counts, "a bigint, l bigint, r bigint").select(
        cohesion_score(*map(col, "alr"))
    )
    assert_same_rows(
        scores_df,
        [(2_000_000 * count // (left + right),) for count, left, right in counts],
    )
