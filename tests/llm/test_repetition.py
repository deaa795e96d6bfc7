"""Tests that repetition metrics match their definitions and quality rules retain good documents."""

import pandas as pd
from reeltone.llm.repetition import QualityRules, drop_low_quality, evaluate_quality
from tests.llm import plain
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    make_random_texts,
    get_query_plan,
    prose,
    table,
)
from tests.support.tables import assert_same_rows

NGRAM_LENGTHS = sorted(QualityRules().max_ngram_coverage)
COLUMNS = [
    *(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "dup_line_chars",
        "n_repeat_words",
        "base_failed",
    ),
    *(f"dup_{n}gram_chars" for n in NGRAM_LENGTHS),
]


def expected_metrics(doc_id, text):
    words = plain.split_words(text)
    lines = [line for line in (text or "").split("\n") if plain.split_words(line)]
    dup_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    n_repeat_words = len(plain.find_repeated_positions(words, 5))
    return (
        *(
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(map((text or "").count, "#*$%&|<>")),
        ),
        *(
            len(dup_lines),
            sum(map(len, dup_lines)),
            n_repeat_words,
            len(words) < 10 or 5 * n_repeat_words > len(words),
        ),
        *(
            sum(len(words[i]) for i in plain.find_repeated_positions(words, n))
            for n in NGRAM_LENGTHS
        ),
    )


def test_metrics_match_brute_force_on_edge_cases_and_repetitive_texts(spark):
    fragments = [
        "a ",
        "a ",
        "bé ",
        "a b a b a ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "#|",
        "c\n",
        "\x1c",
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(make_random_texts(fragments, 3000, longest=30), 100),
    ]
    assert_same_rows(
        evaluate_quality(table(spark, rows)).select(COLUMNS),
        [expected_metrics(*row) for row in rows],
    )


def test_each_rule_rejects_documents_that_pass_base_rules(spark):
    texts = {
        "clean": prose(100),
        "lines": "\n".join(
            f"{prose(2, seed)}\nSubscribe_to_our_newsletter" for seed in range(20)
        ),
        "3-grams": " ".join(f"{number} cheap watches online" for number in range(30)),
        "symbols": prose(40).replace(" ", " | "),
    }
    results = (
        evaluate_quality(table(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.broken_rules for row in results] == [
        [],
        ["lines"],
        ["3-grams"],
        ["symbols"],
    ]
    assert [row.kept for row in results] == [True, False, False, False]


def test_filter_returns_passing_rows_unchanged_without_shuffle(spark, capsys):
    documents = table(spark, EDGE_CASE_DOCUMENTS)
    filtered = drop_low_quality(documents)
    assert filtered.columns == documents.columns
    assert_same_rows(
        filtered, documents.where("doc_id IS NULL OR doc_id > 3 AND doc_id <> 7")
    )
    plan = get_query_plan(filtered, capsys)
    assert "Exchange" not in plan and plan.count("repetition(") == 1


def test_empty_table(spark):
    assert (
        evaluate_quality(table(spark, [])).collect()
        == drop_low_quality(table(spark, [])).collect()
        == []
    )
