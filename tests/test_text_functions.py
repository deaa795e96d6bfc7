"""Fuzz the regex-based text functions against reference implementations using random mixes of edge-case fragments."""

import random
import time

import pytest
import regex
from pyspark.sql.functions import col

from reeltone.frames import small_frame
from reeltone.functions import casual, cleaning, grades
from reeltone.functions import text as T
from tests.support import plain_text as plain
from tests.support.tables import assert_same_rows

MARKUP_FRAGMENTS = "<|>|/|!|-|<!--|-->|<script|</script>|<STYLE|</style>|a|3| |\n|&|amp;|lt;|&#39;|n|t|ſ".split(
    "|"
)
ELEMENT_FRAGMENTS = (
    "<script|</script>|</script|<style|</style>|</style|>|<scr|ipt|x".split("|")
)
GRADE_FRAGMENTS = (
    "/|/|/10|10|ten|on|over| | | |\u00a0|.|,|8|5|-|+|x|Two|height|e|٣".split("|")
)
CASUAL_FRAGMENTS = ": - ) ) D X . ... ' _ a a é \u0301 😀 \n \u3000".split(" ") + [" "]
SPACES = " | |\t|\n|\r|\x85|\x1c|\u00a0|\u2028|\ufeff|a|the|n't|ies|,|Σ".split("|")
SYMBOLS = {"happy": [":)", ":-)", ":-))", ": )", " )"], "laughing": ["XD", "😀", ".."]}
ALL_SYMBOLS = [symbol for symbols in SYMBOLS.values() for symbol in symbols]

CASES = {
    "visible text": (MARKUP_FRAGMENTS, T.visible_text, plain.visible),
    "scripts and styles": (ELEMENT_FRAGMENTS, T.visible_text, plain.visible),
    "normalised text": (MARKUP_FRAGMENTS, T.normalised, plain.normalised),
    "grade mentions": (GRADE_FRAGMENTS, grades.mentions, plain.grade_mentions),
    "grade": (
        GRADE_FRAGMENTS,
        lambda text: grades.reconcile_grades(grades.mentions(text)),
        plain.grade,
    ),
    "casual tokens": (
        CASUAL_FRAGMENTS,
        lambda text: casual.tokenise(text, SYMBOLS),
        lambda text: plain.casual_tokens(text, ALL_SYMBOLS),
    ),
    "blank-separated tokens": (
        SPACES,
        T.blank_separated,
        lambda text: regex.sub(
            r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text
        ).split(" "),
    ),
    "graph words": (
        SPACES,
        lambda text: cleaning.graph_words(text, ["the"]),
        lambda text: plain.graph_words(text, ["the"]),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_spark_expression_matches_reference_implementation(spark, case):
    fragments, spark_fn, reference_fn = CASES[case]
    rng = random.Random(0)
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    }
    actual_df = small_frame(spark, zip(texts), "text string").select(
        "text", spark_fn(col("text")).alias("result")
    )
    assert_same_rows(actual_df, [(text, reference_fn(text)) for text in texts])


@pytest.mark.parametrize(
    ("fragment", "visible"),
    [
        ("<script <style ", "<script <style "),
        ("<script <style></style>", "<script "),
        ("<style <script</script>", "<style "),
    ],
)
def test_large_unclosed_markup_is_processed_within_time_limit(spark, fragment, visible):
    start_time = time.monotonic()
    df = small_frame(spark, [(fragment * 70_000,)], "text string")
    assert df.select(T.visible_text(col("text"))).first()[0] == visible * 70_000
    assert time.monotonic() - start_time < 30


def test_parses_numeric_values_from_grade_mentions(spark):
    expected = {
        "7.5": 7.5,
        "+9.": 9.0,
        "~8.5": 8.5,
        "rated:7,5": 7.5,
        "1b2": 2.0,
        "a.5": 5.0,
        "8,5": None,
        "TWO": 2.0,
        "height": 8.0,
        "good": None,
        "nan": None,
        "1e3": 3.0,
    }
    mentions_df = small_frame(spark, zip(expected), "mention string")
    assert (
        dict(mentions_df.select("mention", grades.value(col("mention"))).collect())
        == expected
    )
