"""Synthetic test data and edge-case rows."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltone.frames import small_frame

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row",
    "count",
    "ids",
    "start",
    "length",
    "shard",
    "blob",
    "place",
    "findings",
    "measures",
    "kept",
    "component",
    "host",
    "path",
    "rule",
    "score",
    "rank",
    "segment",
    "part",
    "key",
    "n_tokens",
    "n_shingles",
    "digest",
    "bucket",
    "first",
    "size",
    "tree",
    "item",
    "leaf",
    "node",
    "block",
    "proof",
    "root",
    "phrase",
    "label",
    "cell",
    "tokens",
)


def prose(n_words: int, seed: int = 0) -> str:
    """Generate a text of random words in which bigrams rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorsté", k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_random_texts(
    fragments: Sequence[str], count: int, longest: int = 14
) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_templated_texts(count: int, n_words: int = 180) -> list[str]:
    """Generate texts from a template with two variants of every third word: all similar, but few near-duplicates."""
    rng = random.Random(0)
    words = list(enumerate(prose(n_words).split()))
    return [
        " ".join(word + rng.choice("xy") * (i % 3 == 0) for i, word in words)
        for _ in range(count)
    ]


EDGE_CASE_DOCUMENTS = [
    (-5, None),
    (0, ""),
    (1, " \t\r\n"),
    (2, "one"),
    (3, "It's \u00a0naïve 😀 <|endoftext|> \x00\x1c ΣΑΣ 42\n\n"),
    (4, prose(40)),
    (4, prose(40)),
    (5, prose(40)),
    (6, prose(40_000, seed=1)),
    (7, "x" * 30_000),
    (None, prose(30, seed=2)),
    (2**62, prose(25, seed=3)),
]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return small_frame(spark, rows, schema).withColumns(
        {name: lit("extra") for name in CLASHING_NAMES}
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
