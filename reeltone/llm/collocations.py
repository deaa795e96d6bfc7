"""Find each language's most cohesive phrases using best-first branch and bound.

A split divides a phrase with count a into two parts with counts l and r, and scores 2a / (l + r) in
millionths. A phrase's score is the minimum over its splits. A phrase's count never exceeds that of its
prefix or suffix, so with p the count of a prefix and w that of its first word, 2p / (w + p) is an
upper bound on the score of any phrase that starts with that prefix.

The search starts from the frequent bigrams. Each wave takes the open phrases with the highest bounds and
counts their one-word extensions on either side in a single scan. This also determines whether a longer
phrase absorbs (subsumes) them. The search ends when no open phrase's bound reaches its language's
top-k cutoff score among the closed phrases, so all ties at the cutoff are known.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from reeltone.llm.phrase_counts import Bitmap, count_extensions, count_words_and_pairs
from reeltone.llm.tables import SideTable, sanitise_utf8
from reeltone.storage import materialize

UNKNOWN_LANGUAGE = "und"
# Frontier growth factor: wave n expands ``top * WAVE_GROWTH**n`` phrases per language, starting at n = 1.
WAVE_GROWTH = 16

_KEY = ["lang", "phrase"]
# Phrases are first ranked within this many hash partitions, since any number of them may tie at the cutoff.
_RANKING_PARTITIONS = 256


@dataclass(frozen=True)
class CollocationConfig:
    """Search settings. Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer one contains it and has at least ``absorbing_percent`` of its count.
    """

    top: int = 2000
    min_count: int = 30
    max_words: int = 4
    absorbing_percent: int = 80


def mine_collocations(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return ``lang, rank, phrase, a, l, r, n, score`` for the ``top`` phrases of each language, with exact counts.

    ``l`` and ``r`` come from the lowest-scoring split (the first on ties), and ``n`` is the language's word count.
    Score ties are broken by descending ``a``, then by phrase in byte order. A null ``lang`` becomes
    ``UNKNOWN_LANGUAGE`` and a null text is treated as empty. Texts are never truncated, duplicate rows
    are each counted, other columns are ignored, and a language without candidates has no rows.
    """
    texts = (
        documents.select("lang", "text")
        .fillna(UNKNOWN_LANGUAGE, "lang")
        .select(sanitise_utf8("lang"), sanitise_utf8("text"))
    )
    words, bigrams = count_words_and_pairs(texts, max(config.min_count, 1))
    known = _merge_new_phrases(words, bigrams, config)
    frequent_bigrams = Bitmap.of(bigrams)
    is_open = col("bound").isNotNull() & ~col("is_closed")
    is_eligible = col("score").isNotNull() & col("is_closed") & ~col("is_absorbed")
    for wave in itertools.count(1):
        score_thresholds = _get_thresholds_at_rank(
            known.where(is_eligible), "score", config.top
        )
        bound_thresholds = _get_thresholds_at_rank(
            known.where(is_open), "bound", config.top * WAVE_GROWTH**wave
        )
        frontier = SideTable.of(
            _include_subphrases(
                _filter_by_thresholds(
                    known.where(is_open),
                    "bound",
                    score_thresholds.union(bound_thresholds),
                )
            )
        )
        if not frontier.n_rows:
            return _rank_phrases(
                _filter_by_thresholds(
                    known.where(is_eligible), "score", score_thresholds
                ),
                words,
                config.top,
            )
        updated = known.unionByName(
            frontier.frame.withColumn("is_closed", lit(True)), allowMissingColumns=True
        )
        known = _merge_new_phrases(
            updated,
            count_extensions(
                texts, frontier, frequent_bigrams, config.max_words, config.min_count
            ),
            config,
        )


def cohesion_score(count: Column, left: Column, right: Column) -> Column:
    """Compute 2 * count / (left + right) in integer millionths, exact for all 64-bit counts."""
    return call_function(
        "div", _to_decimal(count) * 2_000_000, _to_decimal(left) + _to_decimal(right)
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20, 0)")


def _merge_new_phrases(
    known: DataFrame, new_phrases: SideTable, config: CollocationConfig
) -> DataFrame:
    """Compute scores and bounds for ``new_phrases``, flag absorbed subphrases, merge into ``known`` and materialize."""
    counts = (
        known.where(col("count").isNotNull())
        .select(new_phrases.frame.columns)
        .union(new_phrases.frame)
        .distinct()
    )
    parts = SideTable.of(counts.toDF("lang", "part", "uses")).join_to(
        _explode_splits(new_phrases.frame), ["lang", "part"], uses="uses"
    )
    side_counts = (
        F.max(when(col("side") == side, col("uses"))).alias(side) for side in "lr"
    )
    splits = parts.repartition(*_KEY).groupBy(*_KEY, "count", "k").agg(*side_counts)
    count = col("count")
    scored = splits.groupBy(*_KEY, "count").agg(
        F.min(
            struct(
                cohesion_score(count, col("l"), col("r")).alias("score"), "k", "l", "r"
            )
        ).alias("worst"),
        cohesion_score(count, F.max("l"), count).alias("bound"),
        (F.max("k") + 1 >= config.max_words).alias("is_closed"),
    )
    absorbed = parts.where(
        _to_decimal(count) * 100 >= _to_decimal(col("uses")) * config.absorbing_percent
    )
    for updates in (
        scored.select(
            *_KEY, "count", "worst.score", "worst.l", "worst.r", "bound", "is_closed"
        ),
        absorbed.selectExpr("lang", "part AS phrase", "true AS is_absorbed"),
    ):
        known = known.unionByName(updates, allowMissingColumns=True)
    merged = known.groupBy(*_KEY).agg(
        *(F.max(name).alias(name) for name in known.columns if name not in _KEY)
    )
    return materialize(merged.fillna(False))


def _explode_splits(phrases: DataFrame) -> DataFrame:
    """Return two rows for each split after ``k`` words, with the ``part`` on each ``side`` (l or r)."""
    with_word_count = phrases.selectExpr("*", "size(split(phrase, ' ')) AS n_words")
    stack_expr = "stack(2, 'l', substring_index(phrase, ' ', k), 'r', substring_index(phrase, ' ', k - n_words))"
    splits = with_word_count.selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
    return splits.selectExpr(*phrases.columns, "k", f"{stack_expr} AS (side, part)")


def _include_subphrases(phrases: DataFrame) -> DataFrame:
    """Add all subphrases of two or more words, whose extensions are needed to score the phrases' own extensions."""
    return (
        phrases.selectExpr("lang", "split(phrase, ' ') AS words")
        .selectExpr("*", "explode(sequence(2, size(words))) AS n_words")
        .selectExpr("*", "explode(sequence(1, size(words) - n_words + 1)) AS start")
        .selectExpr("lang", "array_join(slice(words, start, n_words), ' ') AS phrase")
        .distinct()
    )


def _get_thresholds_at_rank(phrases: DataFrame, value_col: str, rank: int) -> DataFrame:
    """Return the ``rank``-th highest value (in millionths) as ``floor``, for each language with enough phrases."""
    running_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc(value_col))
    )
    candidates = (
        phrases.groupBy("lang", value_col)
        .count()
        .withColumn("so_far", running_count)
        .where(col("so_far") >= rank)
    )
    return candidates.groupBy("lang").agg(
        F.max(value_col).alias("floor"), F.max("so_far").alias("n_phrases")
    )


def _filter_by_thresholds(
    phrases: DataFrame, value_col: str, thresholds: DataFrame
) -> DataFrame:
    """Keep the phrases whose value meets every threshold for their language."""
    max_thresholds = SideTable.of(
        thresholds.groupBy("lang").agg(
            *(F.max(name).alias(name) for name in ("floor", "n_phrases"))
        )
    )
    with_threshold = max_thresholds.join_to(phrases, ["lang"], "left", uses="n_phrases")
    return with_threshold.where(col(value_col) >= coalesce("floor", lit(0)))


def _rank_phrases(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    for keys in (["lang", pmod(F.hash("phrase"), _RANKING_PARTITIONS)], ["lang"]):
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("score"), desc("count"), "phrase")
        )
        phrases = phrases.withColumn("rank", rank.cast("bigint")).where(
            col("rank") <= top
        )
    totals = words.where("phrase = ''").selectExpr("lang", "count AS n")
    return phrases.join(totals, "lang").selectExpr(
        "lang", "rank", "phrase", "count AS a", "l", "r", "n", "score"
    )
