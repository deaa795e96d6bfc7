"""Readers for the manually curated lexicons: stop words, emoticons and rated movie titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from reeltone.frames import as_tuples, collect_or_raise
from reeltone.sources.tables import read_table

# Lists up to this length are compiled into column expressions.
MAX_LIST_ENTRIES = 50_000

# Movie titles that are too short to distinguish from ordinary text.
AMBIGUOUS_TITLES = ("M", "Up", "Ran")


def read_stop_words(spark: SparkSession, source: str) -> list[str]:
    rows = collect_or_raise(
        read_table(spark, source, "stop_words"), MAX_LIST_ENTRIES, "stop words"
    )
    return sorted(set(rows["word"].to_pylist()))


def read_emoticons(spark: SparkSession, source: str) -> DataFrame:
    """Read the distinct ``category, symbol`` pairs, excluding empty symbols."""
    return read_table(spark, source, "emoticons").where(col("symbol") != "").distinct()


def read_symbols_by_category(spark: SparkSession, source: str) -> dict[str, list[str]]:
    """Map each emoticon category to its distinct symbols, with both sorted by code point."""
    symbols: dict[str, set[str]] = {}
    rows = collect_or_raise(
        read_table(spark, source, "emoticons"), MAX_LIST_ENTRIES, "emoticons"
    )
    for category, symbol in as_tuples(rows):
        symbols.setdefault(category, set()).add(symbol)
    return {category: sorted(symbols[category] - {""}) for category in sorted(symbols)}


def read_movies(spark: SparkSession, source: str) -> DataFrame:
    """Read ``title, rating`` for unambiguous titles, deduplicated by keeping the last list entry per title."""
    return (
        read_table(spark, source, "movies")
        .where(~col("title").isin("", *AMBIGUOUS_TITLES))
        .groupBy("title")
        .agg(max_by("rating", "list_pos").alias("rating"))
    )
