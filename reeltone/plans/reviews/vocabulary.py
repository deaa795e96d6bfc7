"""Jobs that compute exact vocabularies and approximate n-gram statistics for the corpus."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    lower,
    size,
    split,
    when,
)

from reeltone.frames import small_frame
from reeltone.functions import text as T
from reeltone.functions.cleaning import raw_tokens
from reeltone.functions.stemming import porter_stems
from reeltone.operators import sketches, word_graph
from reeltone.operators.ordering import number_rows
from reeltone.operators.tfidf import VocabularyLimits, fit_vocabulary
from reeltone.registry import job
from reeltone.sources.outputs import open_output
from reeltone.sources.reviews import labelled, read_corpus
from reeltone.storage import materialize

COMMON_NGRAMS = VocabularyLimits(
    max_terms=200_000, min_reviews=5, max_share=Fraction("0.85")
)


def _with_words(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("words", T.split_on_space_and_punctuation(lower("text")))


def _with_tokens(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("tokens", raw_tokens(col("text")))


@job
def word_vocabulary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a vocabulary with each word's ID, frequencies and the IDF used by TW-IDF.

    This IDF uses collection frequency rather than document frequency, so it is negative for the most
    frequent words. Writes ``vocabulary``.
    """
    out = open_output(spark, source, output, "word_vocabulary")
    corpus = read_corpus(spark, source)
    n_labelled = labelled(corpus).count()
    statistics = materialize(
        word_graph.word_statistics(_with_words(corpus), n_labelled)
    )
    indexed_df = number_rows(statistics, ["term"], "term_id")
    return out.table(
        "vocabulary", indexed_df.select("term", "term_id", "cf", "df", "idf")
    )


@job
def stem_vocabulary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every word with its Porter stem and occurrence count.

    Shows which words share a stem and maps stemmed features back to the original words. Writes
    ``stems``.
    """
    out = open_output(spark, source, output, "stem_vocabulary")
    words = read_corpus(spark, source).select(
        explode(T.split_on_space_and_punctuation(lower("text"))).alias("word")
    )
    counts = words.groupBy("word").agg(count("*").alias("occurrences"))
    return out.table(
        "stems",
        counts.select("word", porter_stems(col("word")).alias("stem"), "occurrences"),
    )


@job
def ngram_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Return the 200,000 most frequent 1- to 4-grams found in at least 5 reviews and at most 85% of reviews.

    Rarer n-grams have too few examples to learn from, and more common ones are not discriminative.
    """
    documents = materialize(_with_tokens(read_corpus(spark, source)).select("tokens"))
    vocabulary = fit_vocabulary(documents, COMMON_NGRAMS)
    return vocabulary.select(
        "term", size(split("term", " ")).alias("n_tokens"), "cf", "df", "idf"
    )


@job
def word_graph_edges(spark: SparkSession, source: str) -> DataFrame:
    """Return each review's graph-of-words edges with the smallest window size (2 to 5) that produces them.

    This lets a single table represent the graphs for all window sizes.
    """
    return word_graph.edges(_with_words(read_corpus(spark, source)))


@job
def word_centrality(spark: SparkSession, source: str, window: int = 4) -> DataFrame:
    """Compute each word's ``degree`` and normalised degree centrality in its review's graph of words.

    This is the component of a TW-IDF weight that does not depend on corpus statistics.
    """
    nodes = word_graph.degrees(
        _with_words(read_corpus(spark, source)).select("review_id", "words"), (window,)
    )
    degree = col(f"degree_{window}")
    centrality = word_graph.centrality(window)
    return nodes.select(
        "review_id", "term", degree.alias("degree"), centrality.alias("centrality")
    )


@job
def approx_ngram_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct 1- to 4-grams, to size a vocabulary before building it."""
    part = when(col("label").isNull(), "test").otherwise("labelled")
    sketches_by_part = sketches.ngram_sketches(
        _with_tokens(read_corpus(spark, source)).withColumn("part", part), "part"
    )
    sketches_by_corpus = sketches_by_part.withColumn(
        "corpus", explode(array("part", lit("all")))
    )
    all_keys_df = small_frame(
        spark,
        [
            (corpus, length)
            for corpus in ("labelled", "test", "all")
            for length in sketches.NGRAM_LENGTHS
        ],
        "corpus string, n_tokens int",
    )
    estimates = sketches.merge_sketches(sketches_by_corpus, "corpus", "n_tokens")
    return all_keys_df.join(estimates, ["corpus", "n_tokens"], "left").fillna(0)


@job
def approx_frequent_ngrams(spark: SparkSession, source: str) -> DataFrame:
    """Estimate counts for n-grams whose frequency exceeds 1 in 5,000 among n-grams of the same length.

    Previews ``ngram_vocabulary`` in a single scan with minimal shuffling.
    """
    return sketches.frequent_ngrams(_with_tokens(read_corpus(spark, source)))
