"""Text preprocessing jobs. Each stage returns its own table with one row per input review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, split

from reeltone.functions import casual, cleaning
from reeltone.functions import text as T
from reeltone.functions.stemming import porter2_stems, porter_stems
from reeltone.registry import job
from reeltone.sources.lexicons import read_stop_words, read_symbols_by_category
from reeltone.sources.reviews import read_reviews


@job
def strip_markup(spark: SparkSession, source: str) -> DataFrame:
    """Strip HTML comments, scripts and tags from each review and decode entities.

    Reviews come from web pages, and tag names would otherwise count as words. Emoticons such as ``<3``
    are preserved.
    """
    return read_reviews(spark, source).select(
        "review_id", T.visible_text(col("text")).alias("text")
    )


@job
def normalise_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Strip markup, lowercase the text and expand contractions; this is the input to all TF-IDF jobs.

    Expanding "n't" to "not" lets phrases such as "not good" be counted regardless of spelling.
    """
    return read_reviews(spark, source).select(
        "review_id", T.normalised(col("text")).alias("text")
    )


@job
def clean_reviews_fully(spark: SparkSession, source: str) -> DataFrame:
    """The normalised text without punctuation and stop words, both as it is and stemmed.

    This is the most thorough preparation, and gives the smallest vocabulary.
    """
    words = cleaning.content_words(col("text"), read_stop_words(spark, source))
    return (
        read_reviews(spark, source)
        .withColumn("words", words)
        .select(
            "review_id",
            T.joined(col("words")).alias("plain_text"),
            porter_stems(T.joined(col("words"))).alias("stemmed_text"),
            size("words").alias("n_words"),
        )
    )


@job
def clean_for_word_graphs(spark: SparkSession, source: str) -> DataFrame:
    """Return the input text of the joint and separate TW-IDF jobs; only the latter drops ``<br />``.

    Stop words are removed first so that they neither become graph hubs nor separate co-occurring words.
    """
    text = col("text")
    stop_words = read_stop_words(spark, source)
    return read_reviews(spark, source).select(
        "review_id",
        T.joined(cleaning.graph_words(text, stop_words)).alias("joint_text"),
        T.joined(cleaning.graph_words(T.replace_br_tags(text), stop_words)).alias(
            "separate_text"
        ),
    )


@job
def letters_only_words(spark: SparkSession, source: str) -> DataFrame:
    """Extract the visible text's lowercase ASCII words, with and without stop words, and Porter2 stems.

    ``blend_from_text`` trains on the stems.
    """
    words = col("words")
    return (
        read_reviews(spark, source)
        .withColumn("words", T.letters_only(T.visible_text(col("text"))))
        .select(
            "review_id",
            "words",
            T.joined(
                T.without(split(words, " "), read_stop_words(spark, source))
            ).alias("content_words"),
            porter2_stems(words).alias("stems"),
        )
    )


@job
def casual_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Tokenise each review, count its ellipses and list its emoticon categories.

    Emoticons and ellipses carry sentiment and are kept intact; a standard tokeniser would split them.
    """
    symbols = read_symbols_by_category(spark, source)
    tokens = col("tokens")
    return (
        read_reviews(spark, source)
        .withColumn("tokens", casual.tokenise(col("text"), symbols))
        .select(
            "review_id",
            "tokens",
            casual.ellipsis_count(tokens).alias("susp"),
            casual.emoticon_categories(tokens, symbols).alias("categories"),
        )
    )
