"""Jobs that extract hand-crafted features (cues), individually and as feature blocks for the matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, posexplode, size

from reeltone.functions import grades
from reeltone.operators import cues
from reeltone.registry import job
from reeltone.schema import COUNTED_CUES
from reeltone.sources.lexicons import (
    read_emoticons,
    read_movies,
    read_symbols_by_category,
)
from reeltone.sources.outputs import open_output
from reeltone.sources.reviews import read_corpus, read_reviews


def with_cue_block(reviews: DataFrame, source: str) -> DataFrame:
    """Replace ``text`` with the 27 cues, using the emoticon and movie lexicons in ``source``."""
    spark = reviews.sparkSession
    return cues.tfidf_cues(
        reviews, read_emoticons(spark, source), read_movies(spark, source)
    )


@job
def punctuation_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the exclamation marks, question marks, characters, words and ellipses in the raw text.

    Cleaning removes these sentiment signals, so they are counted beforehand.
    """
    cue_counts = read_reviews(spark, source).withColumns(cues.counted_cues(col("text")))
    return cue_counts.select("review_id", *COUNTED_CUES)


@job
def emoticon_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count emoticons per review and category, and flag whether any appears as a standalone token.

    Counts include substring matches inside words and other symbols; the flag marks unambiguous matches.
    """
    return cues.count_emoticons(
        read_reviews(spark, source), read_emoticons(spark, source)
    )


@job
def grade_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Extract the text preceding each "/10" or "over ten", numbered from 1 within each review.

    These are the inputs to ``review_grades``, including false positives such as dates.
    """
    exploded = posexplode(grades.mentions(col("text"))).alias("place", "mention")
    mentions = read_reviews(spark, source).select("review_id", exploded)
    return mentions.select(
        "review_id", (col("place") + 1).alias("mention_no"), "mention"
    )


@job
def review_grades(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each review's grade mentions to a single grade and flag whether it is high or low.

    Few reviews give a grade, but it is the most direct cue. Ambiguous or conflicting mentions yield no grade.
    """
    graded = cues.with_grade(read_reviews(spark, source))
    return graded.select("review_id", "mentions", "grade", "good_grade", "bad_grade")


@job
def movie_mentions(spark: SparkSession, source: str) -> DataFrame:
    """List the rated movies whose titles appear in each review.

    The movies a reviewer chooses for comparison are a sentiment signal. Titles are matched
    literally.
    """
    mentions = cues.with_movies(read_reviews(spark, source), read_movies(spark, source))
    return mentions.select("review_id", inline_outer("movies")).where(
        col("title").isNotNull()
    )


@job
def movie_flags(spark: SparkSession, source: str) -> DataFrame:
    """Count the movies each review mentions and flag whether any has a high or low rating.

    The two flags represent ``movie_mentions`` in the cue block.
    """
    mentions = cues.with_movies(read_reviews(spark, source), read_movies(spark, source))
    return mentions.select(
        "review_id", size("movies").alias("n_titles"), "good_movie", "bad_movie"
    )


@job
def cue_block(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Compute the 27 cues used with the TF-IDF matrix for every review in the corpus.

    They capture what a bag of words loses: punctuation, length, emoticons, movie mentions and grades.
    Writes ``cues``.
    """
    out = open_output(spark, source, output, "cue_block")
    return out.table(
        "cues",
        with_cue_block(read_corpus(spark, source).select("review_id", "text"), source),
    )


@job
def cue_block_for_graphs(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 25 cues used with the TW-IDF matrices for every review in the corpus.

    Unlike ``cue_block``, this needs no movie lexicon and counts emoticons only as standalone tokens.
    """
    reviews = read_corpus(spark, source).select("review_id", "text")
    return cues.graph_cues(reviews, read_symbols_by_category(spark, source))
