"""Exploratory analysis of cue distributions and their relationship to sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer

from reeltone.functions import casual
from reeltone.functions.text import replace_br_tags
from reeltone.operators import cues, exploration, sketches
from reeltone.registry import job
from reeltone.schema import COUNTED_CUES, GRADE_CUES, MOVIE_CUES
from reeltone.sources.lexicons import read_movies, read_symbols_by_category
from reeltone.sources.outputs import open_output
from reeltone.sources.reviews import LABELLED_FOLDERS, read_corpus, read_reviews
from reeltone.sources.tables import read_table
from reeltone.storage import materialize

EXPLORED_CUES = (*COUNTED_CUES, *GRADE_CUES, *MOVIE_CUES)
LENGTH_PERCENTS = (1, 25, 50, 75, 90, 99)


@job
def cue_exploration_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the labelled review count and positive rate for each value of nine cues.

    A cue is informative if the positive rate varies with its value. Writes ``report``, ``histograms`` of
    the five count-based cues, and ``emoticon_support``.
    """
    out = open_output(spark, source, output, "cue_exploration_report")
    symbols = read_symbols_by_category(spark, source)
    text = col("text")
    tokens = col("tokens")
    reviews = cues.with_movies(
        read_reviews(spark, source, LABELLED_FOLDERS), read_movies(spark, source)
    )
    features = materialize(
        cues.with_grade(reviews)
        .withColumn("tokens", casual.tokenise(text, symbols))
        .withColumns(
            cues.counted_cues(replace_br_tags(text))
            | {"susp": casual.ellipsis_count(tokens)}
        )
        .select(
            "label",
            *EXPLORED_CUES,
            casual.emoticon_categories(tokens, symbols).alias("categories")
        )
    )
    report, _ = out.tables(
        report=exploration.mean_label_by_value(features, EXPLORED_CUES),
        emoticon_support=exploration.category_support(features, list(symbols)),
    )
    out.table("histograms", exploration.histograms(report))
    return report


@job
def cue_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute equal-width histograms of the five count-based cues over the labelled matrix rows.

    They show the skew and outliers that a model trained on the cues must handle.
    """
    labelled = read_table(spark, source, "matrix_rows").where(col("label").isNotNull())
    return exploration.histograms(
        exploration.mean_label_by_value(labelled, COUNTED_CUES)
    )


@job
def emoticon_support(spark: SparkSession, source: str) -> DataFrame:
    """Compute the labelled review count and mean label for each emoticon category.

    A category's mean label is unreliable unless the category is marked ``frequent``.
    """
    symbols = read_symbols_by_category(spark, source)
    categories = casual.emoticon_categories(
        casual.tokenise(col("text"), symbols), symbols
    )
    labelled = read_reviews(spark, source, LABELLED_FOLDERS).withColumn(
        "categories", categories
    )
    return exploration.category_support(labelled, list(symbols))


@job
def movie_mention_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Return each movie's rating with the count and mean label of the labelled reviews that mention it.

    This tests the assumption behind the movie cues: mentioning a good movie correlates with a positive review.
    """
    movies = read_movies(spark, source)
    mentions = cues.with_movies(read_reviews(spark, source, LABELLED_FOLDERS), movies)
    return exploration.mean_label_by_entry(
        mentions.select("label", inline_outer("movies")), movies, "title"
    )


@job
def approx_length_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of review length, in characters and in words, for each folder.

    This is a quick check that both classes and the test set have similar length distributions.
    """
    cue_counts = read_corpus(spark, source).withColumns(cues.counted_cues(col("text")))
    lengths = cue_counts.unpivot("folder", ["n_chars", "wordcount"], "measure", "value")
    return sketches.quantiles(lengths, ["folder", "measure"], LENGTH_PERCENTS).select(
        "folder",
        "measure",
        "percent",
        col("n_rows").alias("reviews"),
        col("quantile").cast("bigint"),
    )
