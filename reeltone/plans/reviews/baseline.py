"""The baseline classifier, whose only input is the review folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, explode

from reeltone.models.presence_bayes import PresenceBayes, count_tokens, distinct_tokens
from reeltone.operators.joins import join_lookup
from reeltone.operators.ordering import number_rows
from reeltone.registry import job
from reeltone.sources.outputs import open_output
from reeltone.sources.reviews import (
    TEST_FOLDER,
    labelled,
    read_corpus,
    review_file_stem,
    get_submission_sort_column,
)
from reeltone.storage import materialize


@job
def baseline_bayes_classify(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify every test review with naive Bayes on word presence.

    The model needs no cleaning or tuning and sets the baseline accuracy. Writes the model's
    ``token_counts``, the ``scores``, and the text file ``classifications`` with one tab-separated line
    of name and class per review.
    """
    out = open_output(spark, source, output, "baseline_bayes_classify")
    corpus = read_corpus(spark, source)
    counts = out.table("token_counts", count_tokens(labelled(corpus)))
    unlabelled = corpus.where(col("folder") == TEST_FOLDER)
    test_reviews = unlabelled.select(
        "review_id", "file_name", review_file_stem().alias("name"), "text"
    )
    scores = out.table(
        "scores", PresenceBayes.from_counts(counts).classify(test_reviews)
    )
    out.lines(
        "classifications",
        scores,
        concat_ws("\t", "name", "prediction"),
        get_submission_sort_column(spark, source),
    )
    return scores.drop("file_name")


@job
def word_presence_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the baseline's binary bag-of-words matrix, with one cell per distinct training token in a review.

    Writes the indexed ``vocabulary`` of the labelled reviews and the ``matrix``.
    """
    out = open_output(spark, source, output, "word_presence_matrix")
    tokens = read_corpus(spark, source).withColumn(
        "token", explode(distinct_tokens(col("text")))
    )
    counts = labelled(tokens).groupBy("token").agg(count("*").alias("reviews"))
    vocabulary = out.stage(
        "vocabulary", lambda: number_rows(materialize(counts), ["token"], "col_id")
    )
    cells = join_lookup(tokens, vocabulary, ["token"], ["col_id"], uses="reviews")
    return out.table("matrix", cells.select("review_id", "label", "col_id"))
