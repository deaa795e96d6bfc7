"""Naive Bayes on binary token presence. The model is a DataFrame, so its vocabulary size is unbounded."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count_if,
    explode,
    log,
    when,
)

from reeltone.frames import columns_except, small_frame
from reeltone.functions.text import blank_separated
from reeltone.operators.joins import join_lookup

CLASSES = (0, 1)
COUNTS_SCHEMA = "token string, reviews_0 bigint, reviews_1 bigint"

# Sentinel token added to every review; tokenisation never produces it. Its counts are the class sizes and its
# log probabilities are the log priors, so the model is a single table and counts are additive across review sets.
_ALL_REVIEWS_TOKEN = " "


def distinct_tokens(text: Column) -> Column:
    return array_distinct(blank_separated(text))


def _explode_tokens(reviews: DataFrame) -> DataFrame:
    tokens = array_append(distinct_tokens(col("text")), _ALL_REVIEWS_TOKEN)
    return reviews.select(
        *columns_except(reviews, "text"), explode(tokens).alias("token")
    )


def count_tokens(labelled_reviews: DataFrame) -> DataFrame:
    """Count the reviews per class that contain each token, returning ``token, reviews_0, reviews_1``."""
    class_counts = (count_if(col("label") == c).alias(f"reviews_{c}") for c in CLASSES)
    return _explode_tokens(labelled_reviews).groupBy("token").agg(*class_counts)


@dataclass(frozen=True)
class PresenceBayes:
    """Per-token counts and log probabilities ``log_p_0, log_p_1``, with Laplace (add-one) smoothing."""

    _table: DataFrame

    @classmethod
    def from_counts(cls, stored_counts: DataFrame) -> "PresenceBayes":
        """Build a model from the stored output of ``count_tokens``."""
        is_prior = col("token") == _ALL_REVIEWS_TOKEN
        n_reviews, *totals = stored_counts.agg(
            F.sum(when(is_prior, col("reviews_0") + col("reviews_1"))),
            *(F.sum(when(~is_prior, col(f"reviews_{c}") + 1)) for c in CLASSES),
        ).first()
        if n_reviews is None:
            return cls.from_counts(
                small_frame(
                    stored_counts.sparkSession,
                    [(_ALL_REVIEWS_TOKEN, 0, 0)],
                    COUNTS_SCHEMA,
                )
            )
        denominators = [
            when(is_prior, n_reviews + len(CLASSES)).otherwise(total)
            for total in totals
        ]
        log_probs = {
            f"log_p_{c}": log((col(f"reviews_{c}") + 1) / denominators[c])
            for c in CLASSES
        }
        return cls(stored_counts.withColumns(log_probs))

    @property
    def tokens(self) -> DataFrame:
        return self._table.where(col("token") != _ALL_REVIEWS_TOKEN)

    def classify(self, reviews: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score_0, score_1, prediction``. Tokens unseen in training are ignored."""
        lookup = self._table.withColumn("reviews", col("reviews_0") + col("reviews_1"))
        return (
            join_lookup(
                _explode_tokens(reviews),
                lookup,
                ["token"],
                ["log_p_0", "log_p_1"],
                uses="reviews",
            )
            .groupBy(*columns_except(reviews, "text"))
            .agg(*(F.sum(f"log_p_{c}").alias(f"score_{c}") for c in CLASSES))
            .withColumn("prediction", (col("score_1") > col("score_0")).cast("int"))
        )
