"""Evaluation metrics for predictions: accuracy, pairwise model agreement and shared errors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from reeltone.operators.ordering import with_exclusive_cumsum
from reeltone.session import ship_package
from reeltone.storage import materialize

CALIBRATION_BINS = 10

_PAIR_COUNTS = ("docs", "flagged_a", "flagged_b", "flagged_both")


def accuracy_by(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``docs, positive_rate, labelled, correct, accuracy`` per group of ``label, prediction`` rows."""
    return (
        predictions.groupBy(*keys)
        .agg(
            count("*").alias("docs"),
            avg("prediction").alias("positive_rate"),
            count("label").alias("labelled"),
            count_if(col("prediction") == col("label")).alias("correct"),
        )
        .withColumn("accuracy", try_divide("correct", "labelled"))
    )


def compute_probability_metrics(probabilities: DataFrame) -> DataFrame:
    """Compute ``docs, auc, brier, calibration_error`` per model from ``model, label, p0`` rows.

    AUC is computed without enumerating document pairs: a class-0 document is correctly ranked against every
    class-1 document with a lower ``p0``, and those are counted with a cumulative sum range-partitioned by ``p0``.
    """
    class_counts = (
        count_if(col("label") == label).alias(f"n_{label}") for label in (0, 1)
    )
    counts_by_p0 = materialize(probabilities.groupBy("model", "p0").agg(*class_counts))
    p0 = col("p0")
    n_0 = col("n_0")
    n_1 = col("n_1")
    bin_stats = (
        with_exclusive_cumsum(counts_by_p0, ["p0"], n_1, "lower_1", ["model"])
        .groupBy(
            "model", least(floor(CALIBRATION_BINS * p0), lit(CALIBRATION_BINS - 1))
        )
        .agg(
            F.sum(n_0).alias("n_0"),
            F.sum(n_1).alias("n_1"),
            F.sum(n_0 * (col("lower_1") + n_1 / 2)).alias("right_pairs"),
            F.sum(n_0 * (1 - p0) ** 2 + n_1 * p0**2).alias("squared_error"),
            F.abs(F.sum((n_0 + n_1) * p0 - n_0)).alias("gap"),
        )
    )
    n_docs = F.sum(n_0 + n_1)
    return bin_stats.groupBy("model").agg(
        n_docs.alias("docs"),
        try_divide(F.sum("right_pairs"), F.sum(n_0).cast("double") * F.sum(n_1)).alias(
            "auc"
        ),
        (F.sum("squared_error") / n_docs).alias("brier"),
        (F.sum("gap") / n_docs).alias("calibration_error"),
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = batch["votes"].flatten()
        models = votes.field("model").dictionary_encode()
        indices = (
            batch["votes"].value_parent_indices().to_numpy(),
            models.indices.to_numpy(),
        )
        present, flagged = np.zeros((2, len(batch), len(models.dictionary)))
        present[indices], flagged[indices] = 1, votes.field("flag").to_numpy()
        products = [
            present.T @ present,
            flagged.T @ present,
            present.T @ flagged,
            flagged.T @ flagged,
        ]
        a, b = np.nonzero(products[0])
        counts = {
            name: product[a, b].astype(np.int64)
            for name, product in zip(_PAIR_COUNTS, products)
        }
        yield pa.record_batch(
            {
                "model_a": models.dictionary.take(a),
                "model_b": models.dictionary.take(b),
                **counts,
            }
        )


def _pair_counts(predictions: DataFrame, key: str, flag: Column) -> DataFrame:
    """For each ordered model pair, count the shared documents and those where ``flag`` is true for each and for both.

    The counts are products of document-by-model indicator matrices, computed per batch and then
    summed, which avoids exploding each document into one row per model pair.
    """
    ship_package(predictions.sparkSession)
    votes = collect_list(struct("model", flag.cast("int").alias("flag")))
    schema = "model_a string, model_b string, " + ", ".join(
        f"{name} bigint" for name in _PAIR_COUNTS
    )
    return (
        predictions.groupBy(key)
        .agg(votes.alias("votes"))
        .select("votes")
        .mapInArrow(_count_pairs, schema)
        .where(col("model_a") != col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_COUNTS))
    )


def agreement(predictions: DataFrame, key: str) -> DataFrame:
    """Compute how often each unordered pair of models predicts the same class for the same ``key``."""
    pairs = _pair_counts(predictions, key, col("prediction") == 1).where(
        col("model_a") < col("model_b")
    )
    n_agreed = (
        col("docs") - col("flagged_a") - col("flagged_b") + 2 * col("flagged_both")
    )
    counts = pairs.select("model_a", "model_b", "docs", n_agreed.alias("agreed"))
    return counts.withColumn("agreement", col("agreed") / col("docs"))


def shared_errors(labelled_predictions: DataFrame, key: str) -> DataFrame:
    """For each ordered model pair, compute the ``percent`` of the first model's errors that the second also makes."""
    return _pair_counts(
        labelled_predictions, key, col("prediction") != col("label")
    ).select(
        "model_a",
        "model_b",
        "docs",
        col("flagged_a").alias("errors"),
        col("flagged_both").alias("shared_errors"),
        try_divide(100 * col("flagged_both"), col("flagged_a")).alias("percent"),
    )


def find_disagreements(
    predictions: DataFrame, key: str, neg_model: str, pos_model: str, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` keys where ``neg_model`` predicts 0 and ``pos_model`` 1, and the ``total`` count."""
    expected = when(col("model") == neg_model, 0).when(col("model") == pos_model, 1)
    disagreements = (
        predictions.where(
            col("model").isin(neg_model, pos_model) & (col("prediction") == expected)
        )
        .groupBy(key)
        .agg(count("*").alias("models"))
        .where(col("models") == 2)
    )
    return (
        disagreements.orderBy(key)
        .limit(limit)
        .select(
            key,
            row_number().over(Window.orderBy(key)).alias("rank"),
            disagreements.agg(count("*")).scalar().alias("total"),
        )
    )
