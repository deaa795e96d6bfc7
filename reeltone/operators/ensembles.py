"""Ensemble model predictions by weighted voting and probability blending."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from reeltone.frames import nested_literal, small_frame
from reeltone.operators.ordering import mark_best

# The grid of blend weights is 0, 0.1, ..., 10.
_BLEND_STEPS = 100
_STEPS_PER_UNIT = 10


def _with_model_weights(
    predictions: DataFrame, weights: Mapping[str, int]
) -> DataFrame:
    weight = element_at(nested_literal(dict(weights), "map<string,int>"), col("model"))
    return predictions.where(col("model").isin(*weights)).withColumn("say", weight)


def majority_vote(
    predictions: DataFrame, key: str, weights: Mapping[str, int]
) -> DataFrame:
    """Return ``votes_0, votes_1, prediction`` per ``key`` by weighted majority vote; ties resolve to class 0."""
    votes = (
        _with_model_weights(predictions, weights)
        .groupBy(key)
        .agg(
            *(
                F.sum(when(col("prediction") == label, col("say")).otherwise(0))
                .cast("int")
                .alias(f"votes_{label}")
                for label in (0, 1)
            )
        )
    )
    return votes.withColumn("prediction", (col("votes_1") > col("votes_0")).cast("int"))


def mean_probability(
    probabilities: DataFrame, key: str, weights: Mapping[str, int]
) -> DataFrame:
    """Return ``voters, mean_p0, prediction`` per ``key`` from the weighted mean of ``p0``; ties resolve to class 0."""
    means = (
        _with_model_weights(probabilities, weights)
        .groupBy(key)
        .agg(
            count("*").cast("int").alias("voters"),
            try_divide(F.sum(col("say") * col("p0")), F.sum("say")).alias("mean_p0"),
        )
    )
    return means.withColumn("prediction", (col("mean_p0") < 0.5).cast("int"))


def blend(prob_a: Column, prob_b: Column, weight: Column) -> Column:
    """Predict the class from the mean of two class-1 probabilities, weighted by ``weight`` and 1 respectively."""
    return ((weight * prob_a + prob_b) / (1 + weight) > 0.5).cast("int")


def sweep_blend(labelled: DataFrame, prob_a: Column, prob_b: Column) -> DataFrame:
    """Grid-search the blend weight, returning ``step, weight, docs, correct, accuracy, is_best`` per candidate.

    All weights are evaluated in a single pass during partial aggregation, so each task shuffles
    only one row of counts per weight.
    """
    weight = col("step") / _STEPS_PER_UNIT
    exploded = labelled.select(
        "*", explode(sequence(lit(0), lit(_BLEND_STEPS))).alias("step")
    )
    outcomes = exploded.select(
        "step", (blend(prob_a, prob_b, weight) == col("label")).alias("is_right")
    )
    all_steps = small_frame(
        labelled.sparkSession, zip(range(_BLEND_STEPS + 1)), "step int"
    )
    counts = (
        outcomes.unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            weight.alias("weight"),
            count("is_right").alias("docs"),
            count_if("is_right").alias("correct"),
        )
    )
    return mark_best(
        counts.withColumn("accuracy", try_divide("correct", "docs")), "correct", "step"
    )
