"""Jobs that train classifiers and combine them by voting or blending, without a meta-learner."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from reeltone.functions.cleaning import letter_stem_tokens
from reeltone.models.base import Learner
from reeltone.models.bayes import NaiveBayes
from reeltone.models.features import Examples, Features
from reeltone.models.linear import LinearClassifier
from reeltone.models.sgd import PARTS, SgdClassifier
from reeltone.models.training import train
from reeltone.operators import ensembles
from reeltone.operators.splits import is_labelled_in
from reeltone.operators.tfidf import fit_vocabulary, transform_tfidf
from reeltone.plans.reviews.model_tables import read_rows
from reeltone.plans.reviews.tfidf import TRAINING_ONLY
from reeltone.plans.training import inputs
from reeltone.plans.training.reports import accuracy_report
from reeltone.registry import job
from reeltone.sources.outputs import open_output
from reeltone.sources.reviews import labelled
from reeltone.storage import materialize

# The two models whose probabilities are blended.
PROBABILISTIC_LEARNERS: dict[str, Learner] = {
    "logistic": LinearClassifier("logistic", "l2", 1.0),
    "huber": SgdClassifier("modified_huber", 0.0001, n_passes=5),
}
# Voting ensemble members and their weights. Two use regularisation strengths from earlier hyperparameter searches.
VOTING_LEARNERS = PROBABILISTIC_LEARNERS | {
    "huber": LinearClassifier.converged_sgd("modified_huber", 0.0001),
    "svm": LinearClassifier("squared_hinge", "l2", 0.4832930238571752),
    "bayes": NaiveBayes("multinomial", 0.008286427728546842),
}
VOTE_WEIGHTS = {"logistic": 1, "huber": 1, "svm": 1, "bayes": 0}

BLEND_COLUMNS = 70_000


def _pivot_predictions(
    predictions: DataFrame, **column_specs: tuple[str, str]
) -> DataFrame:
    """Pivot predictions to ``row_id, split_name, label`` plus one column per requested (model, field)."""
    return predictions.groupBy("row_id", "split_name", "label").agg(
        *(
            F.max(when(col("model") == model, col(field))).alias(name)
            for name, (model, field) in column_specs.items()
        )
    )


@job
def voting_ensemble(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train four classifiers on the top TF-IDF features, then take their weighted hard vote and a soft vote of two.

    Combining models that misclassify different rows can improve accuracy without more training. Writes ``votes``
    and the fit and holdout ``accuracy`` of each model and of both votes.
    """
    out = open_output(spark, source, output, "voting_ensemble")
    features = inputs.select_best_tf_features(
        inputs.load_fit_examples(spark, source, "tf")
    )
    predictions = materialize(
        train(
            (features, VOTING_LEARNERS), scoring=inputs.is_evaluation_row()
        ).predictions
    )
    hard_votes = ensembles.majority_vote(predictions, "row_id", VOTE_WEIGHTS)
    outputs = _pivot_predictions(
        predictions,
        p_logistic=("logistic", "p1"),
        p_huber=("huber", "p1"),
        svm=("svm", "prediction"),
        bayes=("bayes", "prediction"),
    ).join(hard_votes.select("row_id", col("prediction").alias("hard_vote")), "row_id")
    soft_vote = ensembles.blend(col("p_logistic"), col("p_huber"), lit(1.0))
    votes = out.table("votes", outputs.withColumn("soft_vote", soft_vote))
    predicted_classes = votes.withColumns(
        {name: (col(f"p_{name}") > 0.5).cast("int") for name in PROBABILISTIC_LEARNERS}
    )
    unpivoted_df = predicted_classes.unpivot(
        ["split_name", "label"],
        [*VOTING_LEARNERS, "hard_vote", "soft_vote"],
        "model",
        "prediction",
    )
    out.report("accuracy", accuracy_report(unpivoted_df))
    return votes


@job
def blend_from_text(
    spark: SparkSession, source: str, output: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Train two linear models on the raw reviews of the fit split and find their best blend on the holdout split.

    Holdout labels are used only to tune the blend weight. Writes ``report`` with that weight, the blend's accuracy
    and the Huber model's standalone accuracy. ``parts`` is the number of training partitions for the Huber model.
    """
    out = open_output(spark, source, output, "blend_from_text", parts)
    reviews = labelled(read_rows(spark, source))
    documents = materialize(
        reviews.withColumn("tokens", letter_stem_tokens(col("text"))).drop("text")
    )
    vocabulary = fit_vocabulary(documents.where(is_labelled_in("fit")), TRAINING_ONLY)
    examples = Examples.gather(
        documents, is_labelled_in("fit"), lambda df: transform_tfidf(df, vocabulary)
    )
    features = Features.sparse(examples, "cells").best_by_chi_square(BLEND_COLUMNS)
    learners = PROBABILISTIC_LEARNERS | {
        "huber": replace(PROBABILISTIC_LEARNERS["huber"], n_parts=parts)
    }
    predictions = train(
        (features, learners), scoring=is_labelled_in("holdout")
    ).predictions
    probabilities = materialize(
        _pivot_predictions(
            predictions, p_logistic=("logistic", "p1"), p_huber=("huber", "p1")
        )
    )

    sweep_results = ensembles.sweep_blend(
        probabilities, col("p_logistic"), col("p_huber")
    )
    report = out.report(
        "report",
        sweep_results.agg(
            F.max(when(col("is_best"), col("weight"))).alias("blend_weight"),
            F.max("accuracy").alias("blend_accuracy"),
            min_by("accuracy", "weight").alias("huber_accuracy"),
        ),
    )
    best_weight = lit(report.first().blend_weight)
    return probabilities.select(
        col("row_id").alias("review_id"),
        "label",
        "p_logistic",
        "p_huber",
        best_weight.alias("blend_weight"),
        ensembles.blend(col("p_logistic"), col("p_huber"), best_weight).alias(
            "prediction"
        ),
    )
