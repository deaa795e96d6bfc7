"""Model evaluation reports for the training jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltone.frames import small_frame
from reeltone.models.base import TunedModel
from reeltone.models.dataset import Dataset
from reeltone.models.features import Features
from reeltone.models.training import Learners, Models, fit_groups, predict, train
from reeltone.operators.evaluation import accuracy_by
from reeltone.operators.splits import is_labelled_in
from reeltone.plans.training.inputs import is_evaluation_row


def accuracy_report(
    predictions: DataFrame, cv_accuracies: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Return ``model, measured_on, accuracy`` for the fit split, the holdout split and, if given, cross-validation."""
    split_accuracy_df = accuracy_by(
        predictions.where(is_evaluation_row()), "model", "split_name"
    )
    cv_accuracy_df = small_frame(
        predictions.sparkSession,
        [
            (model, "folds", accuracy)
            for model, accuracy in (cv_accuracies or {}).items()
        ],
        "model string, measured_on string, accuracy double",
    )
    return cv_accuracy_df.union(
        split_accuracy_df.select("model", "split_name", "accuracy")
    )


def chosen_strengths(spark: SparkSession, models: Models) -> DataFrame:
    """Return ``model, strength, cv_accuracy``; the last two are null for untuned models."""
    rows = [
        (
            (name, model.strength, model.cv_accuracy)
            if isinstance(model, TunedModel)
            else (name, None, None)
        )
        for name, model in models.items()
    ]
    return small_frame(spark, rows, "model string, strength double, cv_accuracy double")


def grid_search_table(
    spark: SparkSession, models: Mapping[str, TunedModel]
) -> DataFrame:
    """Return ``model, step, strength, cv_accuracy, is_best`` for every value in each model's search grid."""
    rows = [
        (
            name,
            step,
            strength,
            model.folds.pooled_accuracy(step),
            step == model.folds.best_step,
        )
        for name, model in models.items()
        for step, strength in enumerate(model.strengths)
    ]
    return small_frame(
        spark,
        rows,
        "model string, step int, strength double, cv_accuracy double, is_best boolean",
    )


def comparison_table(models: Models, holdout_predictions: DataFrame) -> DataFrame:
    """Join ``chosen_strengths`` with each model's ``holdout_rows, correct, accuracy``."""
    metrics_df = accuracy_by(holdout_predictions, "model")
    return (
        chosen_strengths(metrics_df.sparkSession, models)
        .join(
            metrics_df.select(
                "model", col("labelled").alias("holdout_rows"), "correct", "accuracy"
            ),
            "model",
            "left",
        )
        .fillna(0, ["holdout_rows", "correct"])
    )


def compare_on_datasets(
    datasets: Sequence[Dataset], learners: Learners
) -> list[DataFrame]:
    """Fit the learners on each dataset, sharing passes where possible, and evaluate them on its holdout split."""
    fitted = zip(fit_groups([(dataset, learners) for dataset in datasets]), datasets)
    return [
        comparison_table(
            models, predict(models, dataset.where(is_labelled_in("holdout")))
        )
        for models, dataset in fitted
    ]


def compare_learners(*groups: tuple[Features, Learners]) -> DataFrame:
    """Like ``compare_on_datasets``, but fit each group's learners on its own features and return one table."""
    return comparison_table(*train(*groups, scoring=is_labelled_in("holdout")))
