"""Reports and ensembles built from logged model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnull, size, when

from reeltone.operators import ensembles, evaluation
from reeltone.operators.ordering import mark_best
from reeltone.operators.scoring_log import (
    MODEL_OUTPUTS,
    current_predictions,
    get_latest_probabilities,
    pivot_outputs,
)
from reeltone.registry import job
from reeltone.schema import CUES
from reeltone.session import run_concurrently, map_concurrently
from reeltone.sources import line_files
from reeltone.sources.outputs import open_output
from reeltone.sources.tables import read_table

STACKED_MODELS = ("stack_lr", "stack_rf")
# Voting weights by model.
HARD_VOTE_WEIGHTS = {"lr_tf": 1, "sgd_tf": 1, "svc_tf": 1, "mnb_tf": 0}
SOFT_VOTE_WEIGHTS = {"lr_tf": 1, "sgd_tf": 1}


def _read_partitioned_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the log partitioned by ``doc_id`` so deduplication and later per-document steps share one shuffle."""
    return read_table(spark, source, "model_predictions").repartition("doc_id")


def _read_latest_predictions(spark: SparkSession, source: str) -> DataFrame:
    return current_predictions(_read_partitioned_log(spark, source))


def _read_latest_probabilities(spark: SparkSession, source: str) -> DataFrame:
    return get_latest_probabilities(_read_partitioned_log(spark, source))


def build_stacking_inputs(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``label``, 43 features and ``missing`` model output names for each document with cues."""
    outputs = pivot_outputs(
        _read_latest_predictions(spark, source), "doc_id", MODEL_OUTPUTS
    )
    missing_outputs = array_compact(
        array(*(when(isnull(name), name) for name in MODEL_OUTPUTS))
    )
    return (
        read_table(spark, source, "scored_cues")
        .join(outputs, "doc_id", "left")
        .join(line_files.read_labels(spark, source), "doc_id", "left")
        .select(
            "doc_id", "label", *MODEL_OUTPUTS, *CUES, missing_outputs.alias("missing")
        )
    )


def filter_complete_rows(inputs: DataFrame) -> DataFrame:
    """Keep the rows from ``build_stacking_inputs`` that have every model output."""
    return inputs.drop("missing").dropna(subset=list(MODEL_OUTPUTS))


@job
def load_label_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse each raw label line into a label and a status.

    Invalid lines are quarantined so they neither fail the job nor get treated as a class. Writes valid lines to
    the delimited file ``labels`` and the rest to ``rejected_lines``.
    """
    out = open_output(spark, source, output, "load_label_lines")
    parsed_df = line_files.parse_label_lines(read_table(spark, source, "label_lines"))
    is_valid = col("status") == "ok"
    run_concurrently(
        spark,
        lambda: line_files.write_label_file(out, "labels", parsed_df.where(is_valid)),
        lambda: out.table("rejected_lines", parsed_df.where(~is_valid).drop("label")),
    )
    return parsed_df.drop("raw_line")


@job
def write_submissions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the latest predictions of the two stacked models as numbered lines.

    Lines have no document ID, so each is numbered by its document's position within the model. Writes one
    text file per model.
    """
    out = open_output(spark, source, output, "write_submissions")
    predictions = _read_latest_predictions(spark, source).where(
        col("model").isin(*STACKED_MODELS)
    )
    lines = line_files.submission_lines(
        predictions.select("model", "doc_id", "prediction"), "doc_id", ("model",)
    )

    def write_model_submission(model: str) -> None:
        line_files.write_submission(out, model, lines.where(col("model") == model))

    map_concurrently(spark, write_model_submission, STACKED_MODELS)
    return lines.drop("prediction")


@job
def model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's positive prediction rate and accuracy, and flag the best model.

    An outlying positive rate reveals a faulty model even without labels.
    """
    predictions_with_labels = _read_latest_predictions(spark, source).join(
        line_files.read_labels(spark, source), "doc_id", "left"
    )
    return mark_best(
        evaluation.accuracy_by(predictions_with_labels, "model"), "accuracy", "model"
    )


@job
def model_probability_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute ranking and calibration metrics for each model's latest probabilities on labelled documents.

    Averaging or blending only helps when models are similarly calibrated. ``auc`` is null unless both
    classes are present, ``brier`` is the mean squared error, and ``calibration_error`` is the gap between
    the expected and actual class-0 counts, summed over ten bins and divided by the number of documents.
    """
    labelled_df = _read_latest_probabilities(spark, source).join(
        line_files.read_labels(spark, source), "doc_id"
    )
    return evaluation.compute_probability_metrics(labelled_df)


@job
def model_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often each pair of models predicts the same class; no labels are required.

    Models that almost always agree gain little from ensembling.
    """
    return evaluation.agreement(_read_latest_predictions(spark, source), "doc_id")


@job
def error_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of each model's errors shared by each other model; low values favour ensembling."""
    predictions_with_labels = _read_latest_predictions(spark, source).join(
        line_files.read_labels(spark, source), "doc_id"
    )
    return evaluation.shared_errors(predictions_with_labels, "doc_id")


@job
def first_disagreements(spark: SparkSession, source: str) -> DataFrame:
    """Return the first 100 documents predicted negative by the logistic stack and positive by the forest stack.

    Intended for manual review; ``total`` is the full count of such documents.
    """
    return evaluation.find_disagreements(
        _read_latest_predictions(spark, source), "doc_id", *STACKED_MODELS
    )


@job
def hard_vote(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weighted majority vote over the latest predictions of four TF-IDF models.

    The naive Bayes model has weight 0, so it never affects the result. Ties resolve to class 0.
    """
    return ensembles.majority_vote(
        _read_latest_predictions(spark, source), "doc_id", HARD_VOTE_WEIGHTS
    )


@job
def soft_vote(spark: SparkSession, source: str) -> DataFrame:
    """Average the latest probabilities of two TF-IDF models and predict the more likely class.

    Unlike hard voting, this favours the more confident model.
    """
    return ensembles.mean_probability(
        _read_latest_probabilities(spark, source), "doc_id", SOFT_VOTE_WEIGHTS
    )


@job
def blend_weight_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compute the accuracy of blending ``lr_tf`` with ``sgd_tf`` for ``lr_tf`` weights 0, 0.1, ..., 10.

    The best row gives the weight to use, and the others show how sensitive accuracy is to it.
    """
    probabilities = pivot_outputs(
        _read_latest_probabilities(spark, source), "doc_id", ["lr_tf_p0", "sgd_tf_p0"]
    ).dropna()
    labelled_df = probabilities.join(line_files.read_labels(spark, source), "doc_id")
    return ensembles.sweep_blend(labelled_df, 1 - col("lr_tf_p0"), 1 - col("sgd_tf_p0"))


@job
def stack_input_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the meta-learner features for each document: 16 logged model outputs and 27 cues.

    This allows trying meta-learners without retraining the base models. Writes ``stack``, and lists
    excluded documents and their missing outputs in ``incomplete_documents``.
    """
    out = open_output(spark, source, output, "stack_input_table")
    inputs = build_stacking_inputs(spark, source)
    stack_df, _ = out.tables(
        stack=filter_complete_rows(inputs),
        incomplete_documents=inputs.select("doc_id", "missing").where(
            size("missing") > 0
        ),
    )
    return stack_df
