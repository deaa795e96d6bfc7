"""Splits of the labelled data shared by all training jobs."""

from pyspark.sql import DataFrame, SparkSession

from reeltone.operators.splits import (
    assign_folds,
    is_labelled_in,
    assign_stacking_layers,
    with_split_name,
)
from reeltone.registry import job
from reeltone.sources.outputs import open_output
from reeltone.sources.reviews import LABELLED_FOLDERS, parse_reviews, read_raw_reviews
from reeltone.sources.tables import read_table


@job
def holdout_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Hold out about 25% of the labelled reviews by a hash of their id.

    The split is deterministic across jobs and runs, and adding reviews never reassigns existing ones.
    Writes ``labels``, partitioned by split.
    """
    out = open_output(spark, source, output, "holdout_split")
    labelled = with_split_name(
        parse_reviews(read_raw_reviews(spark, source), LABELLED_FOLDERS)
    )
    return out.table(
        "labels", labelled.select("review_id", "label", "split_name"), ["split_name"]
    )


@job
def positional_split(spark: SparkSession, source: str) -> DataFrame:
    """Order the labelled matrix rows and reserve the last 20% for training the second stacking layer.

    Training both layers on the same rows would overfit the second to the first's in-sample predictions.
    """
    return assign_stacking_layers(read_table(spark, source, "matrix_rows"))


@job
def stratified_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign each fit row to a stratified fold for 3-, 5- and 10-fold cross-validation.

    The assignment is deterministic, so all searches evaluate their candidates on the same folds.
    """
    return assign_folds(
        read_table(spark, source, "matrix_rows").where(is_labelled_in("fit"))
    )
