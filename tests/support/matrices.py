"""Helpers to build datasets from dense arrays and collect predictions in row order."""

from pyspark.sql.functions import col

from reeltone.frames import small_frame
from reeltone.models.dataset import Dataset
from reeltone.models.features import Examples, Features
from reeltone.models.training import predict
from reeltone.schema import SPARSE_ROW


def to_sparse_cells(values):
    return [
        (column, value) for column, value in enumerate(values) if value or column < 10
    ]


def make_dataset(spark, features, labels, n_fit=None, folds=True):
    """Build a dataset with the first ``n_fit`` rows (default: all) in the fit split and the rest in holdout."""
    rows = [
        (
            row_id,
            "fit" if n_fit is None or row_id < n_fit else "holdout",
            label,
            to_sparse_cells(values),
        )
        for row_id, (values, label) in enumerate(
            zip(features.tolist(), labels.tolist())
        )
    ]
    df = small_frame(
        spark, rows, f"row_id bigint, split_name string, label int, cells {SPARSE_ROW}"
    )
    return Dataset.of(
        Features.sparse(
            Examples.gather(df, col("split_name") == "fit", folds=folds), "cells"
        )
    )


def collect_predictions(dataset, **models):
    return predict(models, dataset).toPandas().sort_values("row_id")
