"""Helpers for loading the stored feature matrices as model inputs."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession

from reeltone.frames import Transform
from reeltone.models.dataset import Dataset
from reeltone.models.features import Examples, Features
from reeltone.operators.matrix import filter_matrix, with_sparse_row
from reeltone.operators.splits import is_labelled_in
from reeltone.schema import CUES, MODEL_MATRIX, MOVIE_CUES
from reeltone.sources.tables import read_table

# Number of TF-IDF features selected for model comparison and stacking.
BEST_TF_COLUMNS = 80_000

CUES_WITHOUT_MOVIES = tuple(cue for cue in CUES if cue not in MOVIE_CUES)


def read_cells(
    spark: SparkSession,
    source: str,
    matrix_name: str,
    tw_key: tuple[str, int] = MODEL_MATRIX,
) -> DataFrame:
    """Read the cells of ``tf`` (TF-IDF), or of ``tw`` (TW-IDF) for the fit mode and window in ``tw_key``."""
    cells = read_table(spark, source, f"{matrix_name}_cells")
    return filter_matrix(cells, *tw_key) if matrix_name == "tw" else cells


def build_matrix_transforms(
    spark: SparkSession,
    source: str,
    *matrix_names: str,
    tw_key: tuple[str, int] = MODEL_MATRIX,
) -> list[Transform]:
    """Build one transform per named matrix that adds its cells to each row."""
    cells = {name: read_cells(spark, source, name, tw_key) for name in matrix_names}
    return [
        functools.partial(
            with_sparse_row, cells=cells[name], name=name, summed=name == "tw"
        )
        for name in matrix_names
    ]


def load_fit_examples(
    spark: SparkSession, source: str, *matrix_names: str, folds: bool = False
) -> Examples:
    """Load all matrix rows with their cues and the named matrices, using the labelled fit rows for training."""
    rows = read_table(spark, source, "matrix_rows")
    return Examples.gather(
        rows,
        is_labelled_in("fit"),
        *build_matrix_transforms(spark, source, *matrix_names),
        folds=folds,
    )


def tf_features(spark: SparkSession, source: str, folds: bool = False) -> Features:
    """Load the full TF-IDF matrix, using the labelled fit rows for training."""
    return Features.sparse(load_fit_examples(spark, source, "tf", folds=folds), "tf")


def tf_dataset(spark: SparkSession, source: str, folds: bool = False) -> Dataset:
    return Dataset.of(tf_features(spark, source, folds))


def select_best_tf_features(examples: Examples) -> Features:
    return Features.sparse(examples, "tf").best_by_chi_square(BEST_TF_COLUMNS)


def scale_tw_features(examples: Examples) -> Features:
    return Features.sparse(examples, "tw").max_abs_scaled()


def is_evaluation_row() -> Column:
    """Return a predicate matching the rows used to compute fit or holdout accuracy."""
    return is_labelled_in("fit", "holdout")
