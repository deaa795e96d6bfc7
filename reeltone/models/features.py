"""Model input definitions: examples, feature matrices, feature selection and scaling.

Matrix cells are shuffled once to colocate them with their row's label. Feature scoring, scaling and
selection are then per-column aggregations, and any number of models can share the materialized rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, inline, lit

from reeltone.frames import Transform, small_frame, union_all
from reeltone.operators import selection
from reeltone.operators.matrix import dense_to_sparse_row
from reeltone.operators.ordering import top_rows
from reeltone.operators.scaling import max_abs_divisors
from reeltone.operators.splits import FOLD_COLUMNS, assign_folds
from reeltone.session import run_concurrently
from reeltone.storage import materialize

COLUMN_KEY = ["matrix", "col_id"]
ROW_COLUMNS = ("row_id", "split_name", "label")

# The name of a column holding sparse rows, or a tuple of numeric column names.
Matrix = str | tuple[str, ...]


class CellTable(NamedTuple):
    """Model inputs in long format, for models computed by aggregation.

    ``rows`` has the metadata columns of ``Examples``. ``cells`` has the same metadata plus
    ``matrix, col_id, weight``. ``columns`` is as in ``Features``, or None to use all features unscaled.
    """

    rows: DataFrame
    cells: DataFrame
    columns: DataFrame | None = None

    def as_cells(self) -> "CellTable":
        return self


@dataclass(frozen=True)
class Examples:
    """The materialized rows that a model scores. Only rows flagged ``trains`` are used to fit it.

    ``rows`` has ``row_id, split_name, label, trains``, fold assignments for training rows if requested,
    an optional ``layer`` when stacking, and the features: numeric columns and sparse rows.
    """

    rows: DataFrame
    n_rows: int
    class_sizes: tuple[int, int]

    @classmethod
    def gather(
        cls,
        df: DataFrame,
        is_training: Column,
        *transforms: Transform,
        folds: bool = False
    ) -> "Examples":
        """Flag the training rows, apply ``transforms`` and materialize. Training rows must have a label."""
        spark, df = df.sparkSession, df.drop(*FOLD_COLUMNS)
        if not folds:
            return cls._marked(df, is_training).extended(*transforms)
        train_df = df.where(is_training)
        examples, folds_df = run_concurrently(
            spark, lambda: cls._marked(df, is_training), lambda: assign_folds(train_df)
        )
        return examples.extended(
            lambda base_df: base_df.join(folds_df.drop("label"), "row_id", "left"),
            *transforms
        )

    @classmethod
    def _marked(cls, df: DataFrame, is_training: Column) -> "Examples":
        flagged_df = df.withColumn("trains", coalesce(is_training, lit(False)))
        class_count_exprs = (
            count_if(col("trains") & (col("label") == label)) for label in (0, 1)
        )
        n_rows, *class_sizes = flagged_df.agg(count("*"), *class_count_exprs).first()
        return cls(flagged_df, n_rows, tuple(class_sizes))

    def extended(self, *transforms: Transform) -> "Examples":
        """Return a materialized copy of these examples with the column ``transforms`` applied."""
        df = self.rows
        for transform in transforms:
            df = transform(df)
        return replace(self, rows=materialize(df))

    def trained_on(self, is_training: Column) -> "Examples":
        """Return the same materialized rows with a new training flag and no fold columns."""
        return self._marked(self.rows.drop(*FOLD_COLUMNS), is_training)

    @property
    def described_by(self) -> list[str]:
        """The metadata (non-feature) columns of ``rows``."""
        return [
            name
            for name in self.rows.columns
            if name in (*ROW_COLUMNS, "trains", "layer", *FOLD_COLUMNS)
        ]

    @property
    def n_training(self) -> int:
        return sum(self.class_sizes)

    @property
    def has_both_classes(self) -> bool:
        return all(self.class_sizes)


@dataclass(frozen=True)
class Features:
    """Horizontally concatenated feature matrices for a set of examples.

    ``columns`` lists the selected features as ``matrix, col_id, divisor, n_cells``, where ``matrix`` is
    an index into ``matrices``.
    """

    examples: Examples
    matrices: tuple[Matrix, ...]
    columns: DataFrame

    @classmethod
    def sparse(
        cls, examples: Examples, name: str, cells: DataFrame | None = None
    ) -> "Features":
        """Build features from the sparse column ``name``, taking the column IDs from ``cells`` instead if given."""
        cells = examples.rows.select(inline(name)) if cells is None else cells
        by_column = cells.groupBy(lit(0).alias("matrix"), "col_id")
        return cls(
            examples,
            (name,),
            by_column.agg(lit(1.0).alias("divisor"), count("*").alias("n_cells")),
        )

    @classmethod
    def dense(cls, examples: Examples, names: Sequence[str]) -> "Features":
        """Build features from the numeric columns ``names``."""
        columns_df = small_frame(
            examples.rows.sparkSession,
            [(0, col_id, 1.0, examples.n_rows) for col_id in range(len(names))],
            "matrix int, col_id bigint, divisor double, n_cells bigint",
        )
        return cls(examples, (tuple(names),), columns_df)

    def of(self, examples: Examples) -> "Features":
        """Apply the current feature selection and scaling to other examples."""
        return replace(self, examples=examples)

    def beside(self, other: "Features") -> "Features":
        """Append the features of ``other``. All features are read from ``self.examples``."""
        reindexed_df = other.columns.withColumn(
            "matrix", col("matrix") + len(self.matrices)
        )
        return Features(
            self.examples,
            self.matrices + other.matrices,
            self.columns.unionByName(reindexed_df),
        )

    def max_abs_scaled(self) -> "Features":
        """Return all features, each divided by its maximum absolute value in the training rows, if positive."""
        return replace(self, columns=max_abs_divisors(self.cells("trains")))

    def best_by_chi_square(self, n_features: int) -> "Features":
        """Select the top ``n_features`` by chi-square score on the training rows. The result is unscaled."""
        top_df = selection.best_by_chi_square(
            self._training_cells(), self.examples.class_sizes, n_features
        )
        return replace(
            self,
            columns=top_df.select(*COLUMN_KEY, lit(1.0).alias("divisor"), "n_cells"),
        )

    def best_by_anova(self, n_features: int) -> "Features":
        """Select the top ``n_features`` by ANOVA F score on the training rows. Ties go to the later column."""
        scores_df = selection.anova_f(
            self._training_cells(), self.examples.class_sizes
        ).dropna()
        joined_df = self.columns.join(
            scores_df.select(*COLUMN_KEY, F.round("f_score", 6).alias("f_score")),
            COLUMN_KEY,
        )
        top_df = top_rows(
            materialize(joined_df),
            n_features,
            "f_score",
            [desc(name) for name in COLUMN_KEY],
        )
        return replace(self, columns=top_df.drop("f_score"))

    def sparse_rows(self) -> list[Column]:
        """Return a sparse-row expression over the examples for each matrix."""
        return [
            col(matrix) if isinstance(matrix, str) else dense_to_sparse_row(matrix)
            for matrix in self.matrices
        ]

    def cells(self, *row_cols: str) -> DataFrame:
        """Return ``row_cols`` and ``matrix, col_id, weight`` for every cell, before selection and scaling."""
        return union_all(
            self.examples.rows.select(
                *row_cols, lit(index).alias("matrix"), inline(matrix)
            )
            for index, matrix in enumerate(self.sparse_rows())
        )

    def as_cells(self) -> CellTable:
        metadata_cols = self.examples.described_by
        return CellTable(
            self.examples.rows.select(*metadata_cols),
            self.cells(*metadata_cols),
            self.columns,
        )

    def _training_cells(self) -> DataFrame:
        return self.cells("trains", "label").where("trains").drop("trains")
