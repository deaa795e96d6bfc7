"""Naive Bayes on the cells of a sparse matrix, with built-in aggregates and joins only.

One aggregation by column gives the sums for every smoothing and every fold. The model is a table, so
it can be as wide as the matrix. For a class, a cell adds its amount times
ln((column's sum + smoothing) / (``rest`` + smoothing * ``spread``)). For multinomial Bayes, the rest
is the class's total and the spread the number of columns. For Bernoulli Bayes, the rest is the class's
rows without the column and the spread is 1.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
)

from reeltone import storage
from reeltone.frames import nested_literal
from reeltone.models.base import FoldScores, Model, TunedModel
from reeltone.models.dataset import Dataset
from reeltone.models.features import COLUMN_KEY, ROW_COLUMNS, CellTable
from reeltone.operators.joins import join_lookup
from reeltone.session import run_concurrently

_CLASSES = (0, 1)


@dataclass(frozen=True)
class BayesModel(Model):
    """``table`` has each column's ``weight_0, weight_1``, and ``bases`` are the scores of an empty row."""

    on_presence: bool
    table: str
    bases: tuple[float, float]

    needs_join = True

    def class_scores(self, data: Dataset | CellTable) -> DataFrame:
        """``row_id, split_name, label``, the joint log likelihoods ``score_0, score_1``, and ``prediction``."""
        rows, cells, _ = data.as_cells()
        weights = rows.sparkSession.read.schema(_WEIGHTS_SCHEMA).parquet(self.table)
        weighed = join_lookup(
            cells, weights, COLUMN_KEY, ["weight_0", "weight_1"], uses="n_cells"
        )
        terms = [
            _feature_value(self.on_presence) * col(f"weight_{label}")
            for label in _CLASSES
        ]
        scores = (col("sums")[label] + base for label, base in enumerate(self.bases))
        scored = _sum_by_row(rows, weighed, ROW_COLUMNS, terms).select(
            *ROW_COLUMNS, *scores
        )
        named = scored.toDF(*ROW_COLUMNS, "score_0", "score_1")
        return named.withColumn(
            "prediction", (col("score_1") > col("score_0")).cast("int")
        )

    def scores_by_join(self, data: Dataset) -> DataFrame:
        """The log odds; infinite if a class has no training rows, and 0 if neither has."""
        return self.class_scores(data).selectExpr(
            *ROW_COLUMNS, "if(score_0 = score_1, 0D, score_1 - score_0) AS score"
        )


_WEIGHTS_SCHEMA = (
    "matrix int, col_id bigint, n_cells bigint, weight_0 double, weight_1 double"
)


def _feature_value(on_presence: bool) -> Column:
    return (col("weight") > 0).cast("double") if on_presence else col("weight")


def _sum_by_row(
    rows: DataFrame, cells: DataFrame, key: Sequence[str], terms: Sequence[Column]
) -> DataFrame:
    """The array ``sums`` of ``terms`` over each row's cells, also for rows without any."""
    everything = cells.unionByName(rows.select(*key), allowMissingColumns=True)
    return everything.groupBy(*key).agg(
        array(*(coalesce(F.sum(term), lit(0.0)) for term in terms)).alias("sums")
    )


def _log_ratio(part: float, whole: float) -> float:
    return math.log(part / whole) if part else -math.inf


@dataclass(frozen=True)
class ClassSums:
    """What is known of each class in each *view*: all training rows (view 0), or those outside a fold (its number + 1).

    ``columns`` is a stored table with the arrays ``sums_0, sums_1`` by view. ``sizes`` and ``totals``
    are indexed by class and view.
    """

    on_presence: bool
    columns: DataFrame
    n_columns: int
    sizes: list[list[int]]
    totals: list[list[float]]

    @classmethod
    def of(cls, data: CellTable, on_presence: bool, k: int = 0) -> "ClassSums":
        views = ["trains", *(f"fold_{k} <> {fold}" for fold in range(k))]

        def by_view(aggregate: str, label: int) -> Column:
            return array(
                *(
                    expr(f"{aggregate} FILTER (WHERE {view} AND label = {label})")
                    for view in views
                )
            )

        def sum_columns() -> tuple[DataFrame, Sequence]:
            summed = (
                data.cells.withColumn("amount", _feature_value(on_presence))
                .groupBy(*COLUMN_KEY)
                .agg(
                    *(
                        by_view("sum(amount)", label).alias(f"sums_{label}")
                        for label in _CLASSES
                    ),
                    F.min("amount").alias("lowest"),
                    count("*").alias("n_cells"),
                )
            )
            if data.columns is not None:
                summed = data.columns.join(summed.drop("n_cells"), COLUMN_KEY, "left")
            if data.columns is None or on_presence:
                summed = summed.withColumn("divisor", lit(1.0))
            scaled = {
                f"sums_{c}": expr(
                    f"transform(sums_{c}, sum -> coalesce(sum, 0) / divisor)"
                )
                for c in _CLASSES
            }
            stored = storage.materialize(summed.withColumns(scaled))
            totals = (
                array(*(expr(f"nvl(sum(sums_{c}[{v}]), 0)") for v in range(len(views))))
                for c in _CLASSES
            )
            return stored, stored.agg(count("*"), F.min("lowest"), *totals).first()

        sizes = data.rows.agg(*(by_view("count(*)", label) for label in _CLASSES))
        (columns, (n_columns, lowest, *totals)), sizes = run_concurrently(
            sizes.sparkSession, sum_columns, sizes.first
        )
        if (lowest or 0) < 0:
            raise ValueError(
                f"multinomial naive Bayes needs weights of at least 0, but found {lowest}"
            )
        return cls(on_presence, columns, n_columns, list(sizes), totals)

    def model(self, smoothing: float) -> BayesModel:
        """The model of all training rows."""
        weights = (
            f"ln((sum_{c} + {smoothing}D) / (rest_{c} + {smoothing * self._spread}D)) / divisor AS weight_{c}"
            for c in _CLASSES
        )
        table = storage.scratch_path(self.columns.sparkSession, "bayes")
        self._in_view(self.columns, lit(0)).selectExpr(
            *COLUMN_KEY, "n_cells", *weights
        ).write.parquet(table)
        return BayesModel(
            self.on_presence, table, tuple(self._bases([smoothing])[:, 0, 0].tolist())
        )

    def cross_validate(
        self, data: CellTable, smoothings: Sequence[float]
    ) -> FoldScores:
        """Judge every smoothing on every fold in one scan of the cells."""
        k = len(self.sizes[0]) - 1
        fold = col(f"fold_{k}")
        bases = self._bases(smoothings)[:, 1:]
        # Only the sign of the odds matters here, so a finite number can stand in for an infinite one.
        base_odds = np.subtract(*np.maximum(bases[::-1], -1e300))
        training = data.cells.where("trains")
        wanted = ["sums_0", "sums_1", "divisor"]
        cells = join_lookup(
            training,
            self.columns,
            COLUMN_KEY,
            wanted,
            uses="n_cells",
            n_elements=2 * (k + 1),
        )
        cells = self._in_view(cells, fold + 1).withColumn(
            "amount", _feature_value(self.on_presence) / col("divisor")
        )
        terms = [
            expr(
                f"amount * ln((sum_1 + {a}D) * (rest_0 + {b}D) / ((sum_0 + {a}D) * (rest_1 + {b}D)))"
            )
            for a, b in (
                (smoothing, smoothing * self._spread) for smoothing in smoothings
            )
        ]
        by_row = _sum_by_row(
            data.rows.where("trains"), cells, ["row_id", "label", f"fold_{k}"], terms
        )
        odds = (
            col("sum")
            + nested_literal(base_odds.tolist(), "array<array<double>>")[fold][
                col("step")
            ]
        )
        judged = (
            by_row.select("label", fold, posexplode("sums").alias("step", "sum"))
            .groupBy("step", fold)
            .agg(count_if((odds > 0) == (col("label") == 1)), count("*"))
        )
        scores = FoldScores(
            np.zeros((len(smoothings), k), np.int64), np.zeros(k, np.int64)
        )
        for step, number, n_correct, n_rows in judged.collect():
            scores.correct[step, number], scores.rows[number] = n_correct, n_rows
        return scores

    @property
    def _spread(self) -> int:
        return 1 if self.on_presence else self.n_columns

    def _in_view(self, frame: DataFrame, view: Column) -> DataFrame:
        """Add ``sum_<class>`` and ``rest_<class>`` to rows that have a column's sums."""
        added = {}
        for label in _CLASSES:
            own = added[f"sum_{label}"] = col(f"sums_{label}")[view]
            whole = nested_literal(
                (self.sizes if self.on_presence else self.totals)[label],
                "array<double>",
            )[view]
            added[f"rest_{label}"] = whole - own if self.on_presence else whole
        return frame.withColumns(added)

    def _bases(self, smoothings: Sequence[float]) -> np.ndarray:
        """An empty row's score by class, view and smoothing: the prior and, on presence, every column's absence."""
        priors = [
            list(map(_log_ratio, sizes, np.sum(self.sizes, axis=0)))
            for sizes in self.sizes
        ]
        bases = np.repeat(np.array(priors)[:, :, None], len(smoothings), axis=2)
        if self.on_presence:
            views = self.columns.withColumn(
                "view", expr("explode(sequence(0, size(sums_0) - 1))")
            )
            alike = (
                self._in_view(views, col("view"))
                .groupBy("view", "sum_0", "sum_1", "rest_0", "rest_1")
                .count()
            )
            steps = alike.select(
                "*",
                posexplode(nested_literal(list(smoothings), "array<double>")).alias(
                    "step", "a"
                ),
            )
            absences = (
                expr(f"sum(count * ln((rest_{c} + a) / (sum_{c} + rest_{c} + 2 * a)))")
                for c in _CLASSES
            )
            for view, step, *absent in (
                steps.groupBy("view", "step").agg(*absences).collect()
            ):
                bases[:, view, step] += absent
        return bases


@dataclass(frozen=True)
class NaiveBayes:
    """``multinomial`` takes values as amounts and refuses negative ones; ``bernoulli`` asks only which
    are above 0. ``strength`` is the additive smoothing. Class priors are not smoothed.
    """

    kind: str = "multinomial"
    strength: float = 1.0

    def sums(self, data: Dataset | CellTable, k: int = 0) -> ClassSums:
        """The sums of all training rows, and of those outside each of k folds."""
        return ClassSums.of(
            data.as_cells(), {"multinomial": False, "bernoulli": True}[self.kind], k
        )

    def fit(self, data: Dataset | CellTable) -> BayesModel:
        return self.sums(data).model(self.strength)

    def cross_validate(
        self, data: Dataset | CellTable, strengths: Sequence[float], k: int
    ) -> FoldScores:
        return self.sums(data, k).cross_validate(data.as_cells(), strengths)

    def tune(
        self, data: Dataset | CellTable, strengths: Sequence[float], k: int
    ) -> TunedModel:
        """A whole grid search from one aggregation, since the folds' sums come with those of all training rows."""
        sums = self.sums(data, k)
        folds = sums.cross_validate(data.as_cells(), strengths)
        return TunedModel(sums.model(strengths[folds.best_step]), strengths, folds)
