"""Scale the columns of a sparse matrix without densifying it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    var_pop,
    when,
)

from reeltone.operators.matrix import column_key, keep_columns


@dataclass(frozen=True)
class Moments:
    """Aggregate expressions for a sparse column of length ``n_rows``: non-null ``stored`` values and implicit zeros."""

    stored: Column
    n_rows: int

    @property
    def mean(self) -> Column:
        return coalesce(F.sum(self.stored), lit(0.0)) / self.n_rows

    @property
    def deviation(self) -> Column:
        return sqrt(self.squared_distances / self.n_rows)

    @property
    def lowest(self) -> Column:
        return least(F.min(self.stored), self._zero_if_any_is_absent)

    @property
    def highest(self) -> Column:
        return greatest(F.max(self.stored), self._zero_if_any_is_absent)

    @property
    def squared_distances(self) -> Column:
        """The sum of squared deviations from the mean; exactly 0 for a constant column.

        Adds the variance within the stored values to the variance between them and the implicit zeros,
        which avoids catastrophic cancellation.
        """
        count = F.count(self.stored)
        variance_terms = (
            var_pop(self.stored)
            + avg(self.stored) ** 2 * (self.n_rows - count) / self.n_rows
        )
        return when(self.lowest == self.highest, 0.0).otherwise(count * variance_terms)

    @property
    def _zero_if_any_is_absent(self) -> Column:
        return when(F.count(self.stored) < self.n_rows, 0.0)


def z_score(
    value: Column, mean_col: str = "mean", stddev_col: str = "deviation"
) -> Column:
    """Return (``value`` - ``mean_col``) / ``stddev_col``, or 0 for a constant column."""
    return when(
        col(stddev_col) > 0, (value - col(mean_col)) / col(stddev_col)
    ).otherwise(0.0)


def column_moments(cells: DataFrame, n_rows: int) -> DataFrame:
    """Compute each column's ``mean``, population standard ``deviation``, and the z-scores of 0, its min and its max."""
    key = column_key(cells)
    moments = Moments(col("weight"), max(n_rows, 1))
    summary = cells.groupBy(*key).agg(
        moments.mean.alias("mean"),
        moments.deviation.alias("deviation"),
        moments.lowest.alias("lowest"),
        moments.highest.alias("highest"),
        F.count("*").alias("n_cells"),
    )
    return summary.select(
        *key,
        "mean",
        "deviation",
        z_score(lit(0.0)).alias("z_absent"),
        z_score(col("lowest")).alias("z_min"),
        z_score(col("highest")).alias("z_max"),
        "n_cells",
    )


def standardise(cells: DataFrame, materialized_moments: DataFrame) -> DataFrame:
    """Replace ``weight`` with its z-score ``z``, and add ``z_absent``, the z-score of the implicit zeros."""
    joined = keep_columns(cells, materialized_moments, "mean", "deviation", "z_absent")
    return joined.select(
        "row_id", *column_key(cells), z_score(col("weight")).alias("z"), "z_absent"
    )


def max_abs_divisors(cells: DataFrame) -> DataFrame:
    """Compute each column's ``divisor``: the max absolute weight of cells flagged ``trains``, or 1 if that is 0."""
    max_abs = F.max(when(col("trains"), F.abs("weight")))
    return cells.groupBy(*column_key(cells.drop("trains"))).agg(
        when(max_abs > 0, max_abs).otherwise(1.0).alias("divisor"),
        F.count("*").alias("n_cells"),
    )


def scale_columns(cells: DataFrame, materialized_divisors: DataFrame) -> DataFrame:
    """Divide each ``weight`` by its column's divisor."""
    joined = keep_columns(cells, materialized_divisors, "divisor")
    return joined.withColumn("weight", col("weight") / col("divisor")).drop("divisor")
