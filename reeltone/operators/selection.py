"""Feature selection: score the columns of a sparse matrix by how well they separate the two classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide, when

from reeltone.frames import columns_except
from reeltone.operators.ordering import number_rows, top_rows, with_exclusive_cumsum
from reeltone.operators.scaling import Moments
from reeltone.storage import materialize


def with_labels(cells: DataFrame, train_rows: DataFrame) -> DataFrame:
    """Left-join ``label`` from the training rows. Other cells get a null label and count towards neither class."""
    return cells.join(train_rows.select("row_id", "label"), "row_id", "left")


def _by_column(labelled_cells: DataFrame):
    return labelled_cells.groupBy(
        *columns_except(labelled_cells, "row_id", "label", "weight")
    )


def _weight_for_label(label: int) -> Column:
    return when(col("label") == label, col("weight"))


def chi_square(labelled_cells: DataFrame, class_sizes: tuple[int, int]) -> DataFrame:
    """Compute ``sum_0, sum_1, chi2, n_cells`` for each column with a positive total weight.

    Weights are treated as observed frequencies: a class's expected frequency is the column total times its
    fraction of the rows. ``class_sizes`` holds the row count of each class.
    """
    sums = _by_column(labelled_cells).agg(
        *(
            F.sum(_weight_for_label(label).otherwise(0.0)).alias(f"sum_{label}")
            for label in (0, 1)
        ),
        count("*").alias("n_cells"),
    )
    total = col("sum_0") + col("sum_1")
    chi2 = lit(0.0)
    for label, size in enumerate(class_sizes):
        if size:
            expected = total * (size / sum(class_sizes))
            chi2 += try_divide((col(f"sum_{label}") - expected) ** 2, expected)
    return sums.where(total > 0).withColumn("chi2", chi2)


def best_by_chi_square(
    labelled_cells: DataFrame, class_sizes: tuple[int, int], k: int
) -> DataFrame:
    """Select the top ``k`` columns by chi-square score, breaking ties by highest column key.

    Scores are rounded to nine decimals so that floating-point summation order does not affect the ranking.
    """
    key = columns_except(labelled_cells, "row_id", "label", "weight")
    scores = chi_square(labelled_cells, class_sizes).select(
        *key, "n_cells", F.round("chi2", 9).alias("chi2")
    )
    return top_rows(materialize(scores), k, "chi2", [desc(name) for name in key])


def anova_f(labelled_cells: DataFrame, class_sizes: tuple[int, int]) -> DataFrame:
    """Compute the ANOVA ``f_score`` and ``n_cells`` for each column, treating missing cells as 0.

    The score is null if either class is empty or the within-class variance is zero.
    """
    negative, positive = (
        Moments(_weight_for_label(label), max(class_sizes[label], 1))
        for label in (0, 1)
    )
    n = negative.n_rows + positive.n_rows
    ss_between = (negative.mean - positive.mean) ** 2 * (
        negative.n_rows * positive.n_rows / n
    )
    ss_within = negative.squared_distances + positive.squared_distances
    f_score = when(lit(all(class_sizes)), try_divide(ss_between * (n - 2), ss_within))
    return _by_column(labelled_cells).agg(
        f_score.alias("f_score"), count("*").alias("n_cells")
    )


def rank_by_importance(features: DataFrame, threshold: float) -> DataFrame:
    """Add a 1-based ``rank`` by descending ``importance`` (ties to the higher ``col_id``), the ``cumulative``
    importance, and ``in_share``, true up to and including the first feature where ``cumulative`` exceeds ``threshold``.
    """
    ranked = number_rows(features, [desc("importance"), desc("col_id")], "place")
    return with_exclusive_cumsum(
        ranked, ["place"], col("importance"), "carried"
    ).select(
        *features.columns,
        (col("place") + 1).alias("rank"),
        (col("carried") + col("importance")).alias("cumulative"),
        (col("carried") <= threshold).alias("in_share"),
    )
