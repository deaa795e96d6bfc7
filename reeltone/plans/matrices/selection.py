"""Feature selection jobs for the stored matrices, scored on the fit split only."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from reeltone.operators import matrix, selection
from reeltone.operators.ordering import number_rows
from reeltone.operators.splits import class_sizes, is_labelled_in
from reeltone.registry import job
from reeltone.schema import MATRIX_KEY
from reeltone.sources.outputs import open_output
from reeltone.sources.tables import read_table
from reeltone.storage import materialize

SELECTED_COLUMNS = 10_000


@job
def chi2_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each TF-IDF column's per-class sums and its chi-square score against the label.

    Only fit rows are used, so selecting features by this score does not leak holdout data.
    """
    fit_df = read_table(spark, source, "matrix_rows").where(is_labelled_in("fit"))
    scores = selection.chi_square(
        selection.with_labels(read_table(spark, source, "tf_cells"), fit_df),
        class_sizes(fit_df),
    )
    named_scores = scores.join(
        read_table(spark, source, "feature_names"), "col_id", "left"
    )
    return named_scores.select("col_id", "feature", "sum_0", "sum_1", "chi2")


@job
def chi2_select_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reduce the TF-IDF matrix to its top 10,000 columns by chi-square, reindexed as ``new_col``.

    Most n-grams are uninformative, and expensive models such as the neural network need low-dimensional
    input. Writes ``columns`` and ``matrix``, the latter partitioned by split.
    """
    out = open_output(spark, source, output, "chi2_select_matrix")
    rows = read_table(spark, source, "matrix_rows")
    cells = read_table(spark, source, "tf_cells")
    fit_df = rows.where(is_labelled_in("fit"))
    top_features = selection.best_by_chi_square(
        selection.with_labels(cells, fit_df), class_sizes(fit_df), SELECTED_COLUMNS
    )
    selected = out.table(
        "columns",
        top_features.withColumn(
            "new_col", row_number().over(Window.orderBy("col_id")) - 1
        ),
    )
    reduced = matrix.with_split(
        matrix.keep_columns(cells.where(col("weight") != 0), selected, "new_col"), rows
    )
    return out.table(
        "matrix",
        reduced.select("row_id", "col_id", "split_name", "new_col", "weight"),
        ["split_name"],
    )


@job
def anova_f_selection(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Select the top 1% of each TW-IDF matrix's columns by ANOVA F-score.

    Chi-square does not apply because TW-IDF weights can be negative. Writes the selected ``columns``
    and the reduced ``matrices``, the latter partitioned by matrix and split.
    """
    out = open_output(spark, source, output, "anova_f_selection")
    rows = read_table(spark, source, "matrix_rows")
    entries = read_table(spark, source, "tw_cells")
    fit_df = rows.where(is_labelled_in("fit"))
    scores = selection.anova_f(
        selection.with_labels(matrix.sum_entries(entries), fit_df), class_sizes(fit_df)
    )
    rounded_scores = materialize(scores.withColumn("rounded", F.round("f_score", 6)))
    ranked = number_rows(
        rounded_scores,
        [desc("rounded"), desc("col_id")],
        "place",
        MATRIX_KEY,
        size="width",
    )
    top_features = ranked.where("f_score IS NOT NULL AND place < width DIV 100")
    rank = (col("place") + 1).cast("int").alias("rank")
    selected = out.table(
        "columns",
        top_features.select(*MATRIX_KEY, "col_id", "f_score", rank, "n_cells"),
    )
    reduced = matrix.with_split(
        matrix.sum_entries(matrix.keep_columns(entries, selected)), rows
    )
    out.table("matrices", reduced, [*MATRIX_KEY, "split_name"])
    return selected.drop("n_cells")
