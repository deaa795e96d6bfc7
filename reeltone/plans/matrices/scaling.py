"""Feature scaling jobs for the stored matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, stddev_pop, when

from reeltone.operators import scaling
from reeltone.operators.matrix import sum_entries
from reeltone.operators.splits import is_labelled_in
from reeltone.registry import job
from reeltone.schema import CUES, MATRIX_KEY
from reeltone.session import run_concurrently
from reeltone.sources.outputs import open_output
from reeltone.sources.tables import read_table
from reeltone.storage import materialize


@job
def max_abs_scale(spark: SparkSession, source: str) -> DataFrame:
    """Scale each TW-IDF column by its maximum absolute value over the fit rows.

    This preserves sparsity and lets a regularised model penalise all words equally. Values outside the
    fit split are not clipped.
    """
    rows = read_table(spark, source, "matrix_rows").select(
        "row_id", is_labelled_in("fit").alias("trains")
    )
    cells = materialize(
        sum_entries(read_table(spark, source, "tw_cells")).join(rows, "row_id")
    )
    scaled = scaling.scale_columns(
        cells.drop("trains"), materialize(scaling.max_abs_divisors(cells))
    )
    return scaled.select(*MATRIX_KEY, "row_id", "col_id", col("weight").alias("scaled"))


@job
def standardise_cues(spark: SparkSession, source: str) -> DataFrame:
    """Compute each row's z-score for each of the 27 cues; a constant cue scores 0.

    Cues range from binary flags to character counts in the thousands, so they need a common scale.
    """
    values = read_table(spark, source, "matrix_rows").unpivot(
        "row_id", list(CUES), "cue", "value"
    )
    stddev = when(F.min("value") < F.max("value"), stddev_pop("value"))
    cue_stats = values.groupBy("cue").agg(
        avg("value").alias("mean"), stddev.alias("deviation")
    )
    values_with_stats = values.join(broadcast(cue_stats), "cue")
    return values_with_stats.select(
        "row_id", "cue", scaling.z_score(col("value")).alias("z")
    )


@job
def standardise_sparse_columns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each TW-IDF column's mean, standard deviation and z-score range, including implicit zeros.

    Standardising would make the matrix dense, so the z-score of the implicit zeros is stored once per
    column. Writes the statistics to ``columns`` and the z-score of every stored cell to ``cells``.
    """
    out = open_output(spark, source, output, "standardise_sparse_columns")
    rows = read_table(spark, source, "matrix_rows")
    matched_cells = sum_entries(read_table(spark, source, "tw_cells")).join(
        rows.select("row_id"), "row_id"
    )
    cells, n_rows = run_concurrently(
        spark, lambda: materialize(matched_cells), rows.count
    )
    column_stats = out.table("columns", scaling.column_moments(cells, n_rows))
    out.table("cells", scaling.standardise(cells, column_stats))
    return column_stats.drop("n_cells")
