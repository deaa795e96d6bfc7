"""Jobs that index, compress and concatenate the stored matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_add, when

from reeltone.frames import small_frame
from reeltone.operators import matrix
from reeltone.operators.ordering import number_rows
from reeltone.registry import job
from reeltone.schema import CUES, MATRIX_KEY, MODEL_MATRIX
from reeltone.session import run_concurrently
from reeltone.sources.line_files import write_feature_names
from reeltone.sources.outputs import open_output
from reeltone.sources.tables import read_table
from reeltone.storage import materialize


@job
def feature_name_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the position, name and non-zero row count of every TF-IDF and cue column.

    The index maps model weights to feature names and reveals unused columns. Writes the text file
    ``feature_names``, with one name per line in position order.
    """
    out = open_output(spark, source, output, "feature_name_index")
    rows = read_table(spark, source, "matrix_rows")
    term_cells = (
        read_table(spark, source, "tf_cells")
        .where(col("weight") != 0)
        .join(rows, "row_id", "left_semi")
    )
    cue_names = small_frame(spark, enumerate(CUES), "col_id bigint, feature string")

    def with_feature_stats(
        names: DataFrame, cells: DataFrame, is_cue: bool
    ) -> DataFrame:
        counts = cells.groupBy("col_id").agg(count("*").alias("nonzero_rows"))
        return (
            names.join(counts, "col_id", "left")
            .fillna(0, "nonzero_rows")
            .withColumn("is_cue", lit(is_cue))
        )

    features = with_feature_stats(
        read_table(spark, source, "feature_names"), term_cells, False
    ).unionByName(
        with_feature_stats(cue_names, matrix.dense_to_cells(rows, CUES), True)
    )
    index = number_rows(materialize(features), ["is_cue", "col_id"], "position").select(
        "position",
        when(~col("is_cue"), col("col_id")).alias("col_id"),
        "feature",
        "nonzero_rows",
    )
    write_feature_names(out, "feature_names", index, "position")
    return index


@job
def compress_matrix_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert the TW-IDF matrices to compressed sparse row (CSR) format, summing duplicates and dropping zeros.

    Sparse matrix libraries load this format. Writes ``matrices``, partitioned by matrix and split, and
    their ``shapes``. ``operators.matrix.expand_rows`` converts the stored rows back to cells.
    """
    out = open_output(spark, source, output, "compress_matrix_rows")
    entries = read_table(spark, source, "tw_cells")
    rows = read_table(spark, source, "matrix_rows").select("row_id", "split_name")
    compressed = matrix.compress_rows(entries, rows, matrix.matrix_names(entries))
    col_counts = entries.groupBy(*MATRIX_KEY).agg(
        try_add(F.max("col_id"), lit(1)).alias("n_cols")
    )
    row_counts = compressed.groupBy(*MATRIX_KEY, "split_name").agg(
        count("*").alias("n_rows")
    )
    matrices, _ = run_concurrently(
        spark,
        lambda: out.table("matrices", compressed, [*MATRIX_KEY, "split_name"]),
        lambda: out.table("shapes", row_counts.join(col_counts, list(MATRIX_KEY))),
    )
    return matrices.select(*MATRIX_KEY, "row_id", "row_start", "col_ids", "weights")


@job
def concat_feature_blocks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Concatenate the TF-IDF, TW-IDF and cue blocks horizontally under a single column index.

    This lets one model train on all three feature sets. Writes ``matrix`` and ``blocks``, which holds
    the first and last position of each block.
    """
    out = open_output(spark, source, output, "concat_feature_blocks")
    rows = read_table(spark, source, "matrix_rows")
    blocks = {
        "tf": read_table(spark, source, "tf_cells"),
        "tw": matrix.filter_matrix(
            read_table(spark, source, "tw_cells"), *MODEL_MATRIX
        ),
        "cue": matrix.dense_to_cells(rows, CUES),
    }
    cue_columns = small_frame(
        spark,
        [("cue", col_id) for col_id in range(len(CUES))],
        "block string, col_id bigint",
    )
    cells, columns = matrix.hstack_matrices(blocks, cue_columns)
    nonzero_cells = cells.where(col("weight") != 0).join(rows, "row_id", "left_semi")
    combined, _ = out.tables(
        matrix=nonzero_cells.select("row_id", "position", "block", "weight"),
        blocks=columns.groupBy("block").agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        ),
    )
    return combined
