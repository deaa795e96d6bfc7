"""Storage layout, readers and writers for a fit's TW-IDF matrices.

The five windows share the same cells and differ only in weight, so they are stored as columns
``weight_1`` to ``weight_5`` of a single ``cells`` table, partitioned by split. Reading one matrix scans
only its own partitions and weight column. The 25 cue columns follow the word columns in every matrix.

Standardised matrices use the same layout, as ``z_1`` to ``z_5`` of ``standardised_cells``. For each column
and window, ``moments`` has ``mean_<w>``, ``deviation_<w>`` and the z-score of an implicit zero, ``z_absent_<w>``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from reeltone.frames import columns_except, small_frame
from reeltone.operators import scaling
from reeltone.operators.joins import join_lookup
from reeltone.operators.matrix import dense_to_cells
from reeltone.operators.ordering import number_rows
from reeltone.operators.word_graph import WINDOWS, degrees, twidf_weight
from reeltone.schema import GRAPH_CUES
from reeltone.session import run_concurrently
from reeltone.sources.outputs import OutputFolder
from reeltone.storage import materialize

WEIGHT_COLUMNS = tuple(f"weight_{window}" for window in WINDOWS)
Z_SCORE_COLUMNS = tuple(f"z_{window}" for window in WINDOWS)

# The splits that make up each of a window's matrices.
SPLITS_BY_PART = {
    "labelled": ("fit", "holdout"),
    "test": ("test",),
    "fit": ("fit",),
    "holdout": ("holdout",),
}


def write_matrices(
    output: OutputFolder, documents_df: DataFrame, word_stats_df: DataFrame
) -> DataFrame:
    """Write ``columns``, ``cells`` and ``rows`` for the documents' ``words`` and cues; return the word cells.

    ``word_stats_df`` defines the vocabulary and provides each word's IDF.
    """
    spark = output.spark
    word_stats_df = materialize(word_stats_df.dropna(subset="idf"))
    n_words = word_stats_df.count()
    vocab_df = number_rows(word_stats_df, ["term"], "col_id").select(
        "col_id", col("term").alias("feature"), "cf", "idf"
    )
    cue_columns_df = small_frame(
        spark, enumerate(GRAPH_CUES, n_words), "col_id bigint, feature string"
    )
    columns_df = output.table(
        "columns", vocab_df.unionByName(cue_columns_df, allowMissingColumns=True)
    )

    term_lookup_df = columns_df.where(col("col_id") < n_words).withColumnRenamed(
        "feature", "term"
    )
    degrees_df = degrees(documents_df.select("review_id", "split_name", "words"))
    word_cells_df = join_lookup(
        degrees_df, term_lookup_df, ["term"], ["col_id", "idf"], uses="cf"
    ).select(
        "review_id",
        "split_name",
        "term",
        "col_id",
        *(twidf_weight(w).alias(name) for w, name in zip(WINDOWS, WEIGHT_COLUMNS)),
    )
    cue_cells_df = dense_to_cells(
        documents_df, GRAPH_CUES, ["review_id", "split_name"]
    ).select(
        "review_id",
        "split_name",
        (col("col_id") + n_words).alias("col_id"),
        *map(col("weight").alias, WEIGHT_COLUMNS),
    )
    cells_df, _ = run_concurrently(
        spark,
        lambda: output.table(
            "cells",
            word_cells_df.unionByName(cue_cells_df, allowMissingColumns=True),
            ["split_name"],
        ),
        lambda: output.table(
            "rows", documents_df.select("review_id", "split_name", "label", *GRAPH_CUES)
        ),
    )
    return cells_df.where(col("col_id") < n_words).select(
        "review_id", "term", *WEIGHT_COLUMNS
    )


def _read_cells(spark: SparkSession, path: str, value_cols: Sequence[str]) -> DataFrame:
    fields = [
        "review_id bigint",
        "col_id bigint",
        *(f"{name} double" for name in value_cols),
        "split_name string",
    ]
    return spark.read.schema(", ".join(fields)).parquet(path)


def write_standardised(output: OutputFolder, splits: Sequence[str]) -> DataFrame:
    """Write the ``moments`` of the rows in ``splits``, and all rows' ``standardised_cells`` on that one scale.

    Returns those cells with their ``block``, ``word`` or ``cue``, and ``feature``. Cues have a cell in every row.
    """
    rows_df = output.read("rows")
    columns_df = output.read("columns")
    in_splits = col("split_name").isin(*splits)
    n_rows = max(rows_df.where(in_splits).count(), 1)
    n_words = columns_df.count() - len(GRAPH_CUES)
    cues_df = rows_df.select(
        "review_id",
        "split_name",
        posexplode(array(*GRAPH_CUES)).alias("place", "value"),
    )
    cells_df = (
        _read_cells(output.spark, output.path("cells"), WEIGHT_COLUMNS)
        .where(col("col_id") < n_words)
        .union(
            cues_df.select(
                "review_id",
                col("place") + n_words,
                *map(col("value").alias, WEIGHT_COLUMNS),
                "split_name",
            )
        )
    )

    def build_window_columns(
        prefix: str, build_expr: Callable[[int], Column]
    ) -> list[Column]:
        return [build_expr(window).alias(f"{prefix}_{window}") for window in WINDOWS]

    def z_score(value: Column, window: int) -> Column:
        return scaling.z_score(value, f"mean_{window}", f"deviation_{window}")

    moments_by_window = {
        w: scaling.Moments(when(in_splits, col(f"weight_{w}")), n_rows) for w in WINDOWS
    }
    stats_df = cells_df.groupBy("col_id").agg(
        *build_window_columns("mean", lambda window: moments_by_window[window].mean),
        *build_window_columns(
            "deviation", lambda window: moments_by_window[window].deviation
        ),
        count("*").alias("n_cells"),
    )
    block = when(col("col_id") < n_words, "word").otherwise("cue").alias("block")
    features_df = (
        columns_df.select("col_id", block, "feature")
        .join(stats_df, "col_id", "left")
        .fillna(0)
    )
    moments_df = output.table(
        "moments",
        features_df.select(
            "*", *build_window_columns("z_absent", lambda w: z_score(lit(0.0), w))
        ),
    )
    z_scores_df = join_lookup(
        cells_df,
        moments_df,
        ["col_id"],
        columns_except(features_df, "col_id"),
        uses="n_cells",
    ).select(
        *("review_id", "col_id", "block", "feature", "split_name"),
        *build_window_columns(
            "z", lambda window: z_score(col(f"weight_{window}"), window)
        ),
    )
    return output.table("standardised_cells", z_scores_df, ["split_name"])


def read_matrix(
    spark: SparkSession,
    location: str,
    window: int,
    part: str,
    standardised: bool = False,
) -> DataFrame:
    """Read one matrix as ``row_id, col_id, weight`` cells; ``part`` is a key of ``SPLITS_BY_PART``.

    If ``standardised`` is set, return the z-score ``z`` computed by ``write_standardised`` instead of the weight.
    """
    table, value_col = (
        ("standardised_cells", "z") if standardised else ("cells", "weight")
    )
    in_part = col("split_name").isin(*SPLITS_BY_PART[part])
    cells_df = _read_cells(
        spark, f"{location}/{table}", [f"{value_col}_{window}"]
    ).where(in_part)
    return cells_df.drop("split_name").toDF("row_id", "col_id", value_col)


def export_matrices(
    output: OutputFolder, parts: tuple[str, ...], standardised: bool
) -> None:
    """Write each matrix as a separate table at ``<plain or standardised>/window_<w>/<part>``."""
    kind = "standardised" if standardised else "plain"
    output.tables(
        **{
            f"{kind}/window_{window}/{part}": read_matrix(
                output.spark, output.location, window, part, standardised
            )
            for window in WINDOWS
            for part in parts
        }
    )
