"""Graph-of-words feature jobs that build TW-IDF matrices for window sizes 1 to 5.

See ``sources.twidf_store`` for the output layout and for reading a single matrix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltone.frames import union_all
from reeltone.functions.cleaning import graph_words
from reeltone.functions.text import replace_br_tags
from reeltone.operators.cues import graph_cues
from reeltone.operators.splits import with_split_name
from reeltone.operators.word_graph import word_statistics
from reeltone.registry import job
from reeltone.session import map_concurrently
from reeltone.sources import twidf_store
from reeltone.sources.lexicons import read_stop_words, read_symbols_by_category
from reeltone.sources.outputs import OutputFolder, open_output
from reeltone.sources.reviews import labelled, read_corpus
from reeltone.storage import materialize

ALL_SPLITS = ("fit", "holdout", "test")
# Maps each separate fit to (matrix used to compute the word statistics, matrix to predict on).
SEPARATE_FITS = {"final": ("labelled", "test"), "trial": ("fit", "holdout")}


def _prepare_reviews(spark: SparkSession, source: str, text: Column) -> DataFrame:
    """Materialize each review's split, label, cues and the ``words`` tokenized from ``text``."""
    words = graph_words(text, read_stop_words(spark, source)).alias("words")
    # Cells are written by split, and sorting the reviews now is cheaper than sorting their cells at write time.
    corpus = with_split_name(read_corpus(spark, source)).sortWithinPartitions(
        "split_name"
    )
    tokenized_df = corpus.select("review_id", "split_name", "label", words, "text")
    return materialize(
        graph_cues(tokenized_df, read_symbols_by_category(spark, source))
    )


def _export_standardised(
    out: OutputFolder,
    parts: tuple[str, ...],
    variants: Sequence[str],
    fit_splits: Sequence[str],
) -> None:
    """Export the requested matrix variants, standardising all parts with the moments of ``fit_splits``."""
    if "standardised" in variants:
        twidf_store.write_standardised(out, fit_splits)
    for variant in variants:
        twidf_store.export_matrices(
            out, parts, {"plain": False, "standardised": True}[variant]
        )


def _write_joint_matrices(out: OutputFolder, source: str) -> DataFrame:
    documents = _prepare_reviews(out.spark, source, col("text"))
    return twidf_store.write_matrices(
        out, documents, word_statistics(documents, labelled(documents).count())
    )


@job
def twidf_features_joint(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    export: Sequence[str] = (),
) -> DataFrame:
    """Compute TW-IDF weights using word statistics from both the labelled and the test reviews.

    A word is weighted by its number of distinct neighbours, which, unlike term frequency, does not grow with
    repetition alone. Writes the labelled, test, fit and holdout matrices for every window, with cues and column
    names. ``export`` accepts ``plain`` and ``standardised`` to also write each matrix as a separate table.
    """
    out = open_output(spark, source, output, "twidf_features_joint")
    weights = _write_joint_matrices(out, source)
    _export_standardised(out, tuple(twidf_store.SPLITS_BY_PART), export, ALL_SPLITS)
    return weights


@job
def standardise_joint_twidf(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute z-scores of the joint TW-IDF weights and their 25 cues for window sizes 1 to 5.

    Each column's mean and standard deviation are computed once over all reviews, so all splits share the
    same scale. In addition to the outputs of ``twidf_features_joint``, writes these ``moments``
    and the ``standardised_cells`` of the labelled, test, fit and holdout matrices.
    """
    out = open_output(spark, source, output, "standardise_joint_twidf")
    _write_joint_matrices(out, source)
    return twidf_store.write_standardised(out, ALL_SPLITS).drop("col_id")


@job
def twidf_features_separate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    export: Sequence[str] = (),
) -> DataFrame:
    """Compute TW-IDF weights using word statistics from the training reviews only, to avoid leakage.

    ``final`` is fitted on the labelled reviews and also transforms the test reviews; ``trial`` is
    fitted on the fit split and also transforms the holdout split. Each writes two matrices per
    window to a subfolder named after it. See ``twidf_features_joint`` for ``export``.
    """
    out = open_output(spark, source, output, "twidf_features_separate")
    documents = _prepare_reviews(spark, source, replace_br_tags(col("text")))
    n_labelled = labelled(documents).count()

    def run_fit(fit_name: str) -> DataFrame:
        fit_splits, scoring_splits = (
            twidf_store.SPLITS_BY_PART[part] for part in SEPARATE_FITS[fit_name]
        )
        folder = OutputFolder(spark, out.path(fit_name))
        is_included = col("split_name").isin(*fit_splits, *scoring_splits)
        statistics = word_statistics(
            documents.where(col("split_name").isin(*fit_splits)), n_labelled
        )
        weights = twidf_store.write_matrices(
            folder, documents.where(is_included), statistics
        )
        _export_standardised(folder, SEPARATE_FITS[fit_name], export, fit_splits)
        return weights.select(lit(fit_name).alias("fit_name"), "*")

    return union_all(map_concurrently(spark, run_fit, SEPARATE_FITS))
