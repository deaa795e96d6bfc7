"""Jobs that load reviews and incrementally update the stored corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from reeltone import storage
from reeltone.operators.merging import in_arrival_order
from reeltone.operators.ordering import number_rows
from reeltone.registry import job
from reeltone.sources.corpus_store import TermCounts, corpus_table
from reeltone.sources.outputs import open_output
from reeltone.sources.reviews import (
    CORPUS_FOLDERS,
    LABELLED_FOLDERS,
    TEST_FOLDER,
    parse_reviews,
    label_from_folder,
    read_raw_reviews,
    review_file_stem,
    get_submission_sort_column,
)

_FILE_COLUMNS = ("review_id", "folder", "file_name")


def _find_unreadable_files(raw_reviews: DataFrame, *folders: str) -> DataFrame:
    return raw_reviews.where(
        col("folder").isin(*folders) & col("text").isNull()
    ).select(*_FILE_COLUMNS)


@job
def load_labelled_corpus(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the ``pos`` and ``neg`` folders into one table of texts and labels.

    ``position`` numbers the reviews, positive ones first. Writes ``labelled``, and reports rejected
    files in ``unreadable_files`` and ``unknown_folders``.
    """
    out = open_output(spark, source, output, "load_labelled_corpus")
    raw_reviews = read_raw_reviews(spark, source)
    reviews = parse_reviews(raw_reviews, LABELLED_FOLDERS)
    positions = number_rows(
        reviews.select("review_id", "label"), [desc("label"), "review_id"], "position"
    )
    labelled, _, _ = out.tables(
        labelled=positions.drop("label").join(
            reviews.select("review_id", "file_name", "label", "text"), "review_id"
        ),
        unreadable_files=_find_unreadable_files(raw_reviews, *LABELLED_FOLDERS),
        unknown_folders=raw_reviews.where(~col("folder").isin(*CORPUS_FOLDERS)).select(
            *_FILE_COLUMNS
        ),
    )
    return labelled


@job
def load_unlabelled_corpus(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the ``test`` folder into a table, naming each review after its file.

    ``position`` numbers the reviews by id, or by file name for file-based input. ``joint_position``
    continues the labelled corpus's numbering. Writes ``unlabelled`` and ``unreadable_files``.
    """
    out = open_output(spark, source, output, "load_unlabelled_corpus")
    raw_reviews = read_raw_reviews(spark, source)
    reviews = parse_reviews(raw_reviews, (TEST_FOLDER,))
    n_labelled = parse_reviews(raw_reviews, LABELLED_FOLDERS).agg(count("*")).scalar()
    sort_keys = reviews.select(
        "review_id", col(get_submission_sort_column(spark, source)).alias("order")
    )
    positions = number_rows(sort_keys, ["order"], "position")
    unlabelled, _ = out.tables(
        unlabelled=positions.join(reviews, "review_id").select(
            "review_id",
            "position",
            (col("position") + n_labelled).alias("joint_position"),
            review_file_stem().alias("name"),
            "text",
        ),
        unreadable_files=_find_unreadable_files(raw_reviews, TEST_FOLDER),
    )
    return unlabelled


def _read_increments(
    spark: SparkSession, source: str, n_batches: int
) -> list[DataFrame]:
    return in_arrival_order(
        read_raw_reviews(spark, source).where(col("folder").isin(*CORPUS_FOLDERS)),
        n_batches,
    )


@job
def upsert_review_deliveries(
    spark: SparkSession, source: str, store: str | None = None, increments: int = 2
) -> DataFrame:
    """Upsert incoming reviews into the corpus at ``store`` and return the latest version of each file.

    The input is committed in ``increments`` batches. More input folders can be merged into the same
    store later; duplicate and late-arriving records are handled safely.
    """
    corpus = corpus_table(spark, store or storage.scratch_path(spark, "corpus"))
    for batch in _read_increments(spark, source, increments):
        corpus.merge(
            corpus.next_number(), batch.withColumn("label", label_from_folder())
        )
    return corpus.read()


@job
def merge_term_statistics(
    spark: SparkSession, source: str, store: str | None = None, increments: int = 2
) -> DataFrame:
    """Merge incoming reviews into the term counts at ``store`` and return the updated counts.

    This keeps IDF current without recounting the whole corpus. Only the latest version of each file
    is counted: when a text is replaced, its old counts are subtracted.
    """
    counts = TermCounts(spark, store or storage.scratch_path(spark, "term-counts"))
    for batch in _read_increments(spark, source, increments):
        counts.merge(batch)
    return counts.read()
