"""Readers for the review corpus, stored as the ``review_files`` table or as folders with one file per review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_replace,
    row_number,
    substring_index,
    xxhash64,
)

from reeltone import storage
from reeltone.frames import columns_except
from reeltone.sources.folders import list_source_files, with_texts
from reeltone.sources.tables import has_table, read_table, spread, table_path

LABELLED_FOLDERS = ("pos", "neg")
TEST_FOLDER = "test"
CORPUS_FOLDERS = (*LABELLED_FOLDERS, TEST_FOLDER)
# Number of hash bits in a path-derived ID. The next higher bit is always set.
HASHED_ID_BITS = 62


def label_from_folder() -> Column:
    """Derive the class label from a review's folder: 1 for ``pos``, 0 for ``neg``, otherwise null."""
    return expr("CASE folder WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END")


def review_file_stem() -> Column:
    """Extract a review's file name up to the first dot."""
    return substring_index("file_name", ".", 1)


def labelled(reviews_df: DataFrame) -> DataFrame:
    """Filter to reviews with a non-null label."""
    return reviews_df.where(col("label").isNotNull())


def read_raw_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Read all raw review files, with the columns of the ``review_files`` table.

    If that table is missing, read the files under ``<source>/reviews``, falling back to ``source``
    itself. ``train/pos`` and ``train/neg`` are normalised to ``pos`` and ``neg``.
    """
    if has_table(spark, source, "review_files"):
        return read_table(spark, source, "review_files")
    reviews_path = f"{source}/reviews"
    root = reviews_path if storage.exists(spark, reviews_path) else source
    if not any(
        storage.exists(spark, f"{root}/{folder}")
        for folder in ("train", *CORPUS_FOLDERS)
    ):
        raise FileNotFoundError(
            f"{source} holds neither review_files.parquet nor review folders"
        )
    return with_texts(
        _with_review_ids(list_source_files(spark, source, "reviews")), source
    ).select(
        "review_id",
        regexp_replace("folder", "^train/(pos|neg)$", "$1").alias("folder"),
        "file_name",
        "text",
        "modified_at",
    )


def _with_review_ids(files_df: DataFrame) -> DataFrame:
    """Add ``review_id`` as a hash of the path, so IDs and splits stay stable when other files are added or removed.

    Hash collisions are resolved by rehashing the later path.
    """
    hashed_id = (
        pmod(xxhash64("folder", "file_name", "attempt"), 2**HASHED_ID_BITS)
        + 2**HASHED_ID_BITS
    )
    is_collision = (
        row_number().over(Window.partitionBy("review_id").orderBy("attempt", "path"))
        > 1
    )
    files_df = files_df.withColumn("attempt", lit(0))
    while True:
        files_df = storage.materialize(
            files_df.withColumn("review_id", hashed_id).withColumn(
                "is_taken", is_collision
            )
        )
        if files_df.where("is_taken").isEmpty():
            return files_df.drop("attempt", "is_taken")
        files_df = files_df.withColumn(
            "attempt", col("attempt") + col("is_taken").cast("int")
        )


def get_submission_sort_column(spark: SparkSession, source: str) -> str:
    """Return the sort key for test reviews: ``review_id`` for table input, otherwise ``file_name``."""
    return "review_id" if has_table(spark, source, "review_files") else "file_name"


def parse_reviews(
    raw_df: DataFrame, folders: tuple[str, ...] | None = None
) -> DataFrame:
    """Filter to ``folders`` (default: all), add ``label`` and replace unreadable (null) text with an empty string."""
    if folders is not None:
        raw_df = raw_df.where(col("folder").isin(*folders))
    return raw_df.select(
        *columns_except(raw_df, "text"),
        coalesce("text", lit("")).alias("text"),
        label_from_folder().alias("label"),
    )


def read_reviews(
    spark: SparkSession, source: str, folders: tuple[str, ...] | None = None
) -> DataFrame:
    """Read the reviews in ``folders`` (default: all), partitioned for parallel text processing."""
    raw_df = read_raw_reviews(spark, source)
    if has_table(spark, source, "review_files"):
        raw_df = spread(raw_df, table_path(source, "review_files"), "review_id")
    return parse_reviews(raw_df, folders)


def read_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Read both the labelled reviews and the unlabelled test reviews."""
    return read_reviews(spark, source, CORPUS_FOLDERS)
