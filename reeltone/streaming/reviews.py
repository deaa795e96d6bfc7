"""Streaming jobs for review classification, token counts and TW-IDF features.

Each job keeps its tables and its checkpoint under ``store``. A rerun on the same store processes
only new files. No job uses a watermark, so late data is never dropped.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltone.functions.cleaning import graph_words
from reeltone.functions.text import replace_br_tags
from reeltone.models.presence_bayes import COUNTS_SCHEMA, PresenceBayes, count_tokens
from reeltone.operators import word_graph
from reeltone.operators.joins import join_lookup
from reeltone.operators.merging import add_counts, latest_delivery
from reeltone.registry import job
from reeltone.sources.lexicons import read_stop_words
from reeltone.sources.merge_table import MergeTable
from reeltone.sources.outputs import OutputFolder
from reeltone.sources.reviews import (
    LABELLED_FOLDERS,
    TEST_FOLDER,
    parse_reviews,
    read_reviews,
)
from reeltone.sources.tables import spread, table_path
from reeltone.storage import scratch_path
from reeltone.streaming.files import (
    FILES_PER_BATCH,
    run_available_now,
    run_foreach_batch,
    read_table_stream,
)

STREAM_WINDOW = 4


def _read_review_stream(
    spark: SparkSession, source: str, files_per_batch: int, folders: tuple[str, ...]
) -> DataFrame:
    raw_df = read_table_stream(spark, source, "review_files", files_per_batch)
    return parse_reviews(
        spread(raw_df, table_path(source, "review_files"), "review_id"), folders
    )


@job
def stream_classify_reviews(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Classify the latest version of each test file with the baseline model.

    The model is trained on the first run and reused on later runs.
    """
    store = store or scratch_path(spark, "classifications")
    counts_df = OutputFolder(spark, store).stage(
        "token_counts",
        lambda: count_tokens(read_reviews(spark, source, LABELLED_FOLDERS)),
    )
    model = PresenceBayes.from_counts(counts_df)
    classifications_table = MergeTable(
        spark,
        f"{store}/classifications",
        "file_name string, review_id bigint, modified_at timestamp, score_0 double, score_1 double, prediction int",
        functools.partial(latest_delivery, key=["file_name"]),
    )
    stream_df = _read_review_stream(spark, source, files_per_batch, (TEST_FOLDER,))
    run_foreach_batch(
        stream_df.select("file_name", "review_id", "modified_at", "text"),
        store,
        lambda batch_df, batch_id: classifications_table.merge(
            batch_id, model.classify(batch_df)
        ),
    )
    return classifications_table.read().drop("modified_at")


@job
def stream_bayes_counts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally train the baseline model on labelled reviews; return each token's counts and log probabilities.

    Only counts are stored, since one new review changes every probability.
    """
    store = store or scratch_path(spark, "token-counts")
    counts_table = MergeTable(
        spark,
        f"{store}/token_counts",
        COUNTS_SCHEMA,
        functools.partial(add_counts, key=["token"]),
    )
    stream_df = _read_review_stream(spark, source, files_per_batch, LABELLED_FOLDERS)
    texts_df = stream_df.select("label", "text")
    run_foreach_batch(
        texts_df,
        store,
        lambda batch_df, batch_id: counts_table.merge(batch_id, count_tokens(batch_df)),
    )
    return PresenceBayes.from_counts(counts_table.read()).tokens


@job
def stream_twidf_features(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally compute the degree and TW-IDF weight (window 4) of each in-vocabulary word per test review.

    The word statistics come from the labelled reviews present at the first run.
    """
    store = store or scratch_path(spark, "twidf-features")
    words = graph_words(
        replace_br_tags(col("text")), read_stop_words(spark, source)
    ).alias("words")

    def compute_word_stats() -> DataFrame:
        labelled_df = read_reviews(spark, source, LABELLED_FOLDERS)
        return word_graph.word_statistics(
            labelled_df.select(words), labelled_df.count()
        )

    word_stats_df = OutputFolder(spark, store).stage(
        "word_statistics", compute_word_stats
    )
    stream_df = _read_review_stream(spark, source, files_per_batch, (TEST_FOLDER,))
    degrees_df = word_graph.degrees(
        stream_df.select("review_id", words), (STREAM_WINDOW,)
    )
    features_df = join_lookup(
        degrees_df, word_stats_df, ["term"], ["idf"], uses="cf"
    ).select(
        "review_id",
        "term",
        col(f"degree_{STREAM_WINDOW}").alias("degree"),
        word_graph.twidf_weight(STREAM_WINDOW).alias("weight"),
    )
    run_available_now(
        features_df.writeStream.format("parquet").option("path", f"{store}/features"),
        store,
    )
    return spark.read.schema(features_df.schema).parquet(f"{store}/features")
