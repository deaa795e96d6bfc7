"""Streaming jobs that consume the live scoring log. ``store`` is used as in ``streaming.reviews``."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    pmod,
    try_divide,
    unix_micros,
)

from reeltone.frames import collect_if_small
from reeltone.operators.merging import add_counts
from reeltone.operators.scoring_log import current_predictions
from reeltone.registry import job
from reeltone.schema import TABLES
from reeltone.session import run_concurrently
from reeltone.sources.line_files import read_labels
from reeltone.sources.merge_table import MergeTable
from reeltone.storage import materialize, scratch_path
from reeltone.streaming.files import (
    FILES_PER_BATCH,
    run_foreach_batch,
    read_table_stream,
)

_SCORING_KEY = ["doc_id", "model", "scored_at"]
_SCORING_FIELDS = "doc_id bigint, model string, scored_at timestamp"
# A batch that spans more days than this skips partition pruning and is deduplicated against all days.
_MAX_LISTED_DAYS = 1000


def failure_table(spark: SparkSession, store: str) -> MergeTable:
    """Return the table of failed scoring events quarantined by ``stream_upsert_predictions``."""
    return MergeTable(spark, f"{store}/failures", _SCORING_FIELDS, DataFrame.distinct)


@job
def stream_upsert_predictions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the current prediction per model and document, quarantining failed scoring events in ``failures``."""
    store = store or scratch_path(spark, "predictions")
    predictions_table = MergeTable(
        spark, f"{store}/predictions", TABLES["model_predictions"], current_predictions
    )
    quarantine_table = failure_table(spark, store)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        failed_df = batch_df.where(col("prediction").isNull()).select(*_SCORING_KEY)
        run_concurrently(
            spark,
            lambda: predictions_table.merge(batch_id, batch_df),
            lambda: quarantine_table.merge(batch_id, failed_df),
        )

    run_foreach_batch(
        read_table_stream(spark, source, "model_predictions", files_per_batch),
        store,
        upsert_batch,
    )
    return predictions_table.read()


def _utc_day() -> Column:
    micros = unix_micros("scored_at")
    micros_per_day = 86_400 * 10**6
    return date_from_unix_date(
        ((micros - pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )


def _daily_counts(scorings: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        scorings.join(labels, "doc_id", "left")
        .groupBy("model", "day")
        .agg(
            count("*").alias("scorings"),
            F.sum("prediction").alias("positives"),
            count("label").alias("labelled"),
            count_if(col("prediction") == col("label")).alias("correct"),
        )
    )


@job
def stream_daily_model_scores(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute each model's scoring event count, positive rate and accuracy per UTC day.

    Events may be duplicated or arbitrarily late, so they are deduplicated against a table partitioned by day
    rather than streaming state. Only new events are added to the daily counts, evaluated against the labels
    available at the start of the run.
    """
    store = store or scratch_path(spark, "daily-scores")
    labels = materialize(read_labels(spark, source))
    schema = f"{_SCORING_FIELDS}, prediction int, day date"
    events_table = MergeTable(
        spark, f"{store}/scorings", schema, DataFrame.distinct, partition_by=("day",)
    )
    daily_counts_table = MergeTable(
        spark,
        f"{store}/daily_counts",
        "model string, day date, scorings bigint, positives bigint, labelled bigint, correct bigint",
        functools.partial(add_counts, key=["model", "day"]),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_if_small(batch_df.select("day").distinct(), _MAX_LISTED_DAYS)
        day_filter = (
            lit(True) if days is None else col("day").isin(days["day"].to_pylist())
        )
        events_table.merge(
            batch_id,
            batch_df.join(
                events_table.read(lambda df: df.where(day_filter)),
                _SCORING_KEY,
                "left_anti",
            ),
        )
        daily_counts_table.follow(
            events_table, functools.partial(_daily_counts, labels=labels)
        )

    stream_df = read_table_stream(
        spark, source, "model_predictions", files_per_batch
    ).dropna(subset="prediction")
    run_foreach_batch(
        stream_df.select(*_SCORING_KEY, "prediction", _utc_day().alias("day")),
        store,
        merge_batch,
    )
    return daily_counts_table.read().select(
        "model",
        "day",
        "scorings",
        (col("positives") / col("scorings")).alias("positive_rate"),
        "labelled",
        try_divide("correct", "labelled").alias("accuracy"),
    )
