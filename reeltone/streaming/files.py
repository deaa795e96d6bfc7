"""Helpers for reading input tables as file streams and running queries with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reeltone import storage
from reeltone.schema import TABLES
from reeltone.sources.tables import require_table

FILES_PER_BATCH = 1_000


def read_table_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read ``table`` as a Parquet file stream, with at most ``files_per_batch`` files per micro-batch."""
    path = require_table(spark, source, table)
    if not storage.is_folder(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"  # The file source accepts a folder or a glob, but not a plain file path.
    return (
        spark.readStream.schema(TABLES[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter, store: str) -> None:
    """Process every file that arrived since the last run on ``store``, then stop."""
    query = (
        writer.option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame, store: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run ``process_batch`` on all available data. A restart may replay the last micro-batch with the same batch ID."""
    run_available_now(stream_df.writeStream.foreachBatch(process_batch), store)
