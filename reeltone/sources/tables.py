"""Helpers for reading the Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from reeltone import storage
from reeltone.schema import TABLES


def table_path(source: str, name: str) -> str:
    """Return the path of input table ``name``, which may be a single file or a folder of files."""
    return f"{str(source).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    return storage.exists(spark, table_path(source, name))


def require_table(spark: SparkSession, source: str, name: str) -> str:
    """Return the table's path, raising ``FileNotFoundError`` if it does not exist."""
    if not has_table(spark, source, name):
        raise FileNotFoundError(
            f"this job needs the table {table_path(source, name)} ({TABLES[name]})"
        )
    return table_path(source, name)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(require_table(spark, source, name))


def spread(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by ``key`` if ``path`` has only a few small files, so expensive per-row work uses all cores.

    The shuffle is skipped if the table is large enough for the scan to use every core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = storage.measure(df.sparkSession, path)
    return (
        df.repartition(parallelism, key)
        if n_files < parallelism and n_bytes < parallelism * storage.TASK_BYTES
        else df
    )
