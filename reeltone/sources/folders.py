"""Readers for folders of UTF-8 files, producing one row per file.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore,
and they fail on files that cannot be opened. To return a row for all of these, tasks read the
files listed in a manifest directly through Arrow's file systems (local, HDFS, S3, GCS).
"""

import posixpath
import threading

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_extract,
    substr,
    substring_index,
    timestamp_micros,
)

from reeltone import storage
from reeltone.session import ship_package
from reeltone.sources import manifests

TABLE_SUFFIX = ".parquet"

_FILES_PER_TASK = 20_000


class InputFolder(str):
    """Input path of a run. Caches the file listing so that all steps see the same snapshot."""

    def __new__(cls, path: str) -> "InputFolder":
        if isinstance(path, cls):
            return path
        folder = super().__new__(cls, str(path).rstrip("/"))
        folder._manifest, folder._lock = None, threading.Lock()
        return folder

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return a materialized, recursive file listing with ``path, n_bytes, modified_micros``."""
        with self._lock:
            if self._manifest is None:
                self._manifest = manifests.list_files(spark, str(self))
            return self._manifest

    def files(self, spark: SparkSession) -> DataFrame:
        """Return the manifest entries that are not part of a Parquet table."""
        return self.manifest(spark).where(
            ~substring_index("path", "/", 1).endswith(TABLE_SUFFIX)
        )


def list_source_files(spark: SparkSession, source: str, subfolder: str) -> DataFrame:
    """List the files under ``subfolder`` (all files if it is missing) with their relative ``folder`` and ``file_name``."""
    prefix = f"{subfolder}/" if storage.exists(spark, f"{source}/{subfolder}") else ""
    relative_path = substr("path", lit(len(prefix) + 1))
    path_columns = {
        "folder": regexp_extract(relative_path, "(?s)^(.*)/", 1),
        "file_name": substring_index("path", "/", -1),
    }
    return (
        InputFolder(source)
        .files(spark)
        .where(col("path").startswith(prefix))
        .withColumns(path_columns)
    )


def with_texts(files: DataFrame, source: str) -> DataFrame:
    """Add each listed file's ``text`` and ``modified_at``. The result is materialized, so files are read once.

    The text preserves line endings and byte order marks, and is null if the file cannot be opened or is not UTF-8.
    """
    spark = files.sparkSession
    ship_package(spark)
    uri = storage.as_uri(spark, source)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, files.count() // _FILES_PER_TASK
    )

    @arrow_udf("string")
    def read_texts(paths: pa.Array) -> pa.Array:
        fs, root = storage.resolve_arrow_file_system(uri)
        return pa.array(
            [_read(fs, posixpath.join(root, path)) for path in paths.to_pylist()],
            pa.string(),
        )

    new_columns = {
        "text": read_texts("path"),
        "modified_at": timestamp_micros("modified_micros"),
    }
    return storage.materialize(
        files.repartition(n_partitions, "path").withColumns(new_columns)
    )


def _read(fs: pyarrow.fs.FileSystem, path: str) -> str | None:
    try:
        with fs.open_input_file(path) as file:
            return file.read().decode("utf-8")
    except (FileNotFoundError, PermissionError, UnicodeDecodeError):
        return None
