"""Folder manifests: materialized tables of all files under a folder, built by paginated listing.

Mounted file systems are listed breadth-first on the executors. Other file systems use Hadoop's paginated
listing, which is only available on the driver; it holds one page at a time and appends it to the table.
"""

import itertools
import os
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, expr, xxhash64

from reeltone import storage
from reeltone.frames import small_frame
from reeltone.session import ship_package

# Maximum number of directory entries a process holds in memory at a time.
PAGE_ENTRIES = 10_000

_ENTRY_SCHEMA = "path string, is_file boolean, n_bytes bigint, modified_micros bigint"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files, including hidden and empty ones, as relative ``path, n_bytes, modified_micros``."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    uri = storage.as_uri(spark, folder)
    entries_df = (
        _list_on_executors(spark, uri)
        if uri.startswith("file:")
        else _list_with_hadoop(spark, folder)
    )
    return entries_df.where("is_file").drop("is_file")


def digest(manifest_df: DataFrame) -> str:
    """Compute a fingerprint of the file paths, sizes and modification times without reading file contents."""
    n_files, combined_hash = manifest_df.agg(
        count("*"), bit_xor(xxhash64(*manifest_df.columns))
    ).first()
    return f"{n_files}-{(combined_hash or 0) % 2**64:016x}"


def diff_manifests(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``path, change`` for files that were ``added``, ``removed`` or ``changed`` between two manifests."""
    diff_df = old_df.exceptAll(new_df).selectExpr("path", "'removed' AS change")
    diff_df = diff_df.union(new_df.exceptAll(old_df).selectExpr("path", "'added'"))
    return diff_df.groupBy("path").agg(
        expr("if(count(*) > 1, 'changed', max(change)) AS change")
    )


def _list_on_executors(spark: SparkSession, uri: str) -> DataFrame:
    ship_package(spark)
    page_size = PAGE_ENTRIES
    n_tasks = spark.sparkContext.defaultParallelism

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, root = storage.resolve_arrow_file_system(uri)
        for batch in batches:
            entries = (
                entry
                for folder in batch["path"].to_pylist()
                for entry in _scan(root, folder)
            )
            for page in itertools.batched(entries, page_size):
                yield pa.record_batch(list(map(list, zip(*page))), schema=batch.schema)

    entries_df = folders_df = small_frame(spark, [("", False, 0, 0)], _ENTRY_SCHEMA)
    n_folders = 1
    while n_folders:
        partitioned_df = (
            folders_df.repartition(min(n_folders, n_tasks), "path")
            if n_folders > 1
            else folders_df
        )
        children_df = storage.materialize(
            partitioned_df.mapInArrow(list_children, _ENTRY_SCHEMA)
        )
        entries_df = entries_df.unionByName(children_df)
        folders_df = children_df.where(~col("is_file"))
        n_folders = folders_df.count()
    return entries_df


def _scan(root: str, folder: str) -> Iterator[tuple[str, bool, int, int]]:
    with os.scandir(posixpath.join(root, folder)) as entries:
        for entry in entries:
            status = entry.stat(follow_symlinks=entry.is_file())
            yield posixpath.join(
                folder, entry.name
            ), not entry.is_dir(), status.st_size, status.st_mtime_ns // 1000


def _list_with_hadoop(spark: SparkSession, root: str) -> DataFrame:
    manifest_path = storage.scratch_path(spark, "manifest")
    entries = itertools.chain([("", False, 0, 0)], storage.walk(spark, root))
    for page in itertools.batched(entries, PAGE_ENTRIES):
        small_frame(spark, page, _ENTRY_SCHEMA).coalesce(1).write.parquet(
            manifest_path, "append"
        )
    return spark.read.schema(_ENTRY_SCHEMA).parquet(manifest_path)
