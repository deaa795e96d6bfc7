"""File operations on any Hadoop file system, and the session's shared scratch space."""

import functools
import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, TypeVar
from urllib.parse import quote, unquote

import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Target input size per task.
TASK_BYTES = 128 * 2**20

_MAX_DRIVER_FILES = 256

_log = logging.getLogger(__name__)


class StorageSize(NamedTuple):
    n_files: int
    n_bytes: int


def once_per_application(
    function: Callable[[SparkSession], T],
) -> Callable[[SparkSession], T]:
    """Memoize ``function`` so that it runs once per Spark application. Thread-safe."""
    cache: dict[str, T] = {}
    lock = threading.Lock()

    @functools.wraps(function)
    def wrapper(spark: SparkSession) -> T:
        app_id = spark.sparkContext.applicationId
        with lock:
            if app_id not in cache:
                cache[app_id] = function(spark)
            return cache[app_id]

    return wrapper


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def as_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute URI using Spark's Hadoop configuration."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path without percent-encoding, as Spark's readers expect."""
    return unquote(as_uri(spark, path))


def resolve_arrow_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI from ``as_uri`` to a PyArrow file system and path for tasks, which have no Spark session."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool, int, int]]:
    """Recursively yield ``(relative_path, is_file, n_bytes, modified_micros)`` using paginated listing."""
    fs, hadoop_path = _resolve(spark, folder)
    stack = [("", fs.listStatusIterator(hadoop_path))]
    while stack:
        prefix, children = stack[-1]
        if not children.hasNext():
            stack.pop()
            continue
        status = children.next()
        path = prefix + status.getPath().getName()
        is_folder = status.isDirectory()
        yield path, not is_folder, status.getLen(), 1000 * status.getModificationTime()
        if is_folder:
            stack.append((f"{path}/", fs.listStatusIterator(status.getPath())))


def measure(spark: SparkSession, path: str) -> StorageSize:
    """Return the file count and total size of a file, or of everything under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return StorageSize(summary.getFileCount(), summary.getLength())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Create ``path`` atomically, skipping the write if it already exists.

    ``write`` populates a hidden sibling staging folder, which is renamed on success. Anything at
    the final path is therefore complete, and nothing is ever overwritten.
    """
    fs, target_dir = _resolve(spark, path)
    if fs.exists(target_dir):
        _log.info("keeping %s from an earlier run", path)
        return
    staging_path = f"{target_dir.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    _, staging_dir = _resolve(spark, staging_path)
    try:
        write(staging_path)
        if fs.exists(target_dir) or not fs.rename(staging_dir, target_dir):
            raise OSError(
                f"could not publish {path}; is another run writing to the same place?"
            )
    except Exception:
        fs.delete(staging_dir, True)
        raise
    _log.info("wrote %s", path)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltone-"))
    return sc.getCheckpointDir()


@once_per_application
def _scratch_folder(spark: SparkSession) -> str:
    folder = f"{_checkpoint_folder(spark).rstrip('/')}/reeltone-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's subfolder of the shared checkpoint folder.

    That subfolder is removed when the application ends.
    """
    return f"{_scratch_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a folder in scratch space, yield its URI and delete it on exit."""
    fs, hadoop_path = _resolve(spark, scratch_path(spark, name))
    fs.mkdirs(hadoop_path)
    try:
        yield fs.makeQualified(hadoop_path).toUri().toASCIIString()
    finally:
        fs.delete(hadoop_path, True)


def read_in_task(uri: str) -> bytes:
    """Read a file's contents, given a URI from ``as_uri``."""
    fs, path = resolve_arrow_file_system(uri)
    with fs.open_input_file(path) as file:
        return file.read()


def scan_in_task(table_path: str, column: str) -> Iterator:
    """Yield the values of a Parquet column one at a time, given a table path from ``qualify_path``."""
    fs, folder = resolve_arrow_file_system(quote(table_path, safe=":/@"))
    for path in sorted(
        info.path for info in fs.get_file_info(pyarrow.fs.FileSelector(folder))
    ):
        if path.endswith(".parquet"):
            with pq.ParquetFile(
                path, filesystem=fs, buffer_size=2**20, pre_buffer=False
            ) as file:
                yield from (
                    row[column][0].as_py()
                    for row in file.iter_batches(1, columns=[column], use_threads=False)
                )


def checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Mark ``rdd`` for checkpointing to the shared checkpoint folder when it is next computed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_checkpoint_folder(spark))
    rdd.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, uses no memory, supports column pruning
    downstream, and has a known size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def count_materialized_rows(df: DataFrame) -> int:
    """Count the rows of a ``materialize`` result. For a few mounted files, use Parquet footers to avoid a Spark job."""
    files = df.inputFiles()
    if len(files) > _MAX_DRIVER_FILES or not all(
        uri.startswith("file:") for uri in files
    ):
        return df.count()
    return sum(
        pq.read_metadata(resolve_arrow_file_system(uri)[1]).num_rows for uri in files
    )


def is_smaller_than(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the total size of the input files of ``df`` is below ``limit_bytes``."""
    total_bytes = 0
    for uri in df.inputFiles():
        total_bytes += measure(df.sparkSession, unquote(uri)).n_bytes
        if total_bytes >= limit_bytes:
            return False
    return True
