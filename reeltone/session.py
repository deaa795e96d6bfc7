"""Helpers for creating a SparkSession, shipping this package to executors and running steps concurrently."""

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from reeltone import driver_memory, storage

T = TypeVar("T")
R = TypeVar("R")

# Per-job concurrency limit, including nested steps. Each step holds threads, plans and broadcasts on the driver.
MAX_CONCURRENT_STEPS = 4
# Limit on the combined row count of concurrent steps that each train on their own copy of the data.
MAX_CONCURRENT_ROWS = 2**17

# In threads that run steps, ``turns`` holds the job's semaphore.
_thread_state = threading.local()

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.sql.session.timeZone": "UTC",
    # Training runs many short Python tasks, and over TCP each would wait for a delayed ACK.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the Python call site of every column would triple the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@storage.once_per_application
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, including on executors added later."""
    package_dir = Path(__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive, which spark-submit has already shipped.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{storage.scratch_path(spark, package_dir.name)}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


@contextmanager
def _job_semaphore() -> Iterator[threading.Semaphore]:
    """Yield the job's semaphore. A parent step releases its permit while waiting for its nested steps."""
    semaphore = getattr(_thread_state, "turns", None)
    if semaphore is None:
        yield threading.Semaphore(MAX_CONCURRENT_STEPS)
        return
    semaphore.release()
    try:
        yield semaphore
    finally:
        semaphore.acquire()


def _run_with_semaphore(turns: threading.Semaphore, step: Callable[[], R]) -> R:
    _thread_state.turns = turns
    with turns:
        return step()


def get_step_concurrency(n_rows: int) -> int:
    """Return the concurrency for steps that each train on ``n_rows`` rows; one large step saturates the cluster."""
    return min(max(MAX_CONCURRENT_ROWS // max(n_rows, 1), 1), MAX_CONCURRENT_STEPS)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], R], at_once: int = MAX_CONCURRENT_STEPS
) -> list[R]:
    """Run independent steps concurrently so that short stages do not leave the cluster idle.

    Driver memory held by completed stages is freed while the steps run.
    """
    with driver_memory.swept(spark), _job_semaphore() as semaphore, ThreadPoolExecutor(
        at_once
    ) as pool:
        futures = [
            pool.submit(
                _run_with_semaphore, semaphore, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    step: Callable[[T], R],
    items: Iterable[T],
    at_once: int = MAX_CONCURRENT_STEPS,
) -> list[R]:
    """Apply ``step`` to each item concurrently and return the results in input order."""
    return run_concurrently(
        spark, *(functools.partial(step, item) for item in items), at_once=at_once
    )
