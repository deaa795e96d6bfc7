"""Helpers for reducing the memory footprint of idle Python workers.

Workers are reused across tasks, and an executor has one per core for DataFrame UDFs and another for RDD passes.
Their allocators retain freed memory, so the peak usage of non-overlapping steps would otherwise accumulate.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def release_unused_memory() -> None:
    """Release memory freed by Arrow and NumPy back to the operating system."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def release_memory_after(results: Iterable[T]) -> Iterator[T]:
    """Yield a task's results, then release the worker's unused memory."""
    yield from results
    release_unused_memory()
