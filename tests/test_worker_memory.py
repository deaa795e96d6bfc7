"""Test that a Python worker releases unused memory when a task finishes."""

import mmap
from pathlib import Path

import numpy as np

from reeltone.worker_memory import release_memory_after


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_fragmented_heap_memory_is_released_after_last_result():
    def task():
        arrays = [np.ones(2**13) for _ in range(2**11)]
        yield resident_bytes(), arrays[63::64]

    ((peak_bytes, retained_arrays),) = release_memory_after(task())
    assert len(retained_arrays) == 32 and resident_bytes() < peak_bytes - 100 * 2**20
