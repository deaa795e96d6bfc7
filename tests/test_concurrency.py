"""Tests for concurrent steps: the limit shared by nested calls, error propagation and driver memory release."""

import time

import pytest

from reeltone import driver_memory
from reeltone.session import MAX_CONCURRENT_STEPS, run_concurrently, map_concurrently


def test_nested_steps_share_concurrency_limit_and_preserve_order(spark):
    running = set()
    running_counts = []
    indices = range(MAX_CONCURRENT_STEPS + 1)

    def record_concurrency(key):
        running.add(key)
        time.sleep(0.1)
        running_counts.append(len(running))
        running.remove(key)
        return key

    keys = [[(outer, inner) for inner in indices] for outer in indices]
    assert (
        map_concurrently(
            spark,
            lambda group: map_concurrently(spark, record_concurrency, group),
            keys,
        )
        == keys
    )
    assert 1 < max(running_counts) <= MAX_CONCURRENT_STEPS


def test_nested_step_error_propagates_to_caller(spark):
    divisors = [[1, 0]] * (2 * MAX_CONCURRENT_STEPS)
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            lambda group: map_concurrently(spark, lambda divisor: 1 / divisor, group),
            divisors,
        )


def test_driver_releases_unused_heap_while_step_runs(spark, monkeypatch):
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    buffers = []
    runtime.gc()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    run_concurrently(spark, lambda: time.sleep(1))
    heap_threshold = runtime.totalMemory() + 2**28
    while runtime.totalMemory() < heap_threshold:
        buffers.append(spark._jvm.java.nio.ByteBuffer.allocate(2**26))
    for buffer in buffers:
        spark.sparkContext._gateway.detach(buffer)
    time.sleep(2)  # Py4J releases object references asynchronously.

    def wait_for_heap_to_shrink():
        deadline = time.monotonic() + 60
        while runtime.totalMemory() >= heap_threshold and time.monotonic() < deadline:
            time.sleep(0.1)
        return runtime.totalMemory()

    assert run_concurrently(spark, wait_for_heap_to_shrink)[0] < heap_threshold


def test_driver_can_trim_native_heap(spark):
    assert driver_memory._get_native_heap_trimmer(spark)().startswith(
        "Trim native heap"
    )
