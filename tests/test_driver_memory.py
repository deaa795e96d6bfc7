"""Tests that driver memory cleanup is active for the whole duration of a job."""

import threading
import time
from unittest.mock import Mock

import pytest

from reeltone import driver_memory, registry
from reeltone.frames import small_frame


@pytest.fixture
def was_swept(spark, monkeypatch) -> threading.Event:
    """Simulate a cluster session and return an event that is set when memory cleanup runs.

    The job registry is patched so that jobs defined during the test do not leak into it.
    """
    event = threading.Event()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(driver_memory, "_sweeper", lambda _: Mock(sweep=event.set))
    monkeypatch.setattr(registry, "_jobs", {})
    return event


def test_cleanup_runs_without_concurrent_steps(spark, tmp_path, was_swept):
    assert registry.job(lambda *_: was_swept.wait(20))(spark, str(tmp_path))


def test_job_failure_restores_heap_free_ratios_and_stops_cleanup(
    spark, tmp_path, was_swept
):
    def get_heap_free_ratios():
        options = "MinHeapFreeRatio", "MaxHeapFreeRatio"
        return [
            int(
                driver_memory._call_diagnostic_mbean(
                    spark, "getVMOption", option
                ).getValue()
            )
            for option in options
        ]

    @registry.job
    def failing_job(*_):
        assert was_swept.wait(20) and get_heap_free_ratios() == [10, 50]
        raise InterruptedError

    original_ratios = get_heap_free_ratios()
    with pytest.raises(InterruptedError):
        failing_job(spark, str(tmp_path))
    assert get_heap_free_ratios() == original_ratios == [40, 70]
    assert "driver sweeper" not in [thread.name for thread in threading.enumerate()]


def test_gc_runs_periodically_when_heap_size_is_stable(spark, monkeypatch):
    cleaner = driver_memory._MemoryCleaner(spark)
    cleaner._runtime = Mock(totalMemory=lambda: cleaner._heap_bytes)
    cleaner.sweep()
    cleaner._runtime.gc.assert_not_called()
    monkeypatch.setattr(
        driver_memory, "time", Mock(monotonic=lambda: time.monotonic() + 60)
    )
    cleaner.sweep()
    cleaner._runtime.gc.assert_called_once()
