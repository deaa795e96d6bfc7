"""Limit driver memory usage in jobs with thousands of stages.

The driver's live data is small, but Spark only cleans up the broadcasts and shuffles of completed stages
after a garbage collection, which it triggers every 30 minutes. In between, the JVM keeps growing its heap. The JVM
also retains native memory used by its JIT compilers and terminated threads.
"""

import functools
import gc
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from reeltone.storage import once_per_application
from reeltone.worker_memory import release_unused_memory

# Interval between cleanup passes, and interval after which GC runs even if the heap has not grown.
_CLEANUP_INTERVAL_SECONDS = 0.5
_GC_INTERVAL_SECONDS = 15
# Maximum fraction of wall-clock time spent on GC and, separately, on releasing memory to the OS.
_MAX_TIME_FRACTION = 0.05
# Percentage of heap left free after GC. With the JVM defaults of 40 to 70, the heap can exceed 3x the live data.
_HEAP_FREE_RATIOS = {"MinHeapFreeRatio": 10, "MaxHeapFreeRatio": 50}

# Ensures that only one thread runs cleanup, even with concurrent jobs.
_cleanup_lock = threading.Lock()


def _bind_mbean_method(
    spark: SparkSession, interface: str, name: str, target: object, *values: object
) -> Callable[[], object]:
    """Return a callable that invokes a JVM MBean method. Py4J can only access MBeans by reflection on their interfaces."""
    java = spark._jvm.java
    method = next(
        m
        for m in java.lang.Class.forName(interface).getMethods()
        if m.getName() == name
    )
    java_args = spark.sparkContext._gateway.new_array(java.lang.Object, len(values))
    for index, value in enumerate(values):
        java_args[index] = value
    return functools.partial(method.invoke, target, java_args)


def _get_native_heap_trimmer(spark: SparkSession) -> Callable[[], str] | None:
    """Return a callable that runs ``System.trim_native_heap``, or None if the JVM does not support it."""
    server = spark._jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    trim = _bind_mbean_method(
        spark,
        "javax.management.MBeanServer",
        "invoke",
        server,
        mbean_name,
        "systemTrimNativeHeap",
        None,
        None,
    )
    try:
        trim()
    except Py4JJavaError:
        return None
    return trim


def _call_diagnostic_mbean(spark: SparkSession, name: str, *values: str):
    java = spark._jvm.java
    interface = "com.sun.management.HotSpotDiagnosticMXBean"
    bean = java.lang.management.ManagementFactory.getPlatformMXBean(
        java.lang.Class.forName(interface)
    )
    return _bind_mbean_method(spark, interface, name, bean, *values)()


@contextmanager
def _limit_free_heap(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the JVM's free heap ratios at ``_HEAP_FREE_RATIOS``, if supported. Max heap size is unchanged."""
    with ExitStack() as stack:
        with suppress(Py4JJavaError):
            for option, percentage in _HEAP_FREE_RATIOS.items():
                original_value = _call_diagnostic_mbean(
                    spark, "getVMOption", option
                ).getValue()
                _call_diagnostic_mbean(
                    spark,
                    "setVMOption",
                    option,
                    str(min(int(original_value), percentage)),
                )
                stack.callback(
                    _call_diagnostic_mbean, spark, "setVMOption", option, original_value
                )
        yield


def _throttle(action: Callable[[], None]) -> Callable[[], None]:
    """Wrap ``action``, skipping calls as needed to stay within ``_MAX_TIME_FRACTION`` of wall-clock time."""
    next_run_at = time.monotonic()

    def throttled() -> None:
        nonlocal next_run_at
        if (started_at := time.monotonic()) >= next_run_at:
            action()
            next_run_at = (
                started_at + (time.monotonic() - started_at) / _MAX_TIME_FRACTION
            )

    return throttled


class _MemoryCleaner:
    def __init__(self, spark: SparkSession):
        self._runtime = spark._jvm.java.lang.Runtime.getRuntime()
        self._trim = _get_native_heap_trimmer(spark)
        self._heap_bytes = self._runtime.totalMemory()
        self._collected_at = time.monotonic()
        self._collect_if_due, self._hand_back_if_due = _throttle(
            self._collect
        ), _throttle(self._hand_back)

    def sweep(self) -> None:
        """Run one cleanup pass. GC triggers on heap growth and on a timer, since a heap at max size cannot grow."""
        heap_bytes = self._runtime.totalMemory()
        self._heap_bytes = min(self._heap_bytes, heap_bytes)
        if (
            heap_bytes > self._heap_bytes
            or time.monotonic() > self._collected_at + _GC_INTERVAL_SECONDS
        ):
            self._collect_if_due()
        self._hand_back_if_due()

    def _collect(self) -> None:
        gc.collect()  # Uncollected Python objects keep query plans alive in the JVM.
        self._runtime.gc()
        self._heap_bytes, self._collected_at = (
            self._runtime.totalMemory(),
            time.monotonic(),
        )

    def _hand_back(self) -> None:
        release_unused_memory()
        if self._trim:
            self._trim()


@once_per_application
def _sweeper(spark: SparkSession) -> _MemoryCleaner:
    return _MemoryCleaner(spark)


def _run_cleanup_loop(spark: SparkSession, ended: threading.Event) -> None:
    while not ended.wait(_CLEANUP_INTERVAL_SECONDS):
        if _cleanup_lock.acquire(blocking=False):
            try:
                with _limit_free_heap(spark):
                    while not ended.is_set():
                        _sweeper(spark).sweep()
                        ended.wait(_CLEANUP_INTERVAL_SECONDS)
            finally:
                _cleanup_lock.release()


@contextmanager
def swept(spark: SparkSession) -> Iterator[None]:
    """While the context is active, run driver GC and release free memory to the OS in a background thread.

    This is a no-op in local mode, where tasks would immediately need the same memory again.
    """
    if spark.sparkContext.master.partition("[")[0] == "local":
        yield
        return
    ended = threading.Event()
    thread = threading.Thread(
        target=_run_cleanup_loop,
        args=(spark, ended),
        name="driver sweeper",
        daemon=True,
    )
    thread.start()
    try:
        yield
    finally:
        ended.set()
        thread.join()
