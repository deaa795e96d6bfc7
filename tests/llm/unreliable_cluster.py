"""Run the corpus jobs that shuffle or persist data, first normally and then with simulated executor loss.

Retries need a separate Spark config, so this runs as a script: ``python -m tests.llm.unreliable_cluster SOURCE SCRATCH``.
The last line of output is a JSON report.
"""

import hashlib
import json
import sys
import threading

from pyspark.sql import SparkSession

import corpus_pipeline


def simulate_executor_loss(
    spark: SparkSession, stop_event: threading.Event
) -> dict[str, int]:
    """Repeatedly discard all shuffle output and kill running tasks until ``stop_event`` is set."""
    sc = spark.sparkContext._jsc.sc()
    failure_counts = {"shuffles": 0, "tasks": 0}
    # Back off exponentially so the jobs can finish even on a slow machine.
    while not stop_event.wait(1.1 ** failure_counts["shuffles"]):
        sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
        n_tasks = sc.taskScheduler().nextTaskId()
        failure_counts["shuffles"] += 1
        failure_counts["tasks"] += sum(
            sc.killTaskAttempt(task, False, "lost")
            for task in range(n_tasks - 8, n_tasks)
        )
    return failure_counts
