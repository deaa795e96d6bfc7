"""The catalogue of jobs that the command line offers."""

import functools
import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from reeltone import driver_memory
from reeltone.sources.folders import InputFolder

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("reeltone.plans", "reeltone.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List ``function`` in the catalogue under its own name.

    The steps of each run share one ``InputFolder``, and the driver is swept from the first of them to the last.
    """

    @functools.wraps(function)
    def run(spark: SparkSession, source: str, *arguments, **options) -> DataFrame:
        with driver_memory.swept(spark):
            return function(spark, InputFolder(source), *arguments, **options)

    _jobs[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Every job by name."""
    for name in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(name).__path__, f"{name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_equivalent_sql(function: Job) -> str | None:
    """The DuckDB query that states a job's result, if ``<job>.sql`` lies beside the job's module."""
    file = resources.files(function.__module__) / f"{function.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
