"""Tests that exact jobs match their reference results on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltone.registry import get_all_jobs, get_equivalent_sql
from tests.support.plain_jobs import JOB_NAMES, PlainJobs
from tests.support.tables import assert_same_rows, run_sql

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def runs(request, spark, sample_source, odd_source, empty_source):
    """Submit all selected jobs and yield their futures, keyed by job name and source.

    Jobs run concurrently because a single job would leave most cores idle.
    """
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    sources = (odd_source, empty_source, sample_source)
    pool = ThreadPoolExecutor(6)

    def run_job(name, source):
        return JOBS[name](spark, source).toArrow()

    yield {
        name: {source: pool.submit(run_job, name, source) for source in sources}
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


def get_column_types(table):
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_equivalent_sql(job)]
)
def test_result_equals_sql(runs, name):
    for source, future in runs[name].items():
        actual = future.result()
        expected = run_sql(source, get_equivalent_sql(JOBS[name]))
        assert get_column_types(actual) == get_column_types(expected)
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_result_equals_brute_force(runs, name):
    for source, future in runs[name].items():
        assert_same_rows(future.result(), getattr(PlainJobs(source), name)())
