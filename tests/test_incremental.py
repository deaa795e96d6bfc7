"""Tests that streaming and merge results are unaffected by batching, ordering, duplicates or interruptions."""

import random

import pyarrow.parquet as pq
import pytest

from reeltone.frames import small_frame
from reeltone.plans.reviews.corpus import (
    merge_term_statistics,
    upsert_review_deliveries,
)
from reeltone.registry import get_equivalent_sql
from reeltone.streaming import reviews, scoring_log
from tests.support import odd_rows
from tests.support.plain_jobs import PlainJobs
from tests.support.tables import to_arrow_table, assert_same_rows, run_sql


def expected_rows(job, source):
    sql = get_equivalent_sql(job)
    return run_sql(source, sql) if sql else getattr(PlainJobs(source), job.__name__)()


def split_into_three_batches(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


class IncrementalSource:
    """An input folder where one table is appended to incrementally, one Parquet file per batch."""

    def __init__(self, folder, table):
        self.source = str(folder)
        self._table = table
        self._files = folder / f"{table}.parquet"
        self._files.mkdir(parents=True)
        for name, rows in odd_rows.all_tables().items():
            if name != table:
                pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")

    def deliver(self, rows):
        pq.write_table(
            to_arrow_table(self._table, rows),
            self._files / f"{len(list(self._files.iterdir()))}.parquet",
        )


def test_null_predictions_are_written_to_failure_table(spark, odd_source, output):
    scoring_log.stream_upsert_predictions(spark, odd_source, output)
    failures_sql = "SELECT DISTINCT doc_id, model, scored_at FROM model_predictions WHERE prediction IS NULL"
    assert_same_rows(
        scoring_log.failure_table(spark, output).read(),
        run_sql(odd_source, failures_sql),
    )
