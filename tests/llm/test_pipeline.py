"""Tests that each pipeline stage processes the full output of the previous stage."""

import runpy
import sys

import pandas as pd
import pytest
from pyspark.sql.functions import create_map, lit, replace

import corpus_pipeline
from reeltone import cli
from reeltone.llm import tables
from tests.llm.rows import EDGE_CASE_DOCUMENTS, prose, table
from tests.support.tables import assert_same_rows


def unpack_sequences(sequences):
    """Reconstruct each document's token IDs from the packed sequences."""
    chunks = []
    for row in sequences.toArrow().to_pylist():
        ids = iter(row["input_ids"])
        for doc_id, start, length in zip(row["doc_ids"], row["starts"], row["lengths"]):
            chunks.append((start, doc_id, [next(ids) for _ in range(length)]))
    documents = {}
    for _, doc_id, ids in sorted(chunks, key=lambda chunk: chunk[0]):
        documents.setdefault(doc_id, []).extend(ids)
    return documents


@pytest.mark.parametrize(
    ("rows", "packed"), [(EDGE_CASE_DOCUMENTS, {4, 6, None, 2**62}), ([], set())]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed):
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert unpack_sequences(corpus_pipeline.run(spark, str(tmp_path))).keys() == packed


@pytest.mark.parametrize("broadcast_rows", [tables.BROADCAST_ROWS, -1])
def test_stages_handle_extra_columns_and_skew_with_broadcast_and_shuffle_joins(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    # The password is a dummy value.
    texts = [f"{prose(30)} password=madeup123"] * 300 + [
        prose(30, seed) for seed in range(1, 20)
    ]
    docs = table(spark, enumerate(texts)).withColumn(
        "tags", create_map("doc_id", "text")
    )
    redacted = docs.withColumn(
        "text", replace("text", lit("madeup123"), lit("[REDACTED]"))
    )
    expected_outputs = [docs, docs.where("doc_id NOT BETWEEN 1 AND 299"), redacted]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_outputs):
        assert_same_rows(stage(spark, docs, ""), expected)


def test_cli_runs_corpus_job(spark, sample_source, output, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "url_verdicts", "--input", sample_source, "--output", output],
    )
    runpy.run_module("reeltone.llm", run_name="__main__")
    assert set(pd.read_parquet(f"{output}/result").verdict) == {"allow", "block"}
