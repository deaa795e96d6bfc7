"""Pipeline from raw documents to training sequences: quality filtering, deduplication, secret redaction, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
checkpointed to Parquet and read back, so a run with an output directory resumes after the last
completed stage. Every stage supports empty input and texts of any length.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reeltone.cli import main
from reeltone.llm.jobs import BYTE_TOKENIZER
from reeltone.llm.near_duplicates import drop_near_duplicates
from reeltone.llm.packing import pack_sequences
from reeltone.llm.repetition import drop_low_quality
from reeltone.llm.secret_scan import redact_secrets
from reeltone.llm.tables import read_repartitioned
from reeltone.llm.tokens import SharedTokenizer, tokenizer_file
from reeltone.sources.outputs import open_output


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, empty, too short, repetitive or symbol-heavy.

    Rows are evaluated independently. All input columns are preserved, regardless of their names.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the smallest id in each cluster that shares 80% of its 5-word shingles.

    Rows with no words or a null id are never matched and are retained. All columns pass through unchanged.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, if present, as the text length.

    All rows are preserved, including duplicates. Null texts stay null and other columns pass through unchanged.
    """
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 token ids, one row per sequence with its ``doc_ids``.

    Null texts are treated as empty. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack_sequences(
        docs, SharedTokenizer.load(spark, tokenizer_file(BYTE_TOKENIZER))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Filter, deduplicate, redact and pack all documents, writing each stage's table to the output directory."""
    out = open_output(spark, sf_dir, output, "corpus_pipeline")
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = out.stage(name, functools.partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(program="corpus_pipeline.py", jobs={"run": run})
