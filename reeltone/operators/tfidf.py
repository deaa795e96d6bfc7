"""N-gram vocabularies and sublinear, L2-normalised TF-IDF weights."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    log,
    posexplode_outer,
    row_number,
    sort_array,
)

from reeltone.frames import collect_or_raise, columns_except, extend_schema
from reeltone.operators.chunks import CHUNK_TOKENS, token_chunks
from reeltone.operators.ngrams import TokenBatch, count_commonest
from reeltone.operators.ordering import top_rows
from reeltone.schema import SPARSE_ROW
from reeltone.session import ship_package

# The vocabulary size is capped because the vocabulary is broadcast for the TF-IDF transform.
MAX_TERMS = 2_000_000


@dataclass(frozen=True)
class VocabularyLimits:
    """Size and document frequency limits for a vocabulary of n-grams of 1 to ``longest`` tokens.

    A term must occur in at least ``min_reviews`` reviews and in a fraction of all reviews between
    ``min_share`` and ``max_share``. Of those, the ``max_terms`` with the most occurrences are kept.
    """

    max_terms: int
    min_reviews: int = 1
    min_share: Fraction = Fraction(0)
    max_share: Fraction = Fraction(1)
    longest: int = 4

    def __post_init__(self):
        if not 0 < self.max_terms <= MAX_TERMS:
            raise ValueError(f"max_terms must lie between 1 and {MAX_TERMS:,}")

    def df_range(self, n_reviews: int) -> range:
        """Return the allowed document frequency range for a corpus of ``n_reviews`` reviews."""
        min_doc_freq = max(1, self.min_reviews, math.ceil(self.min_share * n_reviews))
        return range(min_doc_freq, math.floor(self.max_share * n_reviews) + 1)


def term_statistics(
    documents: DataFrame, terms: Column, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Compute the collection frequency ``cf`` and document frequency ``df`` of each ``term``.

    Sorting the terms within a document identifies each first occurrence, so both counts come from one
    aggregation with a map-side combine and no (document, term) pairs are shuffled.
    """
    sorted_terms = documents.select(*group_cols, sort_array(terms).alias("terms"))
    occurrences = sorted_terms.select(
        "*", posexplode_outer("terms").alias("at", "term")
    )
    is_first = ~get("terms", col("at") - 1).eqNullSafe(col("term"))
    return (
        occurrences.where(col("term").isNotNull())
        .groupBy(*group_cols, "term")
        .agg(count("*").alias("cf"), count_if(is_first).alias("df"))
    )


def fit_vocabulary(documents: DataFrame, limits: VocabularyLimits) -> DataFrame:
    """Fit a vocabulary (``term, col_id, cf, df, idf``) on the ``tokens`` of materialized documents.

    Frequency ties are broken by ascending term, and ``col_id`` numbers the terms in code point order.
    """
    n_docs = documents.count()
    candidates = count_commonest(
        documents, n_docs, limits.longest, limits.df_range(n_docs), limits.max_terms
    )
    return top_rows(candidates, limits.max_terms, "cf", ["term"]).select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).cast("bigint").alias("col_id"),
        "cf",
        "df",
        (1 + log((1 + n_docs) / (1 + col("df")))).alias("idf"),
    )


def transform_tfidf(
    documents: DataFrame, vocabulary: DataFrame, max_ngram: int = 4, name: str = "cells"
) -> DataFrame:
    """Replace ``tokens`` with the sparse TF-IDF column ``name``, with one cell per matched vocabulary term.

    Weights are (1 + ln tf) * idf, L2-normalised per review. They depend only on the review and the
    broadcast vocabulary, so no shuffle is needed.
    """
    spark = documents.sparkSession
    passthrough_cols = columns_except(documents, "tokens")
    ship_package(spark)
    vocab_table = collect_or_raise(
        vocabulary.select("term", "col_id", "idf"), MAX_TERMS, "terms"
    )
    vocab_bc = spark.sparkContext.broadcast(
        vocab_table.sort_by("col_id").combine_chunks()
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The vocabulary index is rebuilt per chunk, so chunks should be at least as large as the vocabulary.
        for batch in token_chunks(
            batches, "tokens", max(CHUNK_TOKENS, len(vocab_bc.value))
        ):
            yield batch.select(passthrough_cols).append_column(
                name, _sparse_rows(batch["tokens"], vocab_bc.value, max_ngram)
            )

    return documents.mapInArrow(
        transform_batches,
        extend_schema(documents.select(*passthrough_cols), f"{name} {SPARSE_ROW}"),
    )


def _sparse_rows(
    token_lists: pa.ListArray, vocabulary: pa.Table, max_ngram: int
) -> pa.ListArray:
    tokens = TokenBatch(token_lists)
    vocab_size = len(vocabulary)
    starts = [tokens.starts(length) for length in range(1, max_ngram + 1)]
    terms = pa.chunked_array(
        [tokens.terms(offsets, length) for length, offsets in enumerate(starts, 1)]
    )
    term_idx = pc.index_in(terms, vocabulary["term"]).fill_null(-1).to_numpy()
    flat_indices = (tokens.review[np.concatenate(starts)] * vocab_size + term_idx)[
        term_idx >= 0
    ]
    cell_indices, term_freqs = np.unique(flat_indices, return_counts=True)
    review_idx, term_idx = np.divmod(cell_indices, vocab_size)
    weights = (1 + np.log(term_freqs)) * vocabulary["idf"].to_numpy()[term_idx]
    weights /= np.sqrt(np.bincount(review_idx, weights * weights))[review_idx]
    return pa.ListArray.from_arrays(
        np.searchsorted(review_idx, np.arange(len(token_lists) + 1)),
        pa.StructArray.from_arrays(
            [vocabulary["col_id"].to_numpy()[term_idx], weights], ["col_id", "weight"]
        ),
    )
