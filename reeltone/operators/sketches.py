"""Approximate corpus statistics from mergeable sketches; only the sketches are shuffled."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from reeltone.operators.chunks import token_chunks
from reeltone.operators.ngrams import TokenBatch
from reeltone.session import ship_package
from reeltone.storage import materialize

NGRAM_LENGTHS = (1, 2, 3, 4)

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_HLL_PRECISION = 15
# A term is frequent if it accounts for more than 1 in 5,000 occurrences of n-grams of its length.
_MIN_SUPPORT = 1 / 5_000
# Each batch prunes terms below this fraction of its total, which bounds the error of the merged counts.
_MAX_UNDERCOUNT_RATIO = 1 / 20_000
# Each batch first counts its terms in 2**18 hash buckets.
_BUCKET_BITS = 18
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def ngram_sketches(documents: DataFrame, group_col: str) -> DataFrame:
    """Compute exact n-gram ``occurrences`` and a HyperLogLog ``sketch`` per ``group_col`` and ``n_tokens``."""
    exploded = documents.select(
        group_col, "tokens", posexplode_outer("tokens").alias("at", "token")
    )
    lookahead = [
        get("tokens", col("at") + offset) for offset in range(max(NGRAM_LENGTHS))
    ]
    hashes = {
        f"hash_{n}": when(lookahead[n - 1].isNotNull(), xxhash64(*lookahead[:n]))
        for n in NGRAM_LENGTHS
    }
    summaries = (
        struct(
            lit(n).alias("n_tokens"),
            count(hash_col).alias("occurrences"),
            hll_sketch_agg(hash_col, _HLL_PRECISION).alias("sketch"),
        )
        for n, hash_col in zip(NGRAM_LENGTHS, hashes)
    )
    by_group = (
        exploded.withColumns(hashes)
        .groupBy(group_col)
        .agg(array(*summaries).alias("summaries"))
    )
    return by_group.select(group_col, inline_outer("summaries"))


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``ngram_sketches`` output by ``keys`` into ``occurrences`` and estimated ``distinct_terms``."""
    return sketches.groupBy(*keys).agg(
        F.sum("occurrences").alias("occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
    )


def _count_common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield common term counts per batch and n-gram length, plus a null-term row with the total of all terms."""
    for batch in filter(len, batches):
        chunks = [
            TokenBatch(chunk["tokens"]) for chunk in token_chunks([batch], "tokens")
        ]
        for length in NGRAM_LENGTHS:
            terms, counts, total = _find_common_terms(chunks, length)
            yield pa.record_batch(
                {
                    "term": pa.concat_arrays([terms, pa.nulls(1, terms.type)]),
                    "n_tokens": np.full(len(terms) + 1, length, np.int32),
                    "occurrences": np.append(counts, total),
                }
            )


def _find_common_terms(
    chunks: Sequence[TokenBatch], length: int
) -> tuple[pa.Array, np.ndarray, int]:
    """Return the n-grams above the pruning threshold, their counts and the total n-gram count.

    A hash bucket's count is an upper bound for each of its terms, so only terms in buckets above the
    threshold are built as strings and counted.
    """
    bucket_counts = np.zeros(2**_BUCKET_BITS, np.int64)
    chunk_counts = []
    for tokens in chunks:
        np.add.at(
            bucket_counts,
            tokens.buckets(tokens.starts(length), length, _BUCKET_BITS),
            1,
        )
    total = int(bucket_counts.sum())
    for tokens in chunks:
        starts = tokens.starts(length)
        candidates = starts[
            bucket_counts[tokens.buckets(starts, length, _BUCKET_BITS)]
            > _MAX_UNDERCOUNT_RATIO * total
        ]
        chunk_counts.append(tokens.terms(candidates, length).value_counts())
    terms, partial_counts = pa.concat_arrays(chunk_counts).flatten()
    encoded = terms.dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy(), partial_counts.to_numpy()).astype(
        np.int64
    )
    common_indices = np.flatnonzero(counts > _MAX_UNDERCOUNT_RATIO * total)
    return encoded.dictionary.take(common_indices), counts[common_indices], total


def frequent_ngrams(documents: DataFrame) -> DataFrame:
    """Return ``term, n_tokens, estimate, total`` for all frequent n-grams and some just below the threshold.

    Estimates never overcount, and undercount by at most ``total`` / 20,000. Counts are aggregated by
    term, so no single task has to merge the summaries of the whole corpus.
    """
    ship_package(documents.sparkSession)
    counts = materialize(
        documents.select("tokens")
        .mapInArrow(
            _count_common_terms, "term string, n_tokens int, occurrences bigint"
        )
        .groupBy("term", "n_tokens")
        .agg(F.sum("occurrences").alias("estimate"))
    )
    totals_by_length = counts.where(col("term").isNull()).select(
        "n_tokens", col("estimate").alias("total")
    )
    return (
        counts.where(col("term").isNotNull())
        .join(broadcast(totals_by_length), "n_tokens")
        .where(col("estimate") >= (_MIN_SUPPORT - _MAX_UNDERCOUNT_RATIO) * col("total"))
        .select("term", "n_tokens", "estimate", "total")
    )


def quantiles(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute an approximate ``quantile`` of ``value`` per group and ``percent``, with the group's ``n_rows``."""
    percentiles = percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        values.groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(percents)), percentiles).alias("found"),
        )
        .select(*keys, "n_rows", explode("found").alias("percent", "quantile"))
    )
