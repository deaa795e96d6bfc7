"""Tests that working memory for graphs and n-grams does not grow with Spark's input batch size."""

import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reeltone.frames import small_frame
from reeltone.operators import sketches, tfidf
from reeltone.operators.chunks import token_chunks


def reviews(n_reviews, column):
    """Generate a batch of synthetic reviews with 100 numeric tokens each."""
    words = pa.array(np.random.default_rng(0).zipf(1.3, 100 * n_reviews) % 3000).cast(
        pa.string()
    )
    token_lists = pa.ListArray.from_arrays(np.arange(0, len(words) + 1, 100), words)
    return pa.record_batch({"review_id": np.arange(n_reviews), column: token_lists})


def measure_peak_bytes(map_func, batch):
    tracemalloc.start()
    try:
        assert sum(map(len, map_func(iter([batch]))))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def weigh(documents):
    vocabulary = small_frame(
        documents.sparkSession,
        [("1", 0, 1.0)],
        "term string, col_id bigint, idf double",
    )
    return tfidf.transform_tfidf(documents, vocabulary)


def test_chunking_does_not_split_rows():
    token_lists = [None, ["a"] * 3, [], ["b"] * 9, ["c"], None]
    batch = pa.record_batch({"words": token_lists})
    chunks = [
        chunk["words"].to_pylist()
        for chunk in token_chunks([batch[:0], batch], "words", 4)
    ]
    assert chunks == [token_lists[:4], token_lists[4:]]


@pytest.mark.parametrize(("operator", "column"), [(weigh, "tokens")])
def test_peak_memory_does_not_scale_with_batch_size(spark, operator, column):
    documents = small_frame(spark, [], f"review_id bigint, {column} array<string>")
    with patch.object(type(documents), "mapInArrow") as mock_map:
        operator(documents)
    small_peak, large_peak = (
        measure_peak_bytes(mock_map.call_args.args[0], reviews(n, column))
        for n in (1500, 6000)
    )
    assert large_peak < 1.5 * small_peak


def test_counts_common_ngrams_across_chunks_without_decoding_rare_terms():
    batch = reviews(2000, "tokens")
    batch_cls = sketches.TokenBatch
    with patch.object(
        batch_cls, "terms", autospec=True, side_effect=batch_cls.terms
    ) as terms_spy:
        *_, actual = sketches._count_common_terms([batch])
    counts = Counter(
        " ".join(words[i : i + 4])
        for words in batch["tokens"].to_pylist()
        for i in range(97)
    )
    total = counts.total()
    common = {term: count for term, count in counts.items() if count > total / 20_000}
    assert dict(
        zip(actual["term"].to_pylist(), actual["occurrences"].to_pylist())
    ) == common | {None: total}
    assert (
        sum(len(call.args[1]) for call in terms_spy.call_args_list if call.args[2] == 4)
        < total / 4
    )
