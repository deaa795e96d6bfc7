"""Tests that cached per-word tokenisation and byte-level BPE exactly match the reference libraries."""

import json

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from reeltone.llm.batches import as_binary, flatten
from reeltone.llm.byte_bpe import (
    Ranks,
    Vocabulary,
    decode_ids,
    decode_spans,
    encode_texts,
)
from reeltone.llm.pretokens import slice_bounds
from reeltone.llm.slice_cache import SliceCache
from reeltone.llm.tokens import tokenizer_file
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_DOCUMENTS, make_random_texts, get_query_plan, table
from tests.support.tables import assert_same_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"
EDGE_CASE_TEXTS = make_random_texts(
    [
        *"  \n\t'''stmdrevlS1.,<=é²😀Σİ\x1c\x85\u00a0\u2009\u2028\u3000\u0301\u0338",
        "'ll",
        "the",
    ],
    20_000,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return Ranks.load(spark, tokenizer_file(RANKS_FILE))


def slice_texts(texts):
    content, bounds = flatten(pa.array(texts, pa.string()))
    return as_binary(content, slice_bounds(content, bounds))


def test_cache_respects_capacity_and_retains_hot_entries():
    cache_misses = []

    def record_misses(slices):
        cache_misses.extend(slices.to_pylist())
        return slices

    cache = SliceCache(record_misses, capacity=1000)
    for batch in range(50):
        slices = pa.array(
            [b"the", *(b"%d-%d" % (batch, word) for word in range(8)), b"the"],
            pa.large_binary(),
        )
        assert cache.encode(slices) == slices and cache.n_bytes <= 1000
    assert cache_misses.count(b"the") == 1


def test_slices_match_split_pattern():
    pattern = plain.SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(
        r"\S", r"\P{White_Space}"
    )
    matches = [
        match.encode()
        for text in EDGE_CASE_TEXTS
        for match in regex.findall(pattern, text)
    ]
    assert slice_texts(EDGE_CASE_TEXTS).to_pylist() == matches
    assert slice_texts([None, ""]).to_pylist() == []


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_bpe_merges_match_library_for_short_and_long_slices_across_scripts(name):
    script_samples = [
        f"{chr(code_point)}'s a{chr(code_point)}1" for code_point in range(0, 0xD800, 3)
    ]
    long_words = make_random_texts(
        ["a", "aa", "th", "e", "ing", "я", "語"], 300, longest=90
    )
    texts = [*EDGE_CASE_TEXTS, *script_samples, *long_words, " " * 999, "=" * 777]
    ids, _ = flatten(
        Vocabulary(tokenizer_file(name).read_bytes()).encode(slice_texts(texts)), "<u4"
    )
    assert ids.tolist() == [
        token
        for text in texts
        for token in plain.rank_encoding(name).encode_ordinary(text)
    ]


def test_edge_case_encoding_matches_library_and_round_trips(spark, ranks, capsys):
    result = decode_ids(encode_texts(table(spark, EDGE_CASE_DOCUMENTS), ranks), ranks)
    encode = plain.rank_encoding(RANKS_FILE).encode_ordinary
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        result,
        [
            (doc_id, plain.ids_to_bytes(encode(text)), text.encode())
            for doc_id, text in texts
        ],
    )
    assert "Exchange" not in get_query_plan(result, capsys)
    assert decode_ids(encode_texts(table(spark, []), ranks), ranks).collect() == []


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [(6, 13, (3, " naïve 😀😀")), (20, 99, (19, " end")), (3, 3, (0, ""))],
)
def test_decode_spans_expands_to_slice_boundaries(spark, ranks, start, end, expected):
    encoded = encode_texts(table(spark, [(1, "The naïve 😀😀 end"), (2, None)]), ranks)
    assert_same_rows(
        decode_spans(encoded, ranks, lit(start), lit(end)), [(1, *expected), (2, 0, "")]
    )


def test_raises_on_unknown_token_id(spark, ranks):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_ids(
            spark.createDataFrame(
                [(1, plain.ids_to_bytes([60_000]))], "doc_id long, ids binary"
            ),
            ranks,
        ).collect()
