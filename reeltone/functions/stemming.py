"""Arrow UDFs for stemming text columns.

Each chunk of texts is split into words and dictionary-encoded, so Python processes each distinct word once per
chunk, and an LRU cache reuses stems across chunks. Joining against a word-to-stem table instead would shuffle
every token in the corpus twice, with the most frequent words as hot keys.
"""

import functools
import itertools
from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reeltone.functions import porter, porter2
from reeltone.session import ship_package

_STEM_CACHE_SIZE = 2**18
# Spark batches thousands of texts regardless of their length, so process them in chunks of about this size.
_CHUNK_BYTES = 2**20
# Unicode whitespace other than the ASCII space, in Arrow's regex syntax.
_OTHER_WHITESPACE_PATTERN = r"[\t-\r\x{85}]|[^\P{Z} ]"


@functools.cache
def _cached(stem: Callable[[str], str]) -> Callable[[str], str]:
    return functools.lru_cache(_STEM_CACHE_SIZE)(lambda word: f"{stem(word)} ")


def _split_into_chunks(texts: pa.Array) -> list[pa.Array]:
    """Split ``texts`` into one or more chunks of about ``_CHUNK_BYTES``, keeping each text intact."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = 1 + np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _CHUNK_BYTES))
    return [
        texts[start:end]
        for start, end in itertools.pairwise([0, *starts.tolist(), len(texts)])
    ]


def _apply_stemmer(
    text: Column, stem: Callable[[str], str], stop_words: Collection[str]
) -> Column:
    ship_package(SparkSession.active())
    excluded = {"", *stop_words}

    def stem_chunk(texts: pa.Array) -> pa.Array:
        words = pc.split_pattern(
            pc.replace_substring_regex(texts, _OTHER_WHITESPACE_PATTERN, " "), " "
        )
        encoded = words.values.dictionary_encode()
        stem_with_space = _cached(stem)
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_stems = pa.array(
            ["" if word in excluded else stem_with_space(word) for word in vocab],
            texts.type,
        )
        stem_lists = pa.ListArray.from_arrays(
            words.offsets, vocab_stems.take(encoded.indices)
        )
        return pc.ascii_rtrim(
            pc.binary_join(stem_lists, pa.scalar("", texts.type)), " "
        )

    @arrow_udf("string")
    def stems(texts: pa.Array) -> pa.Array:
        stemmed = pa.concat_arrays(map(stem_chunk, _split_into_chunks(texts)))
        pa.default_memory_pool().release_unused()
        return stemmed

    return stems(text)


def porter_stems(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Return the space-separated Porter (1980) stems of the words in lowercase text, excluding ``stop_words``."""
    return _apply_stemmer(text, porter.stem, stop_words)


def porter2_stems(text: Column) -> Column:
    """Return the space-separated Porter2 stems of words consisting of lowercase ASCII letters."""
    return _apply_stemmer(text, porter2.stem, ())
