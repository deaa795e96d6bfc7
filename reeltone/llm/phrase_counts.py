"""Exact per-language counts of frequent words, word pairs, and phrases that extend a given set of phrases.

Text is lowercased (A to Z only) and split into segments at ``PHRASE_DELIMITERS``. Words are separated by
spaces and tabs, and a phrase never spans segments. Size-bounded bitmap filters tell tasks which phrases
to count. Every occurrence of a phrase that passes is counted by its exact text, so false positives cost
extra work but never make a count wrong.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, concat, lit, octet_length, shiftright

from reeltone.llm.batches import (
    Batches,
    as_binary,
    lengths_to_bounds,
    chunk_ranges,
    flatten,
    map_batches,
    map_chunks,
    parent_indices,
)
from reeltone.llm.slot_counts import PAGE_POWER, find_frequent_slots
from reeltone.llm.tables import SideTable
from reeltone.llm.words import HASH_BASE, hash_words, roll
from reeltone.sharing import share

PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"
# Bitmaps use about this many bits per phrase, capped at 2 ** MAX_BITMAP_POWER bits (16 MB).
BITS_PER_PHRASE = 32
MAX_BITMAP_POWER = 27
# A task flushes its partial counts after this many text chunks, or once it has buffered this many phrases.
CHUNKS_PER_TALLY = 8
PHRASES_PER_TALLY = 2**18

_LETTER, _BLANK, _PIECE_END = range(3)
_BYTE_CLASSES = bytes(
    (
        _PIECE_END
        if byte in PHRASE_DELIMITERS
        else _BLANK if byte in WORD_SEPARATORS else _LETTER
    )
    for byte in range(256)
)


def count_words_and_pairs(
    texts: DataFrame, min_count: int
) -> tuple[DataFrame, SideTable]:
    """Count the frequent words and the frequent pairs in ``lang, text``, returning each as ``lang, phrase, count``.

    In the word counts, the empty phrase holds the total. Most pairs are rare, so a first pass counts only
    hashes, and a second counts the remaining candidates by their exact text.
    """
    counts = _count_frequent_phrases(
        texts,
        min_count,
        functools.partial(
            _tally_words_and_pairs, _build_frequency_filter(texts, min_count)
        ),
    ).frame
    is_pair = col("phrase").contains(" ")
    return counts.where(~is_pair), SideTable.of(counts.where(is_pair))


def count_extensions(
    texts: DataFrame, phrases: SideTable, pairs: "Bitmap", longest: int, min_count: int
) -> SideTable:
    """Return ``lang, phrase, count`` for frequent phrases that prepend or append a word to one of ``phrases``.

    ``phrases`` must include all of its own subphrases of two or more words. The result may contain additional
    phrases, and includes all of its own subphrases of three or more words. ``pairs`` holds the frequent pairs;
    a phrase containing any other pair cannot be frequent and is pruned.
    """
    return _count_frequent_phrases(
        texts,
        min_count,
        functools.partial(_tally_extensions, pairs, Bitmap.of(phrases), longest),
    )


class _Tally(NamedTuple):
    """Counts of phrases of ``n_words`` words each. ``words`` holds their words, flattened in phrase order."""

    n_words: int
    langs: pa.DictionaryArray
    words: pa.DictionaryArray
    counts: np.ndarray

    @classmethod
    def merge(cls, tallies: Sequence["_Tally"]) -> "_Tally":
        (n_words, *_), langs, words, counts = zip(*tallies)
        return cls(
            n_words,
            pa.concat_arrays(langs),
            pa.concat_arrays(words),
            np.concatenate(counts),
        ).added_up()

    def added_up(self) -> "_Tally":
        """Sum the counts by language and phrase."""
        vocabulary = self.words.dictionary
        word_ids = self.words.indices.to_numpy().reshape(len(self.counts), self.n_words)
        keys = self.langs.indices.to_numpy().astype(np.int64)
        for next_word_ids in word_ids.T:
            if (int(keys.max(initial=0)) + 1) * len(vocabulary) >= 2**63:
                keys = _dictionary_encode(keys)
            keys = keys * len(vocabulary) + next_word_ids
        keys = _dictionary_encode(keys)
        counts = np.bincount(keys, self.counts).astype(np.int64)
        row_by_key = np.empty(len(counts), np.int64)
        row_by_key[keys] = np.arange(len(keys))
        words = pa.DictionaryArray.from_arrays(word_ids[row_by_key].ravel(), vocabulary)
        return _Tally(self.n_words, self.langs.take(row_by_key), words, counts)

    def spelt_out(self) -> dict:
        words = self.words.dictionary_decode().view(pa.large_string())
        word_lists = pa.LargeListArray.from_arrays(
            self.n_words * np.arange(len(self.counts) + 1), words
        )
        phrases = pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))
        return {
            "lang": self.langs.dictionary_decode(),
            "phrase": phrases,
            "count": self.counts,
        }


class _Words:
    """A batch of newline-terminated texts, tokenized into words."""

    def __init__(self, rows: pa.RecordBatch):
        text_bytes, text_bounds = flatten(pc.ascii_lower(rows["text"]))
        byte_classes = np.frombuffer(
            text_bytes.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        is_letter = byte_classes == _LETTER
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T.copy()
        )
        self._words = as_binary(
            text_bytes[is_letter], lengths_to_bounds(ends - starts)
        ).dictionary_encode()
        self.bounds = np.searchsorted(starts, text_bounds)
        self._text_langs = rows["lang"].dictionary_encode()
        self._langs = self._text_langs.take(parent_indices(self.bounds))
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _PIECE_END))
        ] = True
        self.joins_next = ~is_segment_start[1:-1]

    @classmethod
    def in_chunks(cls, batches: Batches) -> Iterator["_Words"]:
        return (
            cls(batch[rows])
            for batch in batches
            for rows in chunk_ranges(batch["text"])
        )

    def hashes(self) -> Iterator[np.ndarray]:
        """For n = 1, 2, 3, ..., yield the rolling hash of the language and the n-gram starting at each word."""
        ngram_hashes = word_hashes = hash_words(self._words) + HASH_BASE * hash_words(
            self._langs
        )
        for n_words in itertools.count(1):
            yield ngram_hashes
            ngram_hashes = roll(ngram_hashes[:-1], word_hashes[n_words:])

    def totals(self) -> _Tally:
        """Return the total word count per language, as the count of the empty phrase."""
        empty_words = self._words.dictionary[:0].dictionary_encode()
        return _Tally(0, self._text_langs, empty_words, np.diff(self.bounds)).added_up()

    def tally(self, start_mask: np.ndarray, n_words: int) -> _Tally:
        """Count the phrases of ``n_words`` words that start where ``start_mask`` is true."""
        starts = np.flatnonzero(start_mask)
        words = self._words.take((starts[:, None] + np.arange(n_words)).ravel())
        return _Tally(
            n_words, self._langs.take(starts), words, np.ones(len(starts))
        ).added_up()


@dataclass(frozen=True)
class Bitmap:
    """A single-hash Bloom filter over phrases, with 2 ** ``power`` bits."""

    power: int
    bits: np.ndarray

    @classmethod
    def of(cls, phrases: SideTable) -> "Bitmap":
        power = _bitmap_power(phrases.n_rows)

        def compute_slots(rows: pa.RecordBatch) -> dict:
            words = _Words(rows)
            hashes = np.zeros(len(rows), np.uint64)
            starts = words.bounds[:-1]
            lengths = np.diff(words.bounds)
            for n_words, ngram_hashes in zip(
                range(1, lengths.max() + 1), words.hashes()
            ):
                hashes[lengths == n_words] = ngram_hashes[starts[lengths == n_words]]
            return {"slot": _slots(hashes, power)}

        return cls.of_slots(
            map_chunks(
                _append_newline(phrases.frame, "phrase"),
                "text",
                compute_slots,
                "slot bigint",
            ),
            power,
        )

    @classmethod
    def of_slots(cls, slots: DataFrame, power: int) -> "Bitmap":
        slot_bits = slots.selectExpr(
            "slot div 64 AS place", "shiftleft(1L, int(slot % 64)) AS bit"
        )
        indices, bitmasks = (
            slot_bits.groupBy("place").agg(bit_or("bit")).toArrow().columns
        )
        bits = np.zeros(2**power // 64, "<i8")
        bits[indices.to_numpy()] = bitmasks.to_numpy()
        return cls(power, bits.view(np.uint8))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = _slots(hashes, self.power)
        return (self.bits.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )


def _build_frequency_filter(texts: DataFrame, min_count: int) -> Bitmap:
    """Build a bitmap of all frequent words and pairs, with enough counters to keep collision noise below ``min_count``."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    power = max((2 * n_bytes // min_count).bit_length(), PAGE_POWER)

    def compute_slots(words: _Words) -> np.ndarray:
        word_hashes, pair_hashes = itertools.islice(words.hashes(), 2)
        return _slots(
            np.append(word_hashes, pair_hashes[words.joins_next]), power
        ).astype(np.min_scalar_type(2**power))

    def iter_slot_batches(batches: Batches) -> Iterator[np.ndarray]:
        return map(
            np.concatenate,
            itertools.batched(
                map(compute_slots, _Words.in_chunks(batches)), CHUNKS_PER_TALLY
            ),
        )

    frequent_slots = SideTable.of(
        find_frequent_slots(
            _append_newline(texts, "text"), iter_slot_batches, min_count
        )
    )
    filter_power = min(_bitmap_power(frequent_slots.n_rows), power)
    return Bitmap.of_slots(
        frequent_slots.frame.select(
            shiftright("slot", power - filter_power).alias("slot")
        ),
        filter_power,
    )


def _count_frequent_phrases(
    texts: DataFrame, min_count: int, count_fn: Callable[[_Words], Iterator[_Tally]]
) -> SideTable:
    """Return the frequent phrases among those counted by ``count_fn``, which must yield the same lengths per chunk."""
    get_count_fn, release, _ = share(texts.sparkSession, count_fn)

    def count_partition(batches: Batches) -> Iterator[dict]:
        for tally_batch in _batch_tallies(
            map(get_count_fn(), _Words.in_chunks(batches))
        ):
            yield from (
                _Tally.merge(same_length_tallies).spelt_out()
                for same_length_tallies in zip(*tally_batch)
            )

    partial_counts = map_batches(
        _append_newline(texts, "text"),
        count_partition,
        "lang string, phrase string, count bigint",
    )
    totals = partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    try:
        return SideTable.of(totals.where(col("count") >= min_count))
    finally:
        release()


def _batch_tallies(
    tallies_by_chunk: Iterator[Iterator[_Tally]],
) -> Iterator[list[list[_Tally]]]:
    buffer = []
    for tallies in tallies_by_chunk:
        buffer.append(list(tallies))
        if (
            len(buffer) == CHUNKS_PER_TALLY
            or sum(len(tally.counts) for chunk in buffer for tally in chunk)
            >= PHRASES_PER_TALLY
        ):
            yield buffer
            buffer = []
    yield buffer


def _tally_words_and_pairs(likely: Bitmap, words: _Words) -> Iterator[_Tally]:
    word_mask, pair_mask = map(likely.has, itertools.islice(words.hashes(), 2))
    yield words.totals()
    yield words.tally(word_mask, 1)
    yield words.tally(pair_mask & words.joins_next & word_mask[:-1] & word_mask[1:], 2)


def _tally_extensions(
    frequent: Bitmap, extended: Bitmap, longest: int, words: _Words
) -> Iterator[_Tally]:
    """Count n-grams whose two (n-1)-grams are candidates, at least one in ``extended``, starting from ``frequent`` pairs."""
    for n_words, subphrase_hashes in zip(
        range(3, longest + 1), itertools.islice(words.hashes(), 1, None)
    ):
        if n_words == 3:
            is_candidate = words.joins_next & frequent.has(subphrase_hashes)
        is_candidate = is_candidate[:-1] & is_candidate[1:]
        starts = np.flatnonzero(is_candidate)
        is_candidate[starts] = extended.has(subphrase_hashes[starts]) | extended.has(
            subphrase_hashes[starts + 1]
        )
        yield words.tally(is_candidate, n_words)


def _append_newline(rows: DataFrame, text: str) -> DataFrame:
    return rows.select("lang", concat(text, lit("\n")).alias("text"))


def _bitmap_power(n_phrases: int) -> int:
    return min((BITS_PER_PHRASE * max(n_phrases, 1)).bit_length(), MAX_BITMAP_POWER)


def _slots(hashes: np.ndarray, power: int) -> np.ndarray:
    return (hashes * HASH_BASE >> np.uint64(64 - power)).view(np.int64)


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
