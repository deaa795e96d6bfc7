"""Repetition-based quality filters, measuring how much of a text is covered by duplicate n-grams and lines.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Each text is evaluated
independently, so no shuffle is needed.
"""

import functools
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    size,
    struct,
    when,
)

from reeltone.llm.batches import (
    lengths_to_bounds,
    chunk_ranges,
    flatten,
    parent_indices,
    prepare_workers,
)
from reeltone.llm.words import roll, splitmix64, split_words

SYMBOLS = b"#*$%&|<>"
# The n-gram size used to count repeated words.
WINDOW_WORDS = 5

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "line_chars",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy to pass the quality filter.

    The base rules are ``min_words`` and ``max_repeat_percent``, the percentage of words in repeated
    5-word windows. ``max_ngram_coverage`` maps n to the maximum fraction of word characters covered by
    n-grams that occur more than once, including first occurrences. Short n-grams repeat by chance in
    any long text, so their thresholds are high. ``max_line_coverage`` is the maximum fraction of
    characters in lines that duplicate an earlier line.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 4: 0.4, 5: 0.3, 7: 0.27, 10: 0.25}
    )
    max_line_coverage: float = 0.2
    max_symbols_per_word: float = 0.25

    def base_failed(self, metrics: Column) -> Column:
        too_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        return (metrics["n_words"] < self.min_words) | too_repetitive

    def violations(self, metrics: Column) -> dict[str, Column]:
        """Map each rule name to a boolean column that is true when the rule is violated."""
        return {
            "base": self.base_failed(metrics),
            "lines": metrics["dup_line_chars"]
            > self.max_line_coverage * metrics["line_chars"],
            **{
                f"{n}-grams": metrics[_ngram_field(n)]
                > threshold * metrics["word_chars"]
                for n, threshold in self.max_ngram_coverage.items()
            },
            "symbols": metrics["n_symbols"]
            > self.max_symbols_per_word * metrics["n_words"],
        }


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``kept`` and ``broken_rules`` for each input row.

    Characters are counted as code points. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in 5-word windows that occur more than once in the
    text. A null or empty text has no words and so fails the base rules. Duplicate rows are evaluated
    separately, and other columns are ignored.
    """
    metrics = col("measures")
    violated_rules = array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in rules.violations(metrics).items()
            )
        )
    )
    return documents.select(
        "doc_id", _build_metrics_column(documents, rules).alias("measures")
    ).select(
        "doc_id",
        "measures.*",
        rules.base_failed(metrics).alias("base_failed"),
        (size(violated_rules) == 0).alias("kept"),
        violated_rules.alias("broken_rules"),
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    with_metrics = documents.select(
        struct("*").alias("row"),
        _build_metrics_column(documents, rules).alias("measures"),
    )
    is_rejected = functools.reduce(
        operator.or_, rules.violations(col("measures")).values()
    )
    return with_metrics.where(~is_rejected).select("row.*")


def _ngram_field(n: int) -> str:
    return f"dup_{n}gram_chars"


def _build_metrics_column(documents: DataFrame, rules: QualityRules) -> Column:
    prepare_workers(documents.sparkSession)
    ngram_sizes = sorted(rules.max_ngram_coverage)
    metric_names = [*_COUNT_COLUMNS, *map(_ngram_field, ngram_sizes)]

    @arrow_udf(", ".join(f"{name} bigint" for name in metric_names))
    def compute_repetition_metrics(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_text_metrics(texts[row_range].fill_null(""), ngram_sizes)
            for row_range in chunk_ranges(texts)
        ]
        columns = [
            np.concatenate([chunk[name] for chunk in chunks]) for name in metric_names
        ]
        return pa.StructArray.from_arrays(columns, metric_names)

    return compute_repetition_metrics(documents["text"])


def _compute_text_metrics(
    texts: pa.Array, ngram_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    words, bounds = split_words(texts)
    word_ids = words.indices.to_numpy()
    char_offsets = lengths_to_bounds(
        pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    )
    content, byte_bounds = flatten(texts)
    symbol_positions = np.flatnonzero(
        np.frombuffer(content.tobytes().translate(_IS_SYMBOL), bool)
    )
    metrics = {
        "n_words": np.diff(bounds),
        "word_chars": np.diff(char_offsets[bounds]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, byte_bounds)),
        **_compute_line_metrics(texts),
    }
    for n, starts in _find_repeated_ngrams(
        word_ids, bounds, max([WINDOW_WORDS, *ngram_sizes])
    ):
        # Truncate each n-gram at the start of the next so that overlapping words are counted once.
        ends = np.minimum(starts + n, np.append(starts[1:], len(word_ids)))
        ngram_bounds = np.searchsorted(starts, bounds)
        if n in ngram_sizes:
            metrics[_ngram_field(n)] = np.diff(
                lengths_to_bounds(char_offsets[ends] - char_offsets[starts])[
                    ngram_bounds
                ]
            )
        if n == WINDOW_WORDS:
            metrics["n_repeat_words"] = np.diff(
                lengths_to_bounds(ends - starts)[ngram_bounds]
            )
    return metrics


def _find_repeated_ngrams(
    word_ids: np.ndarray, bounds: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 2 to ``max_n`` with the start positions of n-grams that repeat within their text.

    Only a repeated n-gram can be the prefix of a longer one, so the rest are pruned before the rolling hash is extended.
    """
    word_hashes = splitmix64(word_ids)
    text_indices = parent_indices(bounds)
    starts = np.arange(len(word_ids))
    hashes = roll(splitmix64(~text_indices), word_hashes)
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= bounds[1:][text_indices[starts]]
        starts = starts[in_bounds]
        hashes = roll(hashes[in_bounds], word_hashes[starts + n - 1])
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.values
    bounds = lines_per_text.offsets.to_numpy()
    line_lengths = np.where(pc.ascii_is_space(lines), 0, pc.utf8_length(lines))
    _, first_indices = np.unique(
        parent_indices(bounds) * len(lines)
        + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = line_lengths > 0
    is_duplicate[first_indices] = False
    line_metrics = {
        "line_chars": line_lengths,
        "n_dup_lines": is_duplicate,
        "dup_line_chars": line_lengths * is_duplicate,
    }
    return {
        name: np.diff(lengths_to_bounds(values)[bounds])
        for name, values in line_metrics.items()
    }
