"""Tests that approximate jobs stay within their documented error bounds."""

import bisect
from collections import Counter

from reeltone.plans.reviews.exploration import approx_length_quantiles
from reeltone.plans.reviews.vocabulary import (
    approx_frequent_ngrams,
    approx_ngram_counts,
)
from tests.support import plain_text
from tests.support.plain_jobs import PlainJobs, raw_tokens


def count_ngrams(reviews, length):
    return Counter(
        term
        for review in reviews
        for term in plain_text.ngrams(raw_tokens(review.text), [length])
    )


def test_distinct_ngram_counts_are_within_five_percent(spark, source):
    reference = PlainJobs(source)
    rows = approx_ngram_counts(spark, source).collect()
    corpora = {
        "labelled": reference.labelled,
        "test": reference.unlabelled,
        "all": reference.corpus,
    }
    assert len({(row.corpus, row.n_tokens) for row in rows}) == len(rows) == 12
    for row in rows:
        counts = count_ngrams(corpora[row.corpus], row.n_tokens)
        assert row.occurrences == counts.total()
        assert abs(row.distinct_terms - len(counts)) <= 0.05 * len(counts)


def test_all_frequent_ngrams_are_reported_within_error_bound(spark, source):
    rows = approx_frequent_ngrams(spark, source).collect()
    for length in (1, 2, 3, 4):
        counts = count_ngrams(PlainJobs(source).corpus, length)
        total, reported = counts.total(), {
            row.term: row for row in rows if row.n_tokens == length
        }
        assert {
            term for term, count in counts.items() if count > total / 5_000
        } <= reported.keys()
        for term, row in reported.items():
            assert row.total == total and counts[term] >= total / 10_000
            assert 0 <= counts[term] - row.estimate <= total / 20_000


def test_length_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    corpus = PlainJobs(source).corpus
    rows = approx_length_quantiles(spark, source).collect()
    lengths = [(review.folder, plain_text.count_cues(review.text)) for review in corpus]
    assert len(rows) == 12 * len({review.folder for review in corpus})
    for row in rows:
        values = sorted(
            cues[row.measure] for folder, cues in lengths if folder == row.folder
        )
        min_rank = bisect.bisect_left(values, row.quantile) + 1
        max_rank = bisect.bisect_right(values, row.quantile)
        tolerance = 0.001 * len(values) + 1
        assert row.reviews == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percent / 100
            <= max_rank + tolerance
        )
