"""Brute-force references for the text jobs. Each public method yields the expected rows of the same-named job."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import md5
from statistics import fmean

import numpy as np

from reeltone.functions import porter2
from reeltone.schema import CUES, EMOTICON_CUES, GRADE_CUES, GRAPH_CUES, MOVIE_CUES
from tests.support import plain_text as plain
from tests.support.tables import read_records


@dataclass(frozen=True)
class Review:
    review_id: int
    folder: str
    text: str

    @property
    def label(self) -> int | None:
        return {"pos": 1, "neg": 0}.get(self.folder)

    @property
    def split_name(self) -> str:
        if self.label is None:
            return "test"
        return (
            "fit"
            if int(md5(f"42:{self.review_id}".encode()).hexdigest()[:8], 16) % 4
            else "holdout"
        )


def count_term_frequencies(documents: list[list[str]]) -> tuple[Counter, Counter]:
    """Return the collection frequency and document frequency of each term."""
    cf, df = Counter(), Counter()
    for terms in documents:
        cf.update(terms)
        df.update(set(terms))
    return cf, df


class Vectoriser:
    """TF-IDF vectoriser for 1- to 4-grams, fitted on ``texts``."""

    def __init__(
        self,
        tokenise: Callable,
        texts: list[str],
        size: int,
        min_df: float,
        max_df_ratio: float = 1,
    ):
        self.tokenise = tokenise
        self.cf, self.df = count_term_frequencies(
            [plain.ngrams(tokenise(text)) for text in texts]
        )
        eligible = [
            term
            for term, df in self.df.items()
            if min_df <= df <= max_df_ratio * len(texts) + 1e-9
        ]
        vocabulary = sorted(
            sorted(eligible, key=lambda term: (-self.cf[term], term))[:size]
        )
        self.columns = {term: col_id for col_id, term in enumerate(vocabulary)}
        self.idf = {
            term: 1 + math.log((1 + len(texts)) / (1 + self.df[term]))
            for term in vocabulary
        }

    def weights(self, text: str) -> list[tuple[str, float]]:
        counts = Counter(
            term for term in plain.ngrams(self.tokenise(text)) if term in self.idf
        )
        raw_weights = {
            term: (1 + math.log(count)) * self.idf[term]
            for term, count in counts.items()
        }
        l2_norm = math.hypot(*raw_weights.values())
        return [(term, weight / l2_norm) for term, weight in raw_weights.items()]


def raw_tokens(text: str) -> list[str]:
    return plain.tokens(text.lower(), "_")


def stemmed_tokens(text: str) -> list[str]:
    return plain.tokens(" ".join(map(plain.stem, plain.words(plain.normalised(text)))))


def _texts(reviews: list[Review]) -> list[str]:
    return [review.text for review in reviews]


def _degree_centralities(words: list[str]) -> dict[str, list[float]]:
    graphs = [plain.build_word_graph(words, window) for window in range(1, 6)]
    return {
        term: [len(graph[term]) / max(len(graph) - 1, 1) for graph in graphs]
        for term in graphs[0]
    }


class PlainJobs:
    def __init__(self, source: str):
        self.deliveries = read_records(f"{source}/review_files.parquet")
        self.reviews = [
            Review(row["review_id"], row["folder"], row["text"] or "")
            for row in self.deliveries
        ]
        self.labelled = [review for review in self.reviews if review.label is not None]
        self.unlabelled = [review for review in self.reviews if review.folder == "test"]
        self.corpus = self.labelled + self.unlabelled
        self.stop_words = {
            row["word"] for row in read_records(f"{source}/stop_words.parquet")
        }
        self.symbols = defaultdict(set)
        for row in read_records(f"{source}/emoticons.parquet"):
            self.symbols[row["category"]] |= {row["symbol"]} - {""}
        movies = sorted(
            read_records(f"{source}/movies.parquet"), key=lambda row: row["list_pos"]
        )
        ignored_titles = (None, "", "M", "Up", "Ran")
        self.ratings = {
            row["title"]: row["rating"]
            for row in movies
            if row["title"] not in ignored_titles
        }

    def normalise_reviews(self):
        for review in self.reviews:
            yield review.review_id, plain.normalised(review.text)

    def clean_reviews_fully(self):
        for review in self.reviews:
            words = plain.content_words(review.text, self.stop_words)
            yield review.review_id, " ".join(words), " ".join(
                map(plain.stem, words)
            ), len(words)

    def clean_for_word_graphs(self):
        for review in self.reviews:
            yield review.review_id, " ".join(self._joint_words(review)), " ".join(
                self._separate_words(review)
            )

    def letters_only_words(self):
        for review in self.reviews:
            words = [
                word.lower()
                for word in re.findall("[A-Za-z]+", plain.visible(review.text))
            ]
            content_words = [word for word in words if word not in self.stop_words]
            yield review.review_id, " ".join(words), " ".join(content_words), " ".join(
                map(porter2.stem, words)
            )

    def casual_tokens(self):
        for review in self.reviews:
            tokens = self._casual_tokens(review)
            yield review.review_id, tokens, tokens.count("..."), self._categories(
                tokens
            )

    def grade_mentions(self):
        for review in self.reviews:
            for ordinal, mention in enumerate(plain.grade_mentions(review.text), 1):
                yield review.review_id, ordinal, mention

    def review_grades(self):
        for review in self.reviews:
            grade = plain.grade(review.text)
            yield review.review_id, len(
                plain.grade_mentions(review.text)
            ), grade, *plain.rating_flags(grade)

    def cue_block(self):
        for review in self.corpus:
            yield review.review_id, *self._cues(review)

    def cue_block_for_graphs(self):
        for review in self.corpus:
            text = plain.replace_br_tags(review.text)
            cue_counts, categories = plain.count_cues(text), self._categories(
                plain.words(text)
            )
            flags = [
                *(cue in categories for cue in EMOTICON_CUES),
                *plain.rating_flags(plain.grade(text)),
            ]
            yield review.review_id, cue_counts.pop(
                "wordcount"
            ), *cue_counts.values(), *map(int, flags)

    def cue_exploration_report(self):
        labels_by_cue_value = defaultdict(list)
        for review in self.labelled:
            cues = plain.count_cues(plain.replace_br_tags(review.text)) | {
                "susp": self._casual_tokens(review).count("...")
            }
            cues |= zip(GRADE_CUES, plain.rating_flags(plain.grade(review.text)))
            cues |= zip(MOVIE_CUES, self._movie_flags(review.text))
            for cue, value in cues.items():
                labels_by_cue_value[cue, int(value)].append(review.label)
        for key, labels in labels_by_cue_value.items():
            yield *key, len(labels), fmean(labels)

    def emoticon_support(self):
        labelled_categories = [
            (review.label, self._categories(self._casual_tokens(review)))
            for review in self.labelled
        ]
        for category in self.symbols:
            labels = [
                label
                for label, categories in labelled_categories
                if category in categories
            ]
            yield category, len(labels), fmean(labels) if labels else None, len(
                labels
            ) > 10

    def merge_term_statistics(self):
        sorted_rows = sorted(
            self.deliveries, key=lambda row: (row["modified_at"], row["review_id"])
        )
        latest_texts = {
            (row["folder"], row["file_name"]): row["text"] or "" for row in sorted_rows
        }
        texts = [
            text
            for (folder, _), text in latest_texts.items()
            if folder in ("pos", "neg", "test")
        ]
        cf, df = count_term_frequencies([plain.words(text.lower()) for text in texts])
        for term in cf:
            yield term, cf[term], df[term]

    def word_vocabulary(self):
        cf, df = count_term_frequencies(
            [
                plain.split_without_punctuation(review.text.lower())
                for review in self.corpus
            ]
        )
        n_labelled = len(self.labelled)
        for term_id, term in enumerate(sorted(cf)):
            yield term, term_id, cf[term], df[term], (
                math.log10(n_labelled / cf[term]) if n_labelled else None
            )

    def stem_vocabulary(self):
        for word, _, occurrences, *_ in self.word_vocabulary():
            yield word, plain.stem(word), occurrences

    def ngram_vocabulary(self):
        vectoriser = Vectoriser(raw_tokens, _texts(self.corpus), 200_000, 5, 0.85)
        for term, idf in vectoriser.idf.items():
            yield term, term.count(" ") + 1, vectoriser.cf[term], vectoriser.df[
                term
            ], idf

    def word_graph_edges(self):
        for review in self.corpus:
            words = plain.split_without_punctuation(review.text.lower())
            graphs = {
                window: plain.build_word_graph(words, window) for window in (5, 4, 3, 2)
            }
            min_window_by_edge = {
                (a, b): w
                for w, graph in graphs.items()
                for a in graph
                for b in graph[a]
                if a < b
            }
            for edge, window in min_window_by_edge.items():
                yield review.review_id, *edge, window

    def word_centrality(self):
        for review in self.corpus:
            graph = plain.build_word_graph(
                plain.split_without_punctuation(review.text.lower()), 4
            )
            for term, neighbours in graph.items():
                yield review.review_id, term, len(neighbours), len(neighbours) / max(
                    len(graph) - 1, 1
                )

    def tfidf_features_stemmed(self):
        vectoriser = Vectoriser(stemmed_tokens, _texts(self.corpus), 200_000, 5, 0.85)
        for review in self.corpus:
            for term, weight in vectoriser.weights(review.text):
                yield review.review_id, term, vectoriser.columns[term], weight

    def tfidf_features_unstemmed(self):
        def tokenise(text: str) -> list[str]:
            return plain.tokens(plain.normalised(text), "_")

        vectoriser = Vectoriser(tokenise, _texts(self.corpus), 300_000, 5, 0.85)
        for review in self.corpus:
            for term, weight in vectoriser.weights(review.text):
                yield review.review_id, term, review.split_name, weight

    def tfidf_features_with_cues(self):
        def tokenise(text: str) -> list[str]:
            return plain.tokens(
                " ".join(map(plain.stem, plain.content_words(text, self.stop_words)))
            )

        vectoriser = Vectoriser(
            tokenise, _texts(self.corpus), 250_000, len(self.corpus) / 5000
        )
        for review in self.labelled:
            for term, weight in vectoriser.weights(review.text):
                yield review.review_id, vectoriser.columns[
                    term
                ], review.split_name, term, weight
            for col_id, (cue, value) in enumerate(
                zip(CUES, self._cues(review)), len(vectoriser.columns)
            ):
                if value:
                    yield review.review_id, col_id, review.split_name, cue, float(value)

    def tfidf_train_only(self):
        vectoriser = Vectoriser(raw_tokens, _texts(self.labelled), 200_000, 2, 0.95)
        for review in self.unlabelled:
            for term, weight in vectoriser.weights(review.text):
                yield review.review_id, term, weight

    def class_marker_ngrams(self):
        class_counts = Counter(review.label for review in self.labelled)
        vectoriser = Vectoriser(stemmed_tokens, _texts(self.corpus), 200_000, 5, 0.85)
        weight_sums = defaultdict(lambda: [0.0, 0.0])
        markers = defaultdict(list)
        for review in self.labelled if len(class_counts) == 2 else []:
            for term, weight in vectoriser.weights(review.text):
                weight_sums[term][review.label] += weight
        for term, observed in weight_sums.items():
            expected = [
                sum(observed) * class_counts[label] / class_counts.total()
                for label in (0, 1)
            ]
            chi2 = sum((obs - exp) ** 2 / exp for obs, exp in zip(observed, expected))
            markers[int(observed[1] > expected[1])].append(
                (-round(chi2, 6), term, chi2)
            )
        for label, candidates in markers.items():
            for rank, (_, term, chi2) in enumerate(sorted(candidates)[:100], 1):
                yield label, rank, term, chi2

    def twidf_features_joint(self):
        yield from self._twidf(
            self._joint_words, self.corpus, self.corpus if self.labelled else []
        )

    def standardise_joint_twidf(self):
        columns = defaultdict(dict)
        splits = {review.review_id: review.split_name for review in self.corpus}
        for review_id, term, *weights in self.twidf_features_joint():
            columns["word", term][review_id] = weights
        for review_id, *values in self.cue_block_for_graphs():
            for cue, value in zip(GRAPH_CUES, values):
                columns["cue", cue][review_id] = [value] * 5
        for column, cells in columns.items():
            values = np.pad(
                list(cells.values()), ((0, len(splits) - len(cells)), (0, 0))
            )
            z_scores = (values - values.mean(axis=0)) / np.where(
                np.ptp(values, axis=0), values.std(axis=0), np.inf
            )
            for review_id, row_scores in zip(cells, z_scores):
                yield review_id, *column, splits[review_id], *row_scores.tolist()

    def twidf_features_separate(self):
        fit = [review for review in self.labelled if review.split_name == "fit"]
        for name, idf_corpus, reviews in (
            ("final", self.labelled, self.corpus),
            ("trial", fit, self.labelled),
        ):
            for row in self._twidf(self._separate_words, idf_corpus, reviews):
                yield name, *row

    def stream_twidf_features(self):
        idf = self._idf(self._separate_words, self.labelled)
        for review in self.unlabelled:
            graph = plain.build_word_graph(self._separate_words(review), 4)
            for term in graph.keys() & idf.keys():
                yield review.review_id, term, len(graph[term]), len(graph[term]) / max(
                    len(graph) - 1, 1
                ) * idf[term]

    def _joint_words(self, review: Review) -> list[str]:
        return plain.graph_words(review.text, self.stop_words)

    def _separate_words(self, review: Review) -> list[str]:
        return plain.graph_words(plain.replace_br_tags(review.text), self.stop_words)

    def _idf(self, tokenise: Callable, reviews: list[Review]) -> dict[str, float]:
        cf, _ = count_term_frequencies([tokenise(review) for review in reviews])
        return {
            term: math.log10(len(self.labelled) / cf[term])
            for term in cf
            if self.labelled
        }

    def _twidf(
        self, tokenise: Callable, idf_corpus: list[Review], reviews: list[Review]
    ):
        idf = self._idf(tokenise, idf_corpus)
        for review in reviews:
            for term, centralities in _degree_centralities(tokenise(review)).items():
                if term in idf:
                    yield review.review_id, term, *(
                        centrality * idf[term] for centrality in centralities
                    )

    def _casual_tokens(self, review: Review) -> list[str]:
        return plain.casual_tokens(review.text, set().union(*self.symbols.values()))

    def _categories(self, tokens: list[str]) -> list[str]:
        return sorted(
            category
            for category, symbols in self.symbols.items()
            if not symbols.isdisjoint(tokens)
        )

    def _movie_flags(self, text: str) -> tuple[bool, bool]:
        return plain.rating_flags(
            *(rating for title, rating in self.ratings.items() if title in text)
        )

    def _cues(self, review: Review) -> list[int]:
        normalised_text = plain.normalised(review.text)
        visible_text = plain.visible(review.text)
        emoticon_counts = [
            sum(map(visible_text.count, self.symbols.get(cue, ())))
            for cue in EMOTICON_CUES
        ]
        flags = [
            *self._movie_flags(visible_text),
            *plain.rating_flags(plain.grade(normalised_text)),
        ]
        return [
            *plain.count_cues(normalised_text).values(),
            *emoticon_counts,
            *map(int, flags),
        ]


JOB_NAMES = [name for name in vars(PlainJobs) if not name.startswith("_")]
