"""Hand-crafted sentiment features (cues) for reviews: punctuation, emoticons, grades and movie mentions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    exists,
    expr,
    inline,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from reeltone.frames import columns_except, nested_literal
from reeltone.functions import casual, grades
from reeltone.functions import text as T
from reeltone.operators.phrases import with_entries_found
from reeltone.schema import CUES, EMOTICON_CUES, GRAPH_CUES


def counted_cues(text: Column) -> dict[str, Column]:
    """Return count expressions for ``!``, ``?``, characters, words and ``...``, keyed by cue name."""
    return {
        "excla": T.occurrences(text, lit("!")),
        "inter": T.occurrences(text, lit("?")),
        "n_chars": length(text),
        "wordcount": size(T.words(text)),
        "susp": T.occurrences(text, lit("...")),
    }


def with_grade(reviews: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the count of grade ``mentions``, the reconciled ``grade``, ``good_grade`` and ``bad_grade``."""
    mentions = col("mentions")
    grade = col("grade")
    return (
        reviews.withColumn("mentions", grades.mentions(col(text_col)))
        .withColumns(
            {"mentions": size(mentions), "grade": grades.reconcile_grades(mentions)}
        )
        .withColumns(
            {"good_grade": grades.is_good(grade), "bad_grade": grades.is_bad(grade)}
        )
    )


def with_movies(
    reviews: DataFrame, movies: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add ``movies`` (the ``title, rating`` of each movie mentioned), ``good_movie`` and ``bad_movie``."""
    return with_entries_found(reviews, text_col, movies, "title", "movies").withColumns(
        {
            "good_movie": exists("movies", lambda movie: grades.is_good(movie.rating)),
            "bad_movie": exists("movies", lambda movie: grades.is_bad(movie.rating)),
        }
    )


def count_emoticons(reviews: DataFrame, emoticons: DataFrame) -> DataFrame:
    """Return ``review_id, category, occurrences, whole_word`` for each emoticon category found in a review."""
    text = col("text")

    def summarise_category(matches: Column, category: Column) -> Column:
        symbols = _symbols_in_category(matches, category)
        return struct(
            category.alias("category"),
            _total_occurrences(text, symbols).alias("occurrences"),
            arrays_overlap(symbols, col("words")).alias("whole_word"),
        )

    matches = col("found")
    return (
        with_entries_found(reviews, "text", emoticons, "symbol", "found")
        .withColumn("words", when(size(matches) > 0, T.words(text)))
        .select(
            "review_id",
            inline(
                transform(
                    array_distinct(matches.category),
                    lambda c: summarise_category(matches, c),
                )
            ),
        )
    )


def tfidf_cues(
    reviews: DataFrame, emoticons: DataFrame, movies: DataFrame
) -> DataFrame:
    """Replace ``text`` with the 27 cue columns used alongside the TF-IDF matrix.

    Counts and grades are extracted from the normalised text. Emoticons and titles are matched against the
    case-preserved visible text, since ``:D`` and most titles would not match after lower-casing.
    """
    text, visible = col("text"), col("visible")
    enriched = reviews.withColumns(
        {"normal": T.normalised(text), "visible": T.visible_text(text)}
    )
    enriched = with_movies(
        with_entries_found(enriched, "visible", emoticons, "symbol", "found"),
        movies,
        "visible",
    )
    categories = nested_literal(list(EMOTICON_CUES), "array<string>")
    totals = transform(
        categories,
        lambda c: _total_occurrences(visible, _symbols_in_category(col("found"), c)),
    )
    emoticon_cues = {
        cue: expr(f"emoticons[{index}]") for index, cue in enumerate(EMOTICON_CUES)
    }
    enriched = with_grade(enriched.withColumn("emoticons", totals), "normal")
    return _select_cue_columns(
        enriched.withColumns(counted_cues(col("normal")) | emoticon_cues), reviews, CUES
    )


def graph_cues(reviews: DataFrame, symbols: casual.Symbols) -> DataFrame:
    """Replace ``text`` with the 25 cue columns used alongside the TW-IDF matrices; emoticons are whole-word flags."""
    text = col("text")
    enriched = with_grade(reviews.withColumn("text", T.replace_br_tags(text)))
    enriched = enriched.withColumn(
        "categories", casual.emoticon_categories(T.words(text), symbols)
    )
    cues = enriched.withColumns(
        counted_cues(text)
        | {cue: array_contains("categories", cue) for cue in EMOTICON_CUES}
    )
    return _select_cue_columns(cues, reviews, GRAPH_CUES)


def _select_cue_columns(
    cues: DataFrame, reviews: DataFrame, cue_names: tuple[str, ...]
) -> DataFrame:
    return cues.selectExpr(
        *columns_except(reviews, "text"),
        *(f"CAST({name} AS int) AS {name}" for name in cue_names),
    )


def _symbols_in_category(matches: Column, category: Column) -> Column:
    return F.filter(matches, lambda entry: entry.category == category).symbol


def _total_occurrences(text: Column, symbols: Column) -> Column:
    return aggregate(
        symbols, lit(0), lambda total, symbol: total + T.occurrences(text, symbol)
    )
