"""Extract grades out of ten from review text, such as ``8/10``, ``7 / 10`` or ``two over ten``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)

from reeltone.frames import nested_literal
from reeltone.functions.text import SPACE, bind, words

# Exclusive thresholds for classifying a grade or film rating as good or bad.
GOOD_ABOVE = 6.8
BAD_BELOW = 4.0
# Mentions that differ by at least this much are treated as conflicting.
MAX_SPREAD = 7.0

# Grades written as words; "height" is a common misspelling of "eight".
NUMBER_WORDS = {
    "zero": 0,
    "one": 1,
    "two": 2,
    "three": 3,
    "four": 4,
    "five": 5,
    "six": 6,
    "seven": 7,
    "eight": 8,
    "height": 8,
    "nine": 9,
    "ten": 10,
}


def _is_ten(text: Column) -> Column:
    return text.startswith("10") | text.startswith("ten")


def _extract_grade_mentions(
    prev_word: Column, word: Column, next_word: Column
) -> Column:
    """Return the candidate grades for a word, given its neighbours. Null elements indicate no match."""

    def extract_numerators(parts: Column) -> Column:
        def extract_numerator(part: Column, index: Column) -> Column:
            is_trailing_slash = (index == size(parts) - 1) & (part == "")
            is_out_of_ten = (index > 0) & _is_ten(
                when(is_trailing_slash, next_word).otherwise(part)
            )
            prefix = array_join(F.slice(parts, 1, index), "/")
            return when(is_out_of_ten, when(prefix == "", prev_word).otherwise(prefix))

        return transform(parts, extract_numerator)

    return (
        when(word.contains("/"), bind(split(word, "/"), extract_numerators))
        .when(word.isin("on", "over") & _is_ten(next_word), array(prev_word))
        .otherwise(array())
    )


def mentions(text: Column) -> Column:
    """Extract the tokens preceding ``/10``, ``on ten``, ``over 10`` and similar, in order of appearance."""

    def extract_mentions(tokens: Column) -> Column:
        candidates = transform(
            tokens,
            lambda word, i: _extract_grade_mentions(
                get(tokens, i - 1), word, get(tokens, i + 1)
            ),
        )
        return array_compact(flatten(candidates))

    may_contain_grade = text.rlike(f"[/{SPACE}](?:10|ten)")
    return when(may_contain_grade, bind(words(text), extract_mentions)).otherwise(
        array()
    )


def _parse_trailing_number(mention: Column) -> Column:
    """Parse the trailing number in text such as ``~8.5`` or ``rated:7,5``.

    The last dot or comma is the decimal separator; all other non-digits are treated as noise. The number
    starts after the first noise character. Returns null if there are no noise characters.
    """
    masked = regexp_replace(mention, r"[^0-9.,]|[.,](?=[^.,]*[.,])", "x")
    digits = translate(regexp_extract(masked, r"^[^x]*+x(.*[0-9])\z", 1), ",x", ".")
    return regexp_replace(digits, r"^\.", "").try_cast("double")


def value(mention: Column) -> Column:
    """Parse a mention as a number, returning null if it cannot be parsed."""
    return coalesce(
        when(
            mention.rlike(r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"),
            mention.try_cast("double"),
        ),
        _parse_trailing_number(mention),
        try_element_at(
            nested_literal(NUMBER_WORDS, "map<string,double>"), lower(mention)
        ),
    )


def reconcile_grades(grade_mentions: Column) -> Column:
    """Average a review's grade mentions. Return null if there are none, any is unparseable, or they conflict."""

    def mean(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return when(
            array_max(values) - array_min(values) < MAX_SPREAD,
            try_divide(total, size(values)),
        )

    return bind(transform(grade_mentions, value), mean)


def is_good(grade: Column) -> Column:
    return coalesce(grade > GOOD_ABOVE, lit(False))


def is_bad(grade: Column) -> Column:
    return coalesce(grade < BAD_BELOW, lit(False))
