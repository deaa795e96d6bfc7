"""A tokeniser for informal text that preserves emoticons and ellipses as single tokens."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    flatten,
    regexp_replace,
    size,
    sort_array,
    transform,
)

from reeltone.frames import nested_literal
from reeltone.functions.text import NOT_SPACE, find_matches

Symbols = Mapping[str, Sequence[str]]

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]++(?:['-][\p{L}\p{M}\p{N}_]++)*+"


def _all_symbols(symbols: Symbols) -> list[str]:
    return sorted(
        {symbol for category_symbols in symbols.values() for symbol in category_symbols}
    )


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def tokenise(text: Column, symbols: Symbols) -> Column:
    """Truncate runs of a repeated character to three, then tokenise the text.

    Match precedence at each position: the longest emoticon, ``...``, a word, then a single character.
    """
    longest_first = sorted(_all_symbols(symbols), key=len, reverse=True)
    patterns = [r"\.\.\.", _WORD_PATTERN, NOT_SPACE]
    if longest_first:
        # A one-character lookahead avoids testing every emoticon against ordinary words.
        first_chars = _escape_regex(
            "".join(sorted({symbol[0] for symbol in longest_first}))
        )
        patterns.insert(
            0,
            f"(?=[{first_chars}&&{NOT_SPACE}])(?:{'|'.join(map(_escape_regex, longest_first))})",
        )
    return find_matches(
        regexp_replace(text, r"(?s)(.)\1\1\1++", "$1$1$1"), "|".join(patterns)
    )


def ellipsis_count(tokens: Column) -> Column:
    return size(tokens) - size(array_remove(tokens, "..."))


def emoticon_categories(tokens: Column, symbols: Symbols) -> Column:
    """Return the distinct categories of symbols that exactly match a token, sorted by code point."""
    categories_by_symbol: dict[str, list[str]] = {}
    for category, category_symbols in symbols.items():
        for symbol in category_symbols:
            categories_by_symbol.setdefault(symbol, []).append(category)
    matched_symbols = array_intersect(
        tokens, nested_literal(list(categories_by_symbol), "array<string>")
    )
    lookup = nested_literal(categories_by_symbol, "map<string,array<string>>")
    return sort_array(
        array_distinct(
            flatten(transform(matched_symbols, lambda symbol: lookup[symbol]))
        )
    )
