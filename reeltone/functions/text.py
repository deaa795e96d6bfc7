"""Cleaning and tokenising text with built-in expressions."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
)

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# Contractions and their long forms for the TF-IDF jobs; they are replaced in this order.
CONTRACTIONS = (
    ("won't", "will not"),
    ("'ll", " will"),
    ("can't", "cannot"),
    ("n't", " not"),
    ("i'd", "i would"),
    ("i'm", "i am"),
    ("you're", "you are"),
    ("wanna", "want to"),
    ("gonna", "going to"),
    ("it's", "it is"),
    ("he's", "he is"),
    ("'ve", " have"),
)

# The shorter list of the TW-IDF jobs.
GRAPH_CONTRACTIONS = (
    ("'ll", " will"),
    ("n't", " not"),
    ("i'm", "i am"),
    ("you're", "you are"),
)

# The HTML entities that are decoded. The ampersand comes last so that nothing is decoded twice.
ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&amp;", "&"),
)


def _unclosed_tag_pattern(unclosed: str, other: str) -> str:
    """From an ``unclosed`` opener on, only elements of the ``other`` kind can end.

    Each match removes one of these but for its last ``>``, by which the next match knows to go on likewise.
    """
    return rf"(?:(?=<{unclosed})|\G(?<=</{other})>)(.*?(?=<{other}|\z))(?:<{other}.*?</{other}(?=>)|(.*))"


# Comments, then scripts and styles, then tags. Once an opening has no end, no later one of its kind
# has, so the groups take what follows and put it back instead of having it searched again and again.
_MARKUP_REPLACEMENTS = (
    (r"<!--.*?-->|(<!--.*)", "$1"),
    (
        r"<script.*?</script>|<style.*?</style>"
        rf"|{_unclosed_tag_pattern('script', 'style')}|{_unclosed_tag_pattern('style', 'script')}",
        "$1$2$3$4",
    ),
    (r"</?[a-z!][^>]*+>|(</?[a-z!].*)", "$1"),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """The non-overlapping matches of ``pattern``, from the left."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_in_order(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements one after the other, each everywhere."""
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def occurrences(text: Column, part: Column) -> Column:
    """How often the non-empty ``part`` occurs in ``text`` without overlapping itself."""
    removed = octet_length(text) - octet_length(replace(text, part))
    return (removed / octet_length(part)).cast("int")


def visible_text(text: Column) -> Column:
    """Remove comments, scripts, styles and tags, then decode entities.

    Markup that is never closed stays, and so do look-alikes such as ``<3``.
    """
    for pattern, kept in _MARKUP_REPLACEMENTS:
        text = regexp_replace(text, f"(?is)(?=[<>])(?:{pattern})", kept)
    return replace_in_order(text, ENTITIES)


def replace_br_tags(text: Column) -> Column:
    """Turn each literal ``<br />`` into a blank."""
    return replace(text, lit("<br />"), lit(" "))


def normalised(text: Column) -> Column:
    """Lower-case, strip markup and expand contractions."""
    return replace_in_order(visible_text(lower(text)), CONTRACTIONS)


def words(text: Column) -> Column:
    """The runs between Unicode white space."""
    return find_matches(text, f"{NOT_SPACE}+")


def split_on_space_and_punctuation(text: Column) -> Column:
    """The runs between Unicode white space and the 32 ASCII punctuation characters."""
    return find_matches(text, rf"[^{SPACE}\p{{Punct}}]+")


def replace_punctuation(text: Column) -> Column:
    """Turn each of the 32 ASCII punctuation characters into a blank."""
    return regexp_replace(text, r"\p{Punct}", " ")


def letters_only(text: Column) -> Column:
    """The runs of ASCII letters, in lower case and joined by blanks."""
    return lower(joined(find_matches(text, "[A-Za-z]+")))


def word_tokens(text: Column) -> Column:
    """The runs of two or more letters, numbers or underscores."""
    return find_matches(text, r"[\p{L}\p{N}_]{2,}")


def alphanumeric_tokens(text: Column) -> Column:
    """The runs of two or more letters or numbers."""
    return find_matches(text, r"[\p{L}\p{N}]{2,}")


def blank_separated(text: Column) -> Column:
    """Trim white space and split at every single blank, keeping the empty pieces."""
    return split(
        regexp_replace(text, rf"^{SPACE}+|{SPACE}(?<!{SPACE}{{2}}){SPACE}*+\z", ""), " "
    )


def without(tokens: Column, unwanted: Sequence[str]) -> Column:
    """The tokens that are not in ``unwanted``, in their order and with their repeats."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*unwanted)) if unwanted else tokens
    )


def joined(tokens: Column) -> Column:
    return concat_ws(" ", tokens)
