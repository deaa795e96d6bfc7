"""Text preprocessing pipelines that turn raw reviews into tokens for the feature jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lower

from reeltone.functions import text as T
from reeltone.functions.stemming import porter2_stems, porter_stems


def raw_tokens(text: Column) -> Column:
    """Lowercase and tokenise the text without stripping markup."""
    return T.word_tokens(lower(text))


def normalised_tokens(text: Column) -> Column:
    """The tokens of the normalised text."""
    return T.word_tokens(T.normalised(text))


def content_words(text: Column, stop_words: Sequence[str]) -> Column:
    """The words of the normalised text without ASCII punctuation and stop words."""
    return T.without(T.split_on_space_and_punctuation(T.normalised(text)), stop_words)


def stemmed_tokens(text: Column) -> Column:
    """The tokens of the normalised text after stemming its words with their punctuation attached."""
    return T.alphanumeric_tokens(porter_stems(T.normalised(text)))


def stemmed_content_tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Stem the words that ``content_words`` would return, then tokenise."""
    return T.alphanumeric_tokens(
        porter_stems(T.replace_punctuation(T.normalised(text)), stop_words)
    )


def letter_stem_tokens(text: Column) -> Column:
    """Apply Porter2 to the ASCII words in the visible text and return stems of at least two letters."""
    return T.alphanumeric_tokens(porter2_stems(T.letters_only(T.visible_text(text))))


def graph_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Return graph-of-words tokens. Stop word removal and stemming run before splitting on punctuation."""
    return T.split_on_space_and_punctuation(
        porter_stems(T.replace_in_order(lower(text), T.GRAPH_CONTRACTIONS), stop_words)
    )
