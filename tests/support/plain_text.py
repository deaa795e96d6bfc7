"""Unoptimised pure-Python reference implementations of the text transformations, applied per review."""

import functools
import string
from collections.abc import Collection

import regex

from reeltone.functions import porter
from reeltone.functions.text import CONTRACTIONS, ENTITIES, GRAPH_CONTRACTIONS

_BLANK_PUNCTUATION = str.maketrans(string.punctuation, " " * len(string.punctuation))
_NUMBER_WORDS = "zero one two three four five six seven eight nine ten".split()
_CASUAL_TOKEN = regex.compile(
    r"\.\.\.|[\p{L}\p{M}\p{N}_]+(?:['-][\p{L}\p{M}\p{N}_]+)*|.", regex.DOTALL
)
_WORD = regex.compile(r"\P{White_Space}+")

stem = functools.cache(porter.stem)


def words(text: str) -> list[str]:
    return _WORD.findall(text)


def split_without_punctuation(text: str) -> list[str]:
    return words(text.translate(_BLANK_PUNCTUATION))


def tokens(text: str, extra_chars: str = "") -> list[str]:
    return regex.findall(rf"[\p{{L}}\p{{N}}{extra_chars}]{{2,}}", text)


def ngrams(sequence: list[str], lengths: Collection[int] = (1, 2, 3, 4)) -> list[str]:
    return [
        " ".join(sequence[i : i + n])
        for n in lengths
        for i in range(len(sequence) - n + 1)
    ]


def visible(text: str) -> str:
    for pattern in (
        "<!--.*?-->",
        "<script.*?</script>|<style.*?</style>",
        "</?[a-z!][^>]*>",
    ):
        text = regex.sub(
            pattern, "", text, flags=regex.DOTALL | regex.IGNORECASE | regex.ASCII
        )
    return regex.sub(
        "|".join(dict(ENTITIES)), lambda entity: dict(ENTITIES)[entity[0]], text
    )


def _expand_contractions(text: str, contractions: tuple) -> str:
    return functools.reduce(lambda acc, pair: acc.replace(*pair), contractions, text)


def normalised(text: str) -> str:
    return _expand_contractions(visible(text.lower()), CONTRACTIONS)


def replace_br_tags(text: str) -> str:
    return text.replace("<br />", " ")


def content_words(text: str, stop_words: Collection[str]) -> list[str]:
    return [
        word
        for word in split_without_punctuation(normalised(text))
        if word not in stop_words
    ]


def graph_words(text: str, stop_words: Collection[str]) -> list[str]:
    filtered = [
        word
        for word in words(_expand_contractions(text.lower(), GRAPH_CONTRACTIONS))
        if word not in stop_words
    ]
    return split_without_punctuation(" ".join(map(stem, filtered)))


def build_word_graph(sequence: list[str], window: int) -> dict[str, set[str]]:
    """Build the word co-occurrence graph, which is empty for a review with fewer than two words."""
    graph = {word: set() for word in sequence}
    for i, word in enumerate(sequence):
        graph[word] |= set(sequence[max(i - window + 1, 0) : i + window]) - {word}
    return graph if len(sequence) > 1 else {}


def casual_tokens(text: str, symbols: Collection[str]) -> list[str]:
    text = regex.sub(r"(?s)(.)\1{3,}", r"\1\1\1", text)
    candidates = sorted(
        (symbol for symbol in symbols if symbol and symbol in text),
        key=len,
        reverse=True,
    )
    result, offset = [], 0
    while word := _WORD.search(text, offset):
        emoticon = next(
            (symbol for symbol in candidates if text.startswith(symbol, word.start())),
            None,
        )
        result.append(emoticon or _CASUAL_TOKEN.match(text, word.start())[0])
        offset = word.start() + len(result[-1])
    return result


def grade_mentions(text: str) -> list[str]:
    mentions = []
    sequence = words(text)
    denominators = ("10", "ten")
    for prev_word, word, next_word in zip(
        [None, *sequence], sequence, [*sequence[1:], ""]
    ):
        if word in ("on", "over") and next_word.startswith(denominators):
            mentions.append(prev_word)
        for slash_idx in (i for i, char in enumerate(word) if char == "/"):
            if (word[slash_idx + 1 :] or next_word).startswith(denominators):
                mentions.append(word[:slash_idx] or prev_word)
    return [mention for mention in mentions if mention is not None]


def parse_grade(mention: str) -> float | None:
    if regex.fullmatch(r"[+-]?[0-9]+", mention.replace(".", "", 1)) and not regex.match(
        r"\.[+-]", mention
    ):
        return float(mention)
    if mention[-1] in string.digits:
        decimal_idx = max(mention.rfind("."), mention.rfind(","))
        invalid = [
            i
            for i, char in enumerate(mention)
            if char not in string.digits and i != decimal_idx
        ]
        if not invalid:
            return None
        chars = (
            "." if i == decimal_idx else mention[i]
            for i in range(invalid[0], len(mention))
            if i not in invalid
        )
        return float("".join(chars).removeprefix("."))
    word = "eight" if mention.lower() == "height" else mention.lower()
    return float(_NUMBER_WORDS.index(word)) if word in _NUMBER_WORDS else None


def grade(text: str) -> float | None:
    values = [parse_grade(mention) for mention in grade_mentions(text)]
    if not values or None in values or max(values) - min(values) >= 7:
        return None
    return sum(values) / len(values)


def rating_flags(*ratings: float | None) -> tuple[bool, bool]:
    """Return whether any rating is good (above 6.8) and whether any is bad (below 4), ignoring nulls."""
    non_null = [rating for rating in ratings if rating is not None]
    return any(rating > 6.8 for rating in non_null), any(
        rating < 4 for rating in non_null
    )


def count_cues(text: str) -> dict[str, int]:
    return {
        "excla": text.count("!"),
        "inter": text.count("?"),
        "n_chars": len(text),
        "wordcount": len(words(text)),
        "susp": text.count("..."),
    }
