"""The revised English stemmer (Porter2, 2001) for words of lowercase ASCII letters."""

import re

from reeltone.functions.porter import split_suffix

# The algorithm's exceptions: irregular words, and words that are invariant after plural suffix removal.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
_INVARIANT_AFTER_PLURAL = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Suffix tables for steps 2, 3 and 4.
_DOUBLE_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_RESIDUAL_SUFFIXES = {
    "al",
    "ance",
    "ence",
    "er",
    "ic",
    "able",
    "ible",
    "ant",
    "ement",
    "ment",
    "ent",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
    "ion",
}
# These suffixes only match when preceded by one of the listed letters.
_VALID_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_VOWEL = re.compile("[aeiouy]")
_SYLLABLE = re.compile("[aeiouy][^aeiouy]|$")
_PREFIX = re.compile("gener|commun|arsen")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_SHORT_SYLLABLE = re.compile("(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")


def _strip_plural_suffix(word: str) -> str:
    base, suffix = split_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and _VOWEL.search(base[:-1]) else word


def _strip_participle_suffix(word: str, r1_start: int) -> str:
    base, suffix = split_suffix(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1_start else word
    if not suffix or not _VOWEL.search(base):
        return word
    if base.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
        return base[:-1]
    is_short = len(base) <= r1_start and _SHORT_SYLLABLE.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _suffix_rule_applies(base: str, suffix: str, region_start: int) -> bool:
    return (
        bool(suffix)
        and len(base) >= region_start
        and base[-1] in _VALID_PRECEDING_LETTERS.get(suffix, base)
    )


def stem(word: str) -> str:
    """Return the stem of a word consisting of lowercase ASCII letters."""
    if len(word) <= 2 or word in _IRREGULAR_STEMS:
        return _IRREGULAR_STEMS.get(word, word)
    word = _CONSONANT_Y.sub(r"\1Y", word)
    r1_start = (_PREFIX.match(word) or _SYLLABLE.search(word)).end()
    r2_start = _SYLLABLE.search(word, r1_start).end()
    word = _strip_plural_suffix(word)
    if word in _INVARIANT_AFTER_PLURAL:
        return word
    word = _strip_participle_suffix(word, r1_start)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    base, suffix = split_suffix(word, _DOUBLE_SUFFIXES)
    if _suffix_rule_applies(base, suffix, r1_start):
        word = base + _DOUBLE_SUFFIXES[suffix]
    base, suffix = split_suffix(word, _DERIVATIONAL_SUFFIXES)
    if _suffix_rule_applies(base, suffix, r2_start if suffix == "ative" else r1_start):
        word = base + _DERIVATIONAL_SUFFIXES[suffix]
    base, suffix = split_suffix(word, _RESIDUAL_SUFFIXES)
    if _suffix_rule_applies(base, suffix, r2_start):
        word = base
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2_start:
        word = base
    elif (
        word.endswith("e")
        and len(base) >= r1_start
        and not _SHORT_SYLLABLE.search(base)
    ):
        word = base
    return word.lower()
