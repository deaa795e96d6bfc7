"""Porter's suffix-stripping algorithm as published in 1980 (Program 14(3), 130-137)."""

from collections.abc import Collection

# Suffix tables for steps 1a, 2, 3 and 4 of the paper.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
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
    "ion",
    "ou",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
}

_MAX_SUFFIX_LENGTH = 7


def split_suffix(word: str, suffixes: Collection[str]) -> tuple[str, str]:
    """Split ``word`` into its base and longest matching suffix. The suffix is empty if none matches."""
    for index in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word)):
        if word[index:] in suffixes:
            return word[:index], word[index:]
    return word, ""


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and every other character to ``c``."""
    pattern = ""
    for character in word:
        pattern += (
            "v"
            if character in "aeiou" or (character == "y" and pattern[-1:] == "c")
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    pattern = _consonant_vowel_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _strip_participle_suffix(word: str) -> str:
    base, suffix = split_suffix(word, ("eed", "ed", "ing"))
    if suffix == "eed":
        return base + "ee" if _measure(base) else word
    if not suffix or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(2 * base[-1]) and _consonant_vowel_pattern(base)[-1] == "c":
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Non-letter characters are treated as consonants."""
    if len(word) <= 2 or not "a" <= word[-1] <= "z":
        return word
    base, suffix = split_suffix(word, _PLURAL_SUFFIXES)
    word = _strip_participle_suffix(base + _PLURAL_SUFFIXES.get(suffix, ""))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for table in (_DOUBLE_SUFFIXES, _DERIVATIONAL_SUFFIXES):
        base, suffix = split_suffix(word, table)
        if suffix and _measure(base) > 0:
            word = base + table[suffix]
    base, suffix = split_suffix(word, _RESIDUAL_SUFFIXES)
    if suffix and _measure(base) > 1 and (suffix != "ion" or base[-1] in "st"):
        word = base
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
