r"""Byte-level BPE pre-tokenization, using vectorized array operations instead of a regular expression.

The pre-tokens (slices) are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the limited lookahead the pattern
needs. Each class maps to a state transition function. Function composition is associative, so all
states can be computed with a prefix scan (Ladner and Fischer, 1980). The state and the character
class together determine whether a pre-token starts at that position.
"""

import enum
import functools
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Suffixes that follow the apostrophe in a contraction.
_SHORT_CONTRACTIONS = ("s", "t", "m", "d")
_LONG_CONTRACTIONS = ("re", "ve", "ll")
# Arrow treats the four separator control characters as whitespace; Unicode's White_Space property does not.
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


class _CharClass(enum.IntEnum):
    LETTER, NUMBER, SIGN = range(3)
    # Whitespace before whitespace or end of text; a space before non-whitespace; other whitespace before non-whitespace.
    SPACE, LEADING_BLANK, LAST_SPACE = range(3, 6)
    # An apostrophe followed by a one-letter or two-letter contraction suffix.
    SHORT_APOSTROPHE, LONG_APOSTROPHE = range(6, 8)


class _State(enum.IntEnum):
    START, LETTERS, NUMBERS, SIGNS, SPACES, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a pre-token."""
    if state in (_State.ONE_LEFT, _State.TWO_LEFT):
        return (_State.START if state == _State.ONE_LEFT else _State.ONE_LEFT), False
    if char_class in (_CharClass.LEADING_BLANK, _CharClass.LAST_SPACE):
        return (
            _State.AFTER_BLANK
            if char_class == _CharClass.LEADING_BLANK
            else _State.START
        ), True
    if char_class in (
        _CharClass.SHORT_APOSTROPHE,
        _CharClass.LONG_APOSTROPHE,
    ) and state not in (_State.SIGNS, _State.AFTER_BLANK):
        return (
            _State.ONE_LEFT
            if char_class == _CharClass.SHORT_APOSTROPHE
            else _State.TWO_LEFT
        ), True
    run_states = {
        _CharClass.LETTER: _State.LETTERS,
        _CharClass.NUMBER: _State.NUMBERS,
        _CharClass.SPACE: _State.SPACES,
    }
    next_state = run_states.get(char_class, _State.SIGNS)
    return next_state, state not in (next_state, _State.AFTER_BLANK)


class _Automaton:
    """Finite-state machine that enumerates the transition functions of all character sequences and precomputes their compositions."""

    def __init__(self):
        inner_transitions = [
            tuple(_step(state, char_class)[0] for state in _State)
            for char_class in _CharClass
        ]
        start_transitions = [
            (transition[_State.START],) * len(_State)
            for transition in inner_transitions
        ]
        transitions = list(dict.fromkeys(inner_transitions + start_transitions))
        for first in transitions:
            transitions += {
                self._then(first, second) for second in inner_transitions
            } - set(transitions)
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }
        self._inside = np.array(
            [transition_ids[transition] for transition in inner_transitions], np.int32
        )
        self._opening = np.array(
            [transition_ids[transition] for transition in start_transitions], np.int32
        )
        self._composed = np.array(
            [
                [transition_ids[self._then(f, g)] for g in transitions]
                for f in transitions
            ],
            np.int32,
        )
        # Indexed by the composed transition of all preceding characters and the class of the next character.
        self._begins = np.array(
            [
                [_step(f[_State.START], char_class)[1] for char_class in _CharClass]
                for f in transitions
            ]
        )

    def begins_slice(
        self, char_classes: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a pre-token. ``text_starts`` indexes each text's first character."""
        transitions = self._inside.take(char_classes)
        transitions[text_starts] = self._opening[char_classes[text_starts]]
        is_start = np.ones(len(char_classes), bool)
        is_start[1:] = self._begins.take(
            self._scan(transitions)[:-1] * len(_CharClass) + char_classes[1:]
        )
        is_start[text_starts] = True
        return is_start

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Return the composed transition of every prefix, using O(n) work in O(log n) array operations."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._compose(transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes


_get_automaton = functools.cache(_Automaton)


def slice_bounds(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pre-tokens in the UTF-8 texts in ``content``, including the text offsets ``bounds``."""
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero((content & 0xC0) != 0x80)
    char_bounds = np.searchsorted(byte_offsets, bounds)
    is_start = _get_automaton().begins_slice(
        _classify_code_points(code_points, char_bounds),
        char_bounds[char_bounds < len(code_points)],
    )
    return np.append(byte_offsets[is_start], len(content))


@functools.cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies every code point as a letter, number, whitespace or other (``SIGN``)."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    content = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero((content & 0xC0) != 0x80), len(content))
    characters = pa.LargeStringArray.from_buffers(
        len(code_points), pa.py_buffer(offsets), pa.py_buffer(content)
    )
    char_classes = np.full(sys.maxunicode + 1, _CharClass.SIGN, np.uint8)
    predicates = {
        _CharClass.LETTER: pc.utf8_is_alpha,
        _CharClass.NUMBER: pc.utf8_is_numeric,
        _CharClass.SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        char_classes[code_points[np.asarray(predicate(characters))]] = char_class
    char_classes[_SEPARATOR_CONTROLS] = _CharClass.SIGN
    return char_classes


def _classify_code_points(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    char_classes = _build_char_class_table().take(code_points)
    continues_text = np.ones(len(char_classes) + 2, bool)
    continues_text[bounds] = False

    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _CharClass.SPACE)
        & (char_classes[1:] != _CharClass.SPACE)
        & continues_text[1:-2]
    )
    char_classes[last_spaces] = np.where(
        code_points[last_spaces] == ord(" "),
        _CharClass.LEADING_BLANK,
        _CharClass.LAST_SPACE,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for char_class, suffixes in (
        (_CharClass.SHORT_APOSTROPHE, _SHORT_CONTRACTIONS),
        (_CharClass.LONG_APOSTROPHE, _LONG_CONTRACTIONS),
    ):
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    continues_text[matches + offset]
                    & (code_points.take(matches + offset, mode="clip") == ord(letter))
                ]
            char_classes[matches] = char_class
    return char_classes
