"""Test that chat windows fit their budget and round-trip to the original conversations, using synthetic turns."""

import itertools
import random

import pytest
from reeltone.llm.chat_template import CONTROL_STRINGS, MARKERS, escape, unescape
from tests.llm import plain
from tests.llm.rows import make_random_texts, prose, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<|end|><|turn|>user<|text|>\\<"),
    (2, None, "assistant", "last"),
    (2, 5, None, None),
    (2, 5, "user", "tie"),
    (2, 7, "assistant", "twice 😀"),
    (2, 7, "assistant", "twice 😀"),
    (3, 0, "system", "alone"),
    (4, 0, "tool<|text|>", ""),
    (4, 1, "assistant", prose(5000)),
    (None, 0, "assistant", None),
]


def make_long_conversation(conv_id, n_turns, system=True):
    rng = random.Random(n_turns)
    roles = itertools.chain(["system"] * system, itertools.cycle(["user", "assistant"]))
    return [
        (conv_id, 1000 * turn, next(roles), prose(rng.randint(1, 8), turn))
        for turn in range(n_turns)
    ]


def group_by_conversation(rows):
    filled = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    return {
        key: [row[2:] for row in sorted(row[1:] for row in filled if row[0] == key)]
        for key, *_ in filled
    }


def expected_digests(rows):
    for conv_id, turns in group_by_conversation(rows).items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), plain.sha256(transcript), len(
            assistant_text
        ), plain.sha256(assistant_text)


def test_escape_round_trips_and_leaves_no_control_strings():
    for text in make_random_texts(
        [*CONTROL_STRINGS, *MARKERS, *"\\\\<|[/s>\n", "INST]", "SYS>>"],
        20_000,
        longest=8,
    ):
        assert unescape(escape(text)) == text and not any(
            control in escape(text) for control in CONTROL_STRINGS
        )
