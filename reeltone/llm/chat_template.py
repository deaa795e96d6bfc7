r"""The chat template: ``<|turn|>role<|text|>content<|end|>`` for each turn.

Roles and contents are escaped by doubling backslashes and inserting one after the first character of any
control string from this or another common template: ``</s>`` becomes ``<\/s>``. This prevents text from
injecting a turn, and removing the escape backslashes restores the original.
"""

import re

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_TO_ESCAPE = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)]
    )
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into the unescaped role and content of each turn."""
    turns = (turn.removesuffix(END).split(TEXT) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(content)) for role, content in turns]
