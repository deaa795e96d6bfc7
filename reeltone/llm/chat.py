"""Format conversations as training windows within a token budget.

A window holds whole turns, selected using prefix sums of their token counts. Each window after the first
repeats the conversation's system prompt and some recent history. The loss mask covers each assistant
turn only in the window where it first appears.
"""

import hashlib
import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from reeltone.llm.batches import (
    Batches,
    chunk_ranges,
    map_batches,
    align_batches_to_groups,
)
from reeltone.llm.chat_template import (
    END,
    MARKERS,
    TEXT,
    TURN,
    escape,
    parse_turns,
    unescape,
)
from reeltone.llm.tables import SideTable, sanitise_utf8
from reeltone.llm.tokens import ID_TYPE, SharedTokenizer
from reeltone.operators.ordering import number_rows
from reeltone.session import shuffle_partitions

SYSTEM, ASSISTANT = "system", "assistant"

_ROWS_PER_BATCH = 256
# Values of ``part``: the repeated system prompt, history from the previous segment, or the segment's own turn.
_OPENING, _HISTORY, _OWN = range(3)
_WINDOW_FIELDS = (
    "conv_id bigint, first_turn bigint, n_repeated int, n_tokens bigint, over_budget boolean, "
    "text string, loss_spans array<struct<start:bigint,end:bigint>>, ids binary, loss_mask binary"
)
_AUDIT_FIELDS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: ``max_tokens`` in total, including up to ``history_turns`` prior turns within ``history_tokens``.

    A new window also starts every ``segment_turns`` turns, which bounds how much of a conversation a task needs.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 1024


class _Turn(NamedTuple):
    role: str
    opening: str
    content: str
    ids: bytes
    n_opening_ids: int

    @property
    def n_ids(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize


def format_conversations(
    conversations: DataFrame,
    tokenizer: SharedTokenizer,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into one row per training window.

    ``first_turn`` is the position in the conversation of the window's first new turn, which follows
    ``n_repeated`` turns of context. ``text`` is the formatted window and ``loss_spans`` are its targets,
    in code points. ``ids`` holds its ``n_tokens`` tokens; the template markers use the three ids after
    the vocabulary. ``loss_mask`` has one byte per token, set to 1 for a target and its end marker.

    No turn is truncated or dropped: one that does not fit gets a window flagged ``over_budget``. Rows
    are ordered by ``turn`` with nulls last, then by role and text, and duplicate rows are kept. A null
    role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other
    columns are ignored.
    """

    def format_segments(batches: Batches) -> Iterator[dict]:
        chunks = (
            batch[row_range]
            for batch in batches
            for row_range in chunk_ranges(batch["text"])
        )
        for chunk, bounds in align_batches_to_groups(chunks, ["conv_id", "segment"]):
            turns = _render_turns(chunk, tokenizer)
            parts = chunk["part"].to_pylist()
            keys = chunk.select(["conv_id", "segment"]).take(bounds[:-1]).to_pylist()
            for key, (start, end) in zip(keys, itertools.pairwise(bounds.tolist())):
                yield from _build_windows(
                    key["conv_id"],
                    key["segment"],
                    turns[start:end],
                    parts[start:end],
                    budget,
                )

    sorted_turns = (
        _assign_segments(
            conversations.select(
                "conv_id", "turn", sanitise_utf8("role"), sanitise_utf8("text")
            ),
            budget,
        )
        .repartition(
            shuffle_partitions(conversations.sparkSession), "conv_id", "segment"
        )
        .sortWithinPartitions("conv_id", "segment", "part", *_turn_order())
    )
    return map_batches(
        sorted_turns,
        lambda batches: _to_column_batches(format_segments(batches)),
        _WINDOW_FIELDS,
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows back into one row of digests per conversation, to compare with its source.

    ``turns_sha256`` covers the role and content of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover all text under the loss mask, unescaped. Hashing is
    sequential, so a conversation's windows stream through a single task, one batch at a time.
    """

    def audit(batches: Batches) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row_range in chunk_ranges(batch["text"])
            for row in batch[row_range].to_pylist()
        )
        for conv_id, conv_windows in itertools.groupby(
            rows, lambda row: row["conv_id"]
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = dict.fromkeys(
                ["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0
            )
            for window in conv_windows:
                new_turns = parse_turns(window["text"])[window["n_repeated"] :]
                spans = (
                    slice(span["start"], span["end"]) for span in window["loss_spans"]
                )
                targets = "".join(unescape(window["text"][span]) for span in spans)
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for role, content in new_turns
                    ).encode()
                )
                loss_hash.update(targets.encode())
                for name, increment in zip(
                    counts, (len(new_turns), len(targets), len(window["text"]), 1)
                ):
                    counts[name] += increment
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **counts,
            }

    sorted_windows = (
        windows.select("conv_id", "first_turn", "n_repeated", "text", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return map_batches(
        sorted_windows,
        lambda batches: _to_column_batches(audit(batches)),
        _AUDIT_FIELDS,
    )


def _to_column_batches(rows: Iterator[dict]) -> Iterator[dict]:
    for batch in itertools.batched(rows, _ROWS_PER_BATCH):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``segment`` and ``part``, splitting long conversations into turn ranges and replicating context turns."""
    segment_size = budget.segment_turns
    # Wrap ``conv_id`` in a struct to make the join key null-safe.
    keyed = turns.withColumn("key", struct("conv_id"))
    long_convs = SideTable.of(
        keyed.groupBy("key").count().where(col("count") > segment_size)
    )
    single_segment_cols = {"segment": lit(0).cast("bigint"), "part": lit(_OWN)}
    if not long_convs.n_rows:
        return turns.withColumns(single_segment_cols)
    numbered = number_rows(
        long_convs.join_to(keyed, ["key"], "left_semi", "count"),
        ["conv_id", *_turn_order()],
        "place",
    )
    conv_ranges = SideTable.of(
        numbered.groupBy("key").agg(
            F.min("place").alias("first"), count("*").alias("count")
        )
    )
    turn_index = col("place") - col("first")
    own_segment = expr(f"(place - first) div {segment_size}")
    last_segment = expr(f"(count - 1) div {segment_size}")
    is_system_prompt = (turn_index == 0) & (col("role") == SYSTEM)
    is_history = (turn_index % segment_size >= segment_size - budget.history_turns) & (
        own_segment < last_segment
    )
    replicated = conv_ranges.join_to(numbered, ["key"], uses="count").withColumn(
        "segment",
        explode(
            sequence(
                own_segment,
                when(is_system_prompt, last_segment).otherwise(
                    own_segment + is_history.cast("int")
                ),
            )
        ),
    )
    part = (
        when(col("segment") == own_segment, _OWN)
        .when(is_system_prompt, _OPENING)
        .otherwise(_HISTORY)
    )
    short_conv_turns = (
        long_convs.join_to(keyed, ["key"], "left_anti", "count")
        .drop("key")
        .withColumns(single_segment_cols)
    )
    return short_conv_turns.unionByName(
        replicated.select(*turns.columns, "segment", part.alias("part"))
    )


def _render_turns(batch: pa.RecordBatch, tokenizer: SharedTokenizer) -> list[_Turn]:
    """Tokenise roles and contents separately from the markers, so turn ids can be concatenated into a window."""
    roles = batch["role"].to_pylist()
    escaped = [
        escape(text) for pair in zip(roles, batch["text"].to_pylist()) for text in pair
    ]
    all_ids, bounds = tokenizer.encode(pa.array(escaped, pa.large_string()))
    ids = [
        all_ids[start:end].tobytes()
        for start, end in itertools.pairwise(bounds.tolist())
    ]
    turn_id, text_id, end_id = (
        np.array(tokenizer.n_ids + i, ID_TYPE).tobytes() for i in range(len(MARKERS))
    )
    turns = []
    for role, role_text, content, role_ids, content_ids in zip(
        roles, escaped[::2], escaped[1::2], ids[::2], ids[1::2]
    ):
        opening_ids = turn_id + role_ids + text_id
        n_opening_ids = len(opening_ids) // ID_TYPE.itemsize
        turns.append(
            _Turn(
                role,
                TURN + role_text + TEXT,
                content,
                opening_ids + content_ids + end_id,
                n_opening_ids,
            )
        )
    return turns


def _build_windows(
    conv_id: int,
    segment: int,
    turns: list[_Turn],
    parts: list[int],
    budget: WindowBudget,
) -> Iterator[dict]:
    n_system = int(turns[0].role == SYSTEM and (segment == 0 or parts[0] == _OPENING))
    token_offsets = list(
        itertools.accumulate((turn.n_ids for turn in turns), initial=0)
    )
    available_tokens = budget.max_tokens - token_offsets[n_system]
    start = segment_start = parts.index(_OWN)
    while start < len(turns):
        min_end = min(max(start, n_system) + 1, len(turns))
        # Trim history to fit the first new turn, then add as many new turns as the budget allows.
        min_offset = max(
            token_offsets[start] - budget.history_tokens,
            token_offsets[min_end] - available_tokens,
        )
        history_start = max(
            min(bisect_left(token_offsets, min_offset), start),
            start - budget.history_turns,
            n_system,
        )
        end = max(
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
            min_end,
        )
        if end < len(
            turns
        ):  # Prefer ending on an assistant turn, so a prompt stays with its response.
            end = next(
                (
                    stop
                    for stop in range(end, min_end - 1, -1)
                    if turns[stop - 1].role == ASSISTANT
                ),
                end,
            )
        context_turns = turns[:n_system] + turns[history_start:start] if start else []
        turn_index = segment * budget.segment_turns + start - segment_start
        yield {
            "conv_id": conv_id,
            "first_turn": turn_index,
            **_window(context_turns, turns[start:end], budget),
        }
        start = end


def _window(
    context_turns: Sequence[_Turn], new_turns: Sequence[_Turn], budget: WindowBudget
) -> dict:
    texts = []
    spans = []
    mask = bytearray()
    n_chars = 0
    for index, turn in enumerate([*context_turns, *new_turns]):
        is_target = turn.role == ASSISTANT and index >= len(context_turns)
        if is_target:
            spans.append(
                (
                    n_chars + len(turn.opening),
                    n_chars + len(turn.opening) + len(turn.content),
                )
            )
        mask += bytes(turn.n_opening_ids) + bytes([is_target]) * (
            turn.n_ids - turn.n_opening_ids
        )
        texts.append(turn.opening + turn.content + END)
        n_chars += len(texts[-1])
    return {
        "n_repeated": len(context_turns),
        "n_tokens": len(mask),
        "over_budget": len(mask) > budget.max_tokens,
        "text": "".join(texts),
        "loss_spans": spans,
        "ids": b"".join(turn.ids for turn in [*context_turns, *new_turns]),
        "loss_mask": bytes(mask),
    }
