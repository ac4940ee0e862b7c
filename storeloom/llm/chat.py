"""Formatting conversations for training, with a loss flag on every piece of text.

A template declares the control strings around a turn, the order in which
roles may follow each other and the roles to learn from. A finite-state
machine walks each conversation through that order. The output is a table of
segments: joined in order they are the training text, and those with
``loss`` set are what the model learns to write.

Control strings inside a text are escaped: an escape character follows each
character with which a control string starts, so no text can open or close a
turn, and the original can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, allowed order of roles and roles to learn from.

    All control strings start with ``<`` and none holds a backslash.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


_SPECIAL = re.compile(r"([<\\])")
_ESCAPED = re.compile(r"([<\\])\\")


def escape(text: str) -> str:
    return _SPECIAL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


SEGMENTS = "conv_id long, turn_no long, part int, segment string, loss boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Return the text segments of every conversation, in order within each partition.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by
    ``turn`` (nulls first), ties by role and text, and repeated rows stay.
    Null roles and texts count as empty; rows without a ``conv_id`` form one
    conversation. ``turn_no`` counts from 0; ``part`` is 0 for the opening
    control strings, 1 for the text and 2 for the closing one. ``in_order``
    is false for a turn whose role may not follow the one before; such turns
    are formatted too. Other columns play no part.

    Rows are streamed in sorted order, so a long conversation is never held
    in memory.
    """
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                     F.coalesce(F.col("role"), F.lit("")).alias("role"),
                     F.coalesce(F.col("text"), F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, state = object(), 0, ""
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv != current:
                    current, number, state = conv, 0, ""
                allowed = role in template.follows.get(state, ())
                opening = f"{template.turn}{escape(role)}{template.text}"
                out += [(conv, number, 0, opening, False, allowed),
                        (conv, number, 1, escape(text), role in template.learned, allowed),
                        (conv, number, 2, template.end, False, allowed)]
                number, state = number + 1, role
            yield _batch(out, ("conv_id", "turn_no", "part", "segment", "loss", "in_order"),
                         (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()))

    return ordered.mapInArrow(run, SEGMENTS)


def _batch(rows: list[tuple], names, types) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in zip(columns, types)], names=list(names))


class _Reader:
    """Reads one conversation back from its segments, a segment at a time."""

    def __init__(self, conv, template: ChatTemplate) -> None:
        self.conv, self.template = conv, template
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.learned, self.valid = hashlib.sha256(), hashlib.sha256(), True

    def add(self, part: int, segment: str, loss: bool, in_order: bool) -> None:
        self.chars += len(segment)
        self.valid &= in_order
        if part == 0:
            opening = segment.removeprefix(self.template.turn).removesuffix(self.template.text)
            self.said.update(unescape(opening).encode() + b"\n")
            self.turns += 1
        elif part == 1:
            text = unescape(segment)
            self.said.update(text.encode() + b"\n")
            if loss:
                self.loss_chars += len(text)
                self.learned.update(text.encode())

    def row(self) -> tuple:
        return (self.conv, self.turns, self.said.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars,
                self.valid)


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Return one row per conversation with digests of its turns and of its learned text.

    ``segments`` comes straight from ``format_conversations``: each
    conversation's segments stand together and in order. An empty table
    gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order")
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
        for batch in batches:
            done = []
            for conv, _, part, segment, loss, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or conv != reader.conv:
                    if reader is not None:
                        done.append(reader.row())
                    reader = _Reader(conv, template)
                reader.add(part, segment, loss, in_order)
            yield _batch(done, names, types)
        if reader is not None:
            yield _batch([reader.row()], names, types)

    return segments.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long, in_order boolean")
