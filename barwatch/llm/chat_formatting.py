"""Conversations as training text with a mask of what the model writes."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.chat_template import Template, restore_controls, restore_lines

# Turns between control strings; the texts can't hold control strings of their own.
TURNS = (
    "{% for m in messages %}<|im_start|>{{ m.role | one_line | escape }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)

# A longer conversation is returned in several rows of about this many characters.
SEGMENT_CHARS = 1_000_000
SEGMENTS = "segment int, formatted string, loss_starts array<int>, loss_ends array<int>"
ARROW_SEGMENTS = pa.schema(
    [("segment", pa.int32()), ("formatted", pa.string()), ("loss_starts", pa.list_(pa.int32())), ("loss_ends", pa.list_(pa.int32()))]
)


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """Format every conversation with a template.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    looked at. Turns are put in order; nulls come first, equal turns are ordered
    by role and text, and repeated rows count each. Null roles and texts are
    empty. Returns ``conv_id``, ``segment`` (from 0), ``formatted``, and the
    starts and ends in it of what the model is to learn. The segments of a
    conversation follow each other in one partition.

    Rows pass through a task one by one, so a conversation of any length is
    formatted in little memory.
    """
    Template(template)  # a bad template fails here and not in a task
    kind = conversations.schema["conv_id"].dataType.simpleString()
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = conversations.select("conv_id", "turn", *text).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template)
        rows, ids = rows_and_type(batches)
        done, size = [], 0
        for conversation, turns in groupby(rows, key=lambda row: row["conv_id"]):
            for segment in segments(compiled.render(turns)):
                done.append({"conv_id": conversation, **segment})
                size += len(segment["formatted"])
                if size > SEGMENT_CHARS:
                    yield as_batch(done, ids)
                    done, size = [], 0
        if done:
            yield as_batch(done, ids)

    return ordered.mapInArrow(write, f"conv_id {kind}, {SEGMENTS}")


def rows_and_type(batches: Iterator[pa.RecordBatch]) -> tuple[Iterator[dict], pa.DataType]:
    """All rows of the batches one by one, and the type of their conversation ids."""
    first = next(batches, None)
    if first is None:
        return iter(()), pa.null()
    return (row for batch in chain([first], batches) for row in batch.to_pylist()), first.schema.field("conv_id").type


def as_batch(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    ids = pa.array([r["conv_id"] for r in rows], kind)
    others = [pa.array([r[f.name] for r in rows], f.type) for f in ARROW_SEGMENTS]
    return pa.RecordBatch.from_arrays([ids, *others], ["conv_id", *ARROW_SEGMENTS.names])


def segments(fragments: Iterator[tuple[str, bool]]) -> Iterator[dict]:
    """Put fragments together to segments; at least one, also for a conversation that gives no text."""
    texts, starts, ends, size, number = [], [], [], 0, 0
    for text, generated in fragments:
        if size > SEGMENT_CHARS:
            yield {"segment": number, "formatted": "".join(texts), "loss_starts": starts, "loss_ends": ends}
            texts, starts, ends, size, number = [], [], [], 0, number + 1
        if generated:
            starts.append(size)
            ends.append(size + len(text))
        texts.append(text)
        size += len(text)
    yield {"segment": number, "formatted": "".join(texts), "loss_starts": starts, "loss_ends": ends}


def read_back(formatted: DataFrame) -> DataFrame:
    """What conversations formatted with ``TURNS`` say, as digests: one row per conversation.

    Takes the rows of ``format_conversations`` as they come. ``turns_sha256``
    is over role, line end, text and line end of each turn, ``loss_sha256`` and
    ``loss_chars`` over the texts under the mask.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ids = rows_and_type(batches)
        for conversation, parts in groupby(rows, key=lambda row: row["conv_id"]):
            found = pa.RecordBatch.from_pylist([digest(conversation, parts)])
            yield found.set_column(0, "conv_id", pa.array([conversation], ids))

    fields = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(read, f"conv_id {kind}, {fields}")


def digest(conversation: object, parts: Iterator[dict]) -> dict:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = chars = 0
    rest = ""
    for part in parts:
        text = part["formatted"]
        chars += len(text)
        for start, end in zip(part["loss_starts"], part["loss_ends"]):
            learned = restore_controls(text[start:end])
            loss.update(learned.encode())
            loss_chars += len(learned)
        rest += text
        at = 0
        for turn in TURN.finditer(rest):
            role = restore_lines(restore_controls(turn[1]))
            turns.update(f"{role}\n{restore_controls(turn[2])}\n".encode())
            n_turns, at = n_turns + 1, turn.end()
        rest = rest[at:]
    return {
        "conv_id": conversation,
        "n_turns": n_turns,
        "turns_sha256": turns.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss.hexdigest(),
        "formatted_chars": chars,
    }
