"""Chat formatting from event logs.

A conversation is a log of events: whole messages, streamed deltas, edits and regenerations. The
events are dealt out by conversation and sorted by message and sequence number; one pass folds them
into final messages and renders each in a template that a tokenizer or parser can take apart again.
Only one message is held at a time, so a conversation may have any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that common chat templates treat as control tokens.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_MESSAGE = re.compile(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.S)

MESSAGE = "conv_id long, message_no long, role string, rendered string, loss_start int, loss_end int"


def escape(text: str) -> str:
    r"""Put a backslash after the first character of every control string: `</s>` becomes `<\/s>`."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and the range of its text."""
    role = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head, body = f"{START}{role}\n", escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def parse(rendered: str) -> list[tuple[str, str]]:
    """Roles and texts of rendered messages."""
    roles = lambda x: re.sub(r"\\(.)", lambda m: {"n": "\n"}.get(m[1], m[1]), unescape(x))
    return [(roles(role), unescape(text)) for role, text in _MESSAGE.findall(rendered)]


def fold(events: Iterator[dict]) -> Iterator[tuple[int | None, str, str]]:
    """Final messages of events sorted by conversation, message and sequence: conv_id, role, text.

    `message` is a whole message. `delta` adds to the text so far, `edit` replaces it, `regenerate`
    empties it for the deltas that follow, and `delete` removes the message. An event of a message
    that has not begun begins it. The last role given counts.
    """
    at, role, parts = None, "", None
    for e in events:
        key = (e["conv_id"], e["turn"])
        if parts is not None and (key != at or e["kind"] == "message"):
            yield at[0], role, "".join(parts)
            parts = None
        if parts is None:
            role = ""
        at, role = key, e["role"] or role
        if e["kind"] == "delete":
            parts = None
        elif e["kind"] == "delta":
            parts = parts or []
            parts.append(e["text"] or "")
        else:
            parts = ["" if e["kind"] == "regenerate" else e["text"] or ""]
    if parts is not None:
        yield at[0], role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[dict]:
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield from batch.slice(i, rows).to_pylist()


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 256) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _format(batches: Iterator[pa.RecordBatch], learn: frozenset[str]) -> Iterator[pa.RecordBatch]:
    def messages():
        last, n = object(), 0
        for conv, role, text in fold(_rows(batches)):
            last, n = conv, n + 1 if conv == last else 0
            out, start, end = render(role, text)
            yield conv, n, role, out, start, end if role in learn else start

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32()]
    yield from _batched(messages(), [x.split()[0] for x in MESSAGE.split(", ")], types)


def format_chats(events: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Rendered messages of all conversations, those of each in order and in one partition.

    `events` has conv_id, turn (the message), seq, kind (see `fold`), role and text; further columns
    are dropped. A conversation's text is the concatenation of its rows' `rendered`. Characters from
    loss_start up to loss_end are those to learn from; the range is empty for roles not in `learn`.
    A null role, text or kind counts as "", "" and `message`; null numbers sort first, and events
    equal in them sort by role and text.
    """
    events = events.select("conv_id", "turn", "seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role", "text")
    dealt = events.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
    return dealt.mapInArrow(partial(_format, learn=frozenset(learn)), MESSAGE)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations():
        last, state = object(), None
        for row in _rows(batches):
            if state is None or row["conv_id"] != last:
                if state:
                    yield close(last, state)
                last, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(row["rendered"]):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            learnt = unescape(row["rendered"][row["loss_start"] : row["loss_end"]])
            state[2] += len(learnt)
            state[3].update(learnt.encode())
            state[4] += len(row["rendered"])
        if state:
            yield close(last, state)

    close = lambda conv, s: (conv, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4])
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    yield from _batched(conversations(), [x.split()[0] for x in DIGEST.split(", ")], types)


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_chats(messages: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what can be read back from the output of `format_chats`."""
    return messages.mapInArrow(_read_back, DIGEST)


def message_events(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as events that each bring one whole message."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and read the result back."""
    return digest_chats(format_chats(message_events(conversations)))
