"""Convert chat event logs to training text with a loss mask.

The log has the columns ``conv_id, turn, message_id, seq, kind, role, text``. The first three identify a message.
Messages are ordered by ``turn`` and then ``message_id``, and each message's events are applied in ``seq`` order:

=============  =========================================================================================
``message``    creates the message with this text, which may be only a prefix of the final text
``delta``      appends a streamed chunk
``edit``       replaces the text
``regenerate`` discards the current response and restarts it with this text; later deltas append to it
``delete``     removes the message; late deltas are ignored until it is posted again or regenerated
=============  =========================================================================================

Long conversations are reduced and rendered in parts with a bounded number of turns, so no task has to hold a whole
conversation. Null or duplicate turns can still produce an oversized part. Its messages are then distributed across
all tasks and rendered individually.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shrinkfit.operators.lookup import LookupTable, lookup

MAX_TURNS_PER_PART = 32
MAX_EVENTS_PER_PART = 100_000
FORMATTED_SCHEMA = (
    "conv_id BIGINT, part BIGINT, n_turns INT, text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
    "first_turn BIGINT, first_message_id BIGINT"
)
_BATCH_CHARACTERS = 4 * 2**20

# The chat template is "### role:\ntext</turn>\n". Its delimiters are escaped inside roles and texts as mapped below.
_TURN_START, _TURN_END = "###", "</turn>"
_TEXT_ESCAPES = {"\\": "\\\\", _TURN_START: "\\s", _TURN_END: "\\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "\\n"}
_UNESCAPES = {escaped: raw for raw, escaped in _ROLE_ESCAPES.items()}
_TURN_PATTERN = re.compile(f"{_TURN_START} ([^\n]*):\n(.*?){_TURN_END}\n", re.DOTALL)


class Event(NamedTuple):
    """An event log row and the conversation part it belongs to. Field order defines the sort order."""

    conv_id: int | None
    part: int | None
    turn: int | None
    message_id: int | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str | None


@dataclass(frozen=True)
class Message:
    """The final state of a message after all its events are applied."""

    role: str
    text: str


def format_conversations(
    events_df: DataFrame,
    trained_roles: Iterable[str] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
    part_events: int = MAX_EVENTS_PER_PART,
) -> DataFrame:
    """Render chat events as training text, with one row per conversation part.

    Returns ``conv_id, part, n_turns, text, loss_spans, first_turn, first_message_id``. Part p starts at turn
    ``p * part_turns``, so most conversations fit in one row. A part with more than ``part_events`` events produces one
    row per message. In both cases, concatenating the texts in ``transcript_sort_order`` gives the full conversation.
    Loss spans are code point offsets into the row's text and cover exactly the message texts of ``trained_roles``.

    Null ids and turns are treated as regular values and sort last. Duplicate events are applied once; distinct events
    with the same ``seq`` are ordered by kind, role and text. Unknown or null kinds are skipped. Null texts and missing
    roles become empty strings. Texts are never truncated. A part whose messages were all deleted produces no row.
    Other columns are ignored. Empty input returns no rows.
    """
    bigint_cols = [
        col(name).cast("bigint") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    parts_df = events_df.select(*bigint_cols, "kind", "role", "text").withColumn(
        "part", expr(f"turn div {part_turns}")
    )
    sort_cols = [asc_nulls_last(name) for name in Event._fields]
    skew_key = when(col("is_crowded"), struct("turn", "message_id"))
    sorted_df = (
        _flag_oversized_parts(parts_df, part_events)
        .repartition("conv_id", "part", skew_key)
        .sortWithinPartitions(*sort_cols)
    )
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))
    return sorted_df.mapInArrow(
        partial(_format_batches, trained_roles=frozenset(trained_roles), schema=schema),
        FORMATTED_SCHEMA,
    )


def transcript_sort_order() -> list[Column]:
    """Return the sort columns that put formatted rows in transcript order."""
    return [
        asc_nulls_last(name) for name in ("conv_id", "first_turn", "first_message_id")
    ]


def reduce_events(events: Iterable[Event]) -> Message | None:
    """Reduce one message's sorted events to its final state. Deltas or an edit alone also create a message."""
    role, fragments, is_deleted = "", None, False
    for event, _duplicates in groupby(events):
        text = event.text or ""
        match event.kind:
            case "message" | "regenerate":
                fragments, is_deleted = [text], False
            case "edit" if not is_deleted:
                fragments = [text]
            case "delta" if not is_deleted:
                fragments = fragments or []
                fragments.append(text)
            case "delete":
                fragments, is_deleted = None, True
            case _:
                continue
        role = role if event.role is None else event.role
    return None if fragments is None else Message(role, "".join(fragments))


def render_messages(
    messages: Iterable[Message], trained_roles: Collection[str]
) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template and return the text with the ``(start, end)`` loss spans for ``trained_roles``."""
    rendered_turns, loss_spans, offset = [], [], 0
    for message in messages:
        header = f"{_TURN_START} {_escape(message.role, _ROLE_ESCAPES)}:\n"
        body = _escape(message.text, _TEXT_ESCAPES)
        if message.role in trained_roles:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(f"{header}{body}{_TURN_END}\n")
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), loss_spans


def parse_messages(text: str) -> Iterator[Message]:
    """Parse the output of ``render_messages`` back into messages. Raises on malformed text."""
    position = 0
    while position < len(text):
        if not (turn_match := _TURN_PATTERN.match(text, position)):
            raise ValueError(f"no turn starts at character {position}")
        yield Message(unescape(turn_match[1]), unescape(turn_match[2]))
        position = turn_match.end()


def unescape(escaped: str) -> str:
    """Reverse the escaping applied to a role or text during rendering."""
    return re.sub(r"\\.", lambda match: _UNESCAPES[match[0]], escaped)


def _escape(text: str, escapes: dict[str, str]) -> str:
    for raw, escaped in escapes.items():
        text = text.replace(raw, escaped)
    return text


def _flag_oversized_parts(events_df: DataFrame, part_events: int) -> DataFrame:
    """Return the event fields plus an ``is_crowded`` flag for oversized parts. Counting events shuffles no text."""
    keyed_df = events_df.withColumn(
        "part_key", xxhash64("conv_id", isnull("conv_id"), "part")
    )
    oversized_df = (
        keyed_df.groupBy("part_key")
        .agg((count("*") > part_events).alias("is_crowded"))
        .where("is_crowded")
    )
    return lookup(keyed_df, LookupTable.store(oversized_df, "part_key")).select(
        *Event._fields, "is_crowded"
    )


def _output_row_key(marked: tuple[Event, bool | None]) -> tuple:
    event, is_oversized = marked
    return (
        event.conv_id,
        event.part,
        (event.turn, event.message_id) if is_oversized else None,
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch], trained_roles: frozenset[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    flagged_events = (
        (Event(*row[:-1]), row[-1])
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    rows, n_characters = [], 0
    for (conv_id, part, _), row_events in groupby(flagged_events, _output_row_key):
        events_by_message = groupby(
            (event for event, _ in row_events), attrgetter("turn", "message_id")
        )
        if messages := {
            key: message
            for key, events in events_by_message
            if (message := reduce_events(events))
        }:
            text, loss_spans = render_messages(messages.values(), trained_roles)
            rows.append(
                dict(
                    zip(
                        schema.names,
                        (
                            conv_id,
                            part,
                            len(messages),
                            text,
                            loss_spans,
                            *next(iter(messages)),
                        ),
                    )
                )
            )
            n_characters += len(text)
        if n_characters >= _BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_characters = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
