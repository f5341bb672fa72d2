"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shrinkfit.llm.chat import (
    Event,
    Message,
    reduce_events,
    format_conversations,
    parse_messages,
    transcript_sort_order,
    render_messages,
    unescape,
)
from tests.support import create_df

SCHEMA = "conv_id BIGINT, turn BIGINT, message_id BIGINT, seq BIGINT, kind STRING, role STRING, text STRING"
FRAGMENTS = ["\\", "#", "### user:\n", "</turn>", "</", "\n", ":", "s", "e", "n", "😀"]
adversarial_text_strategy = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def parse_conversations(formatted_df):
    transcripts = {}
    for row in formatted_df.orderBy(transcript_sort_order()).collect():
        transcripts[row.conv_id] = transcripts.get(row.conv_id, "") + row.text
    return {
        conv_id: [(message.role, message.text) for message in parse_messages(text)]
        for conv_id, text in transcripts.items()
    }


@pytest.mark.parametrize(
    ("steps", "left"),
    [
        ("message:a delta:b delta:b", "abb"),
        ("message:a delta:b edit:c delta:d", "cd"),
        ("message:a delta:b regenerate: delta:c regenerate:d delta:e", "de"),
        ("delta:a unknown:b", "a"),
        ("message:a delete: delta:b edit:c", None),
        ("message:a delete: regenerate:b", "b"),
    ],
)
def test_reduce_events_applies_events_in_order(steps, left):
    indexed_steps = enumerate(step.split(":") for step in steps.split())
    events = [
        Event(1, 0, 0, 0, seq, kind, "user", text)
        for seq, (kind, text) in indexed_steps
    ]
    assert reduce_events(events) == (left and Message("user", left))


@given(
    st.lists(
        st.builds(
            Message,
            adversarial_text_strategy | st.just("assistant"),
            adversarial_text_strategy,
        )
    )
)
def test_rendering_round_trips_and_loss_spans_cover_only_trained_roles(messages):
    text, spans = render_messages(messages, {"assistant"})
    assert list(parse_messages(text)) == messages
    assert text.count("###") == text.count("</turn>") == len(messages)
    assert [unescape(text[start:end]) for start, end in spans] == [
        m.text for m in messages if m.role == "assistant"
    ]


def test_parse_rejects_malformed_transcript():
    with pytest.raises(ValueError, match="no turn"):
        list(parse_messages("### user:\nunfinished"))


def test_out_of_order_and_duplicate_events_produce_final_messages(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Wat is 2+2?"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Five"),
        (1, 0, 0, 4, "edit", None, "What is 2+2?"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Fo"),
        (1, 1, 0, 7, "delta", None, "ur 😀"),
        (1, 2, 0, 8, "message", "user", "oops"),
        (1, 2, 0, 9, "delete", None, None),
    ]
    (row,) = format_conversations(
        create_df(spark, random.Random(0).sample(events * 2, 18), SCHEMA)
    ).collect()
    assert (
        row.text == "### user:\nWhat is 2+2?</turn>\n### assistant:\nFour 😀</turn>\n"
    )
    assert row.n_turns == 2 and [
        row.text[start:end] for start, end in row.loss_spans
    ] == ["Four 😀"]


def test_long_conversation_is_split_into_parts_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    events = [
        (1, turn, 0, seq, "delta", "user", f"{turn}.")
        for turn in range(100)
        for seq in range(3)
    ]
    formatted_df = format_conversations(
        create_df(session, events, SCHEMA), part_turns=8
    )
    assert formatted_df.count() == 13
    assert parse_conversations(formatted_df) == {
        1: [("user", f"{turn}." * 3) for turn in range(100)]
    }


@pytest.mark.parametrize(("conv_id", "turn"), [(1, 7), (1, None), (None, None)])
def test_skewed_turn_is_spread_across_partitions_with_same_transcript(
    spark, conv_id, turn
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events = [
        (conv_id, turn, n, seq, "delta", "assistant", f"{n}.")
        for n in range(200)
        for seq in range(2)
    ]
    events += [
        (conv_id, -50, 0, 0, "message", "system", "first"),
        (2, 7, 0, 0, "message", "user", "a"),
    ]
    events += [(2, 7, 1, 0, "message", "user", "b")]
    events_df = create_df(session, events, SCHEMA)
    formatted_df = format_conversations(events_df, part_events=100)
    assert parse_conversations(formatted_df) == parse_conversations(
        format_conversations(events_df)
    )
    assert parse_conversations(formatted_df)[conv_id] == [
        ("system", "first"),
        *(("assistant", f"{n}." * 2) for n in range(200)),
    ]
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in formatted_df.selectExpr("spark_partition_id()").collect()
    )
    assert rows_per_partition.total() == 202 and max(rows_per_partition.values()) < 50


@pytest.mark.parametrize(
    "part_events", [0, 100], ids=["message by message", "in parts"]
)
def test_handles_edge_case_events(spark, part_events):
    events = [
        (None, None, None, None, "message", None, None),
        (None, 5, None, 1, "message", "user", "x" * 500_000),
        (2, 0, 9, 1, "message", "b", "second"),
        (2, 0, 3, None, "delta", None, "!"),
        (2, 0, 3, 2, "delta", "a", "st"),
        (2, 0, 3, 2, "delta", "a", "fir"),
        (2, -40, 0, 2, "message", "system", ""),
        (3, 0, 0, 1, None, "user", "no kind"),
    ]
    events_df = create_df(spark, events, SCHEMA).selectExpr(
        "*", "'clash' AS part", "0 AS n_turns", "1 AS is_crowded"
    )
    assert parse_conversations(
        format_conversations(events_df, part_events=part_events)
    ) == {
        None: [("user", "x" * 500_000), ("", "")],
        2: [("system", ""), ("a", "first!"), ("b", "second")],
    }
    assert format_conversations(events_df.limit(0)).count() == 0
