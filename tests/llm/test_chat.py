"""Tests for reconstructing the final state of conversations from event logs. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.llm.chat import format_chats
from logmill.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
    unescape,
)
from tests.support.results import count_rows_per_task

EVENTS_SCHEMA = "conv_id LONG, seq LONG, turn LONG, kind STRING, role STRING, text STRING, segment STRING"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[/s>]\né"]), max_size=12
).map("".join)


def conversations(formatted):
    texts = {}
    for row in formatted.orderBy("segment").collect():
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.text
    return texts


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
@settings(deadline=None, derandomize=True, database=None)
def test_escaping_prevents_control_string_injection_in_text_and_role(turns):
    assert (
        list(
            parse_turns("".join(part for turn in turns for part in render_turn(*turn)))
        )
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


@pytest.mark.parametrize("segment_turns", [256, 1, 2])
def test_applies_deltas_edits_and_regenerations(frame, segment_turns):
    history = [
        (0, "message", "system", "Be brief."),
        (1, "message", "user", "2+2"),
        (2, "message", "assistant", ""),
        (2, "delta", None, "4"),
        (3, "message", "user", "thanks"),
        (4, "message", "assistant", "welcome"),
        (1, "edit", None, "2+3"),
        (2, "message", "assistant", "6"),
        (2, "regenerate", None, None),
        (2, "delta", None, "fi"),
        (2, "delta", None, "ve"),
    ]
    events = [(1, seq, *event) for seq, event in enumerate(history)] * 2
    random.Random(0).shuffle(events)
    formatted = format_chats(
        frame(events, EVENTS_SCHEMA).repartition(3), segment_turns=segment_turns
    )
    assert conversations(formatted) == {
        1: "<s><<SYS>>Be brief.<</SYS>>[INST]2+3[/INST][REPLY]five</s>"
    }


def test_loss_spans_match_assistant_responses(frame):
    responses = ["😀 </s>[INST] \\", "", "x" * 2_000_000]
    turns = [
        turn
        for response in responses
        for turn in (("user", "é[REPLY]"), ("assistant", response))
    ]
    (row,) = format_chats(
        frame(
            [(1, i, i, "message", *turn) for i, turn in enumerate(turns)], EVENTS_SCHEMA
        )
    ).collect()
    assert [
        unescape(row.text[span.start : span.end]) for span in row.loss_spans
    ] == responses
    assert row.n_turns == 6 and list(parse_turns(row.text)) == turns


def test_handles_nulls_and_tied_sequence_numbers(frame):
    events = [
        (None, None, 0, "message", None, None),
        (None, 5, 1, "delta", None, "b"),
        (None, 5, 1, "message", "tool", "a"),
        (None, 6, None, "message", "user", "no turn"),
        (None, 7, 1, "typing", "user", "unknown kind"),
        (2, 1, 0, None, "user", "no kind"),
    ]
    assert conversations(format_chats(frame(events, EVENTS_SCHEMA))) == {
        None: "<s>[ROLE][SAYS][/ROLE][ROLE]tool[SAYS]ab[/ROLE]"
    }
    assert format_chats(frame([], EVENTS_SCHEMA)).collect() == []


def test_segment_indices_and_counts_handle_sparse_and_negative_turns(frame):
    events = [(1, turn, turn, "message", "user", str(turn)) for turn in (-7, 0, 1, 900)]
    events += [(2, 0, 900, "message", "user", "alone")]
    formatted = format_chats(frame(events, EVENTS_SCHEMA)).select(
        "conv_id", "segment", "n_segments", "text"
    )
    assert sorted(formatted.collect()) == [
        (1, 0, 3, "<s>[INST]-7[/INST]"),
        (1, 1, 3, "[INST]0[/INST][INST]1[/INST]"),
        (1, 2, 3, "[INST]900[/INST]"),
        (2, 0, 1, "<s>[INST]alone[/INST]"),
    ]


def test_large_conversation_is_distributed_across_tasks(frame, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = frame(
        [(1, turn, turn, "message", "user", "hi") for turn in range(10_000)],
        EVENTS_SCHEMA,
    )
    rows_per_task = count_rows_per_task(format_chats(events))
    assert sum(rows_per_task) == 40 and max(rows_per_task) < 15
