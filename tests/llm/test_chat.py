"""Tests for chat formatting and decoding. All conversations are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from luxfield.llm.chat import (
    MARKERS,
    ChatCodec,
    escape_markers,
    format_chats,
    decode_chats,
    read_bpe_ranks,
    unescape_markers,
)
from luxfield.llm.chat_audit import VOCABULARY_FILE, audit_chats
from luxfield.llm.vocabularies import vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*MARKERS, "<", "[", "\\", "/s>", "INST]", " ", "\n", "é", "ok"])
).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return read_bpe_ranks(vocabulary_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return ChatCodec(ranks)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(ADVERSARIAL_TEXTS)
def test_escaping_leaves_no_markers_and_round_trips(text):
    assert not any(marker in escape_markers(text) for marker in MARKERS)
    assert unescape_markers(escape_markers(text)) == text


@settings(deadline=None)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_turns_and_assistant_text_round_trip(codec, turns):
    token_ids, loss_mask = codec.assemble(turns)
    assert codec.turns(token_ids) == turns
    assert codec.learned_text(token_ids, loss_mask) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_chat_template_and_loss_mask(codec):
    turns = [("user", "a\\b </s>"), ("assistant", "Hi there"), ("tool", "1")]
    token_ids, loss_mask = codec.assemble(turns)
    formatted = codec.encoding.decode(token_ids.tolist())
    assert (
        formatted
        == "<s>[INST]a\\b <\\/s>[/INST][REPLY]Hi there</s>[ROLE]tool[TURN]1[/TURN]"
    )
    assert token_ids[loss_mask].tolist() == codec.encoding.encode_ordinary("Hi there")
    token_ids, loss_mask = codec.assemble(turns, learn_stop=True)
    assert codec.encoding.decode(token_ids[loss_mask].tolist()) == "Hi there</s>"


def test_audit_digests_for_edge_case_conversations(spark):
    conversations = {
        1: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS, -3)],
        2: [
            (0, None, "a"),
            (0, "user", "b"),
            (0, "user", "b"),
            (0, "user", "c"),
            (None, "assistant", "d"),
        ],
        3: [(0, "assistant", "x" * 300_000 + " " * 300_000 + "many words " * 50_000)],
        4: [
            (turn, ("user", "assistant")[turn % 2], f"</s>[INST] {turn}")
            for turn in range(700)
        ],
        5: [(7, "assistant", f"{i:03}") for i in range(300)],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    audits_by_id = {
        row.conv_id: row
        for row in audit_chats(table(spark, rows[::-1], TURNS_SCHEMA)).collect()
    }
    assert audits_by_id.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        assert audits_by_id[conv_id][1:5] == (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    assert audits_by_id[None].formatted_chars == len("<s>[INST]no id[/INST]")


def test_splits_conversation_exceeding_max_turns(spark, ranks):
    rows = [(1, turn, "user", str(turn)) for turn in (0, 1, 2, 3, 3, 3)]
    sequences = decode_chats(
        format_chats(table(spark, rows, TURNS_SCHEMA), ranks, max_turns=2), ranks
    ).collect()
    actual = sorted(
        (row.block, row.part, [turn.text for turn in row.turns]) for row in sequences
    )
    assert actual == [(0, 0, ["0", "1"]), (1, 0, ["2", "3"]), (1, 1, ["3", "3"])]


def test_empty_table(spark):
    assert audit_chats(table(spark, [], TURNS_SCHEMA)).isEmpty()
