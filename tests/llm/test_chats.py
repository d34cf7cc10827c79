"""Tests for chat deduplication and formatting. All conversations are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from farehouse.llm.chats import ChatTemplate, format_chats
from farehouse.llm.expected_sql import MAXIMAL_CHATS
from farehouse.llm.queries import formatted_chats
from tests.builders import make_df
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import LONG_TEXT, broadcasts, disable_partition_coalescing

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
PLAIN_TEMPLATE = ChatTemplate(
    before_role="", after_role=": ", end_of_turn=";", separator=" "
)


def test_query_matches_reference_sql(spark, data_root):
    chats_df = formatted_chats(spark, str(data_root / "sf0.1")).select(
        "conv_id", "copies", "n_turns", "text"
    )
    assert_matches_sql(chats_df, data_root / "sf0.1", MAXIMAL_CHATS)


@pytest.mark.parametrize(("turns_per_part", "broadcast"), [(4096, True), (3, False)])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part, broadcast):
    rng = Random(0)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [
        tuple(rng.choices(messages, [5, 1, 2], k=rng.randint(1, 6))) for _ in range(200)
    ]
    records = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in zip(sorted(rng.sample(range(-2, 12), len(chat))), chat)
    ]
    maximal_chats = set(chats) - {
        chat[:length] for chat in chats for length in range(len(chat))
    }

    actual = defaultdict(str)
    with broadcasts(spark, broadcast), disable_partition_coalescing(spark):
        parts_df = format_chats(
            make_df(spark, records + records[::7], TURNS_SCHEMA),
            PLAIN_TEMPLATE,
            turns_per_part=turns_per_part,
        )
        for conv_id, _, copies, text in rows(
            parts_df, "conv_id", "part", "copies", "text"
        ):
            actual[conv_id, copies] += text
    expected_texts = {
        chat: "".join(f"{role}: {text}; " for role, text in chat)
        for chat in maximal_chats
    }
    assert actual == {
        (chats.index(chat), chats.count(chat)): text
        for chat, text in expected_texts.items()
    }


def test_long_conversations_are_deduplicated_in_full_and_rendered_in_parts(spark):
    records = [(1, i, "user", str(i)) for i in range(2000)]
    records += [(2, i * 10**6, "user", str(i)) for i in range(2001)]
    records += [(None, None, "user", str(i)) for i in range(1500)] + [
        (3, 0, "user", "again")
    ] * 2000
    with disable_partition_coalescing(spark):
        parts_df = format_chats(
            make_df(spark, records, TURNS_SCHEMA), PLAIN_TEMPLATE, turns_per_part=1000
        )
        actual = rows(parts_df, "conv_id", "part", "n_turns")
    assert actual == [
        (None, 0, 1000),
        (None, 1, 500),
        (2, 0, 1000),
        (2, 1, 1000),
        (2, 2, 1),
        (3, 0, 1),
    ]


def test_trained_spans_cover_assistant_messages(spark):
    turns = [
        ("system", "Be 🚕"),
        ("user", "Hi"),
        ("assistant", "Héllo 🚕"),
        ("user", LONG_TEXT),
        ("assistant", None),
    ]
    (chat,) = format_chats(
        make_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA)
    ).collect()
    assert chat.text == "".join(
        f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in turns
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Héllo 🚕<|im_end|>",
        "<|im_end|>",
    ]


def test_nulls_and_ties_are_ordered_deterministically(spark):
    records = [
        (1, 0, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "same"),
    ]
    records += [(2, 5, "user", "same"), (3, 0, "us", "er:same")]
    assert rows(
        format_chats(make_df(spark, records, TURNS_SCHEMA), PLAIN_TEMPLATE),
        "conv_id",
        "copies",
        "text",
    ) == [
        (1, 1, "unknown: ; user: a; assistant: b; "),
        (2, 2, "user: same; "),
        (3, 1, "us: er:same; "),
    ]
