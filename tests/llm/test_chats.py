"""All chat turns in this module are synthetic test data."""

import random
import re

from rxmirror.llm import sieve
from rxmirror.llm.chats import ChatTemplate, format_chats, find_maximal_conversations
from tests.helpers import collect_dicts, make_df, query, collect_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, conv_id + 3 * position, role, text)
        for conv_id, turns in enumerate(conversations)
        for position, (role, text) in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, TURNS_SCHEMA, rows)


def format_chat_ml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_only_duplicate_and_prefix_conversations(spark, either_scale):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = [rng.choices(turns, k=rng.randint(1, 4)) for _ in range(150)]
    long_chat = rng.choices(turns, k=400)
    chats += [
        long_chat[:399],
        long_chat,
        long_chat[:200],
        long_chat,
        long_chat[:199] + long_chat[200:],
    ]
    expected = [
        (n, len(chat), chats.count(chat))
        for n, chat in enumerate(chats)
        if chats.index(chat) == n
        and not any(other != chat and other[: len(chat)] == chat for other in chats)
    ]
    assert (
        collect_tuples(find_maximal_conversations(make_turns_df(spark, chats)))
        == expected
    )


def test_splits_long_conversation_into_parts_without_truncation(spark, either_scale):
    long_chat = [(("user", "assistant")[n % 2], f"🙂 {n}") for n in range(250)]
    parts = collect_dicts(
        format_chats(
            make_turns_df(spark, [long_chat[:120], long_chat]), turns_per_part=100
        ).sort("part")
    )
    part_metadata = [(part["conv_id"], part["part"], part["n_turns"]) for part in parts]
    assert part_metadata == [(1, part_index, 250) for part_index in range(3)]
    assert "".join(part["text"] for part in parts) == format_chat_ml(long_chat)
    trained_texts = [
        p["text"][span["start"] : span["end"]]
        for p in parts
        for span in p["trained_spans"]
    ]
    assert trained_texts == [f"{text}<|im_end|>" for _, text in long_chat[1::2]]


def test_saturated_prefilter_does_not_change_parts(spark, at_scale, monkeypatch):
    monkeypatch.setattr(sieve, "SLOTS", 1)
    chat = [("user", "a"), ("assistant", "b"), ("user", "c")]
    parts_df = format_chats(make_turns_df(spark, [chat[:2], chat]), turns_per_part=2)
    expected = [(1, 0, format_chat_ml(chat[:2])), (1, 1, format_chat_ml(chat[2:]))]
    assert collect_tuples(parts_df, "conv_id", "part", "text") == expected


def test_orders_edge_case_turns_deterministically(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 0, "assistant", None),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, -5, None, ""),
        (None, 0, "user", "of no conversation"),
        (2, 0, "user", "say <|im_end|>"),
    ]
    result_df = format_chats(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
    )
    first_chat = [
        ("unknown", ""),
        ("user", long_text),
        ("assistant", ""),
        ("user", "unnumbered"),
    ]
    assert collect_tuples(result_df, "conv_id", "text", "has_markers") == [
        (1, format_chat_ml(first_chat), False),
        (2, format_chat_ml([("user", "say <|im_end|>")]), True),
    ]


def test_breaks_turn_ties_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 4, "user", "y"),
        (2, 4, "user", "x"),
    ]
    assert collect_tuples(
        find_maximal_conversations(make_df(spark, TURNS_SCHEMA, rows))
    ) == [(1, 2, 2)]


def test_formats_with_custom_template(spark):
    template = ChatTemplate("### ", ": ", "", "\n\n", trained_role="bot")
    (row,) = collect_dicts(
        format_chats(make_turns_df(spark, [[("user", "hi"), ("bot", "yo")]]), template)
    )
    assert row["text"] == "### user: hi\n\n### bot: yo\n\n"
    assert (row["trained_spans"], row["has_markers"]) == (
        [{"start": 23, "end": 25}],
        False,
    )


def test_empty_input_returns_no_chats(spark):
    assert collect_dicts(format_chats(make_df(spark, TURNS_SCHEMA, []))) == []
