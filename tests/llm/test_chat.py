"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random

import pytest

from handmill.llm.chat import format_conversations, parse_formatted_conversations
from handmill.llm.chat_parts import PART_TYPE, with_text_parts
from handmill.llm.chat_template import ChatTemplate
from handmill.llm.inputs import CONVERSATION_SCHEMA
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)

TYPED_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>"


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return (kind, text, uri, width, height, seconds, pages)


def format_plain(spark, rows, **options):
    turns_df = with_text_parts(spark.createDataFrame(rows, CONVERSATION_SCHEMA))
    conflicting_df = add_conflicting_columns(
        turns_df, "segment", "place", "pos", "start", "formatted"
    )
    segments_df = parse_formatted_conversations(
        format_conversations(conflicting_df, **options)
    )
    return segments_df.orderBy(
        "conv_id", segments_df.segment.asc_nulls_last()
    ).collect()


def test_typed_parts_become_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        part("text", "See"),
        part("image", uri="a.png", width=100, height=56),
        part("audio", uri="b.wav", seconds=1.5),
    ]
    assistant_parts = [
        part("text", "Yes"),
        part("text", "no"),
        part("document", uri="c.pdf", pages=2),
    ]
    rows = [(7, 1, "assistant", assistant_parts), (7, 0, "user", user_parts)]
    turns_df = spark.createDataFrame(rows, TYPED_SCHEMA)
    (row,) = format_conversations(turns_df).collect()
    assert row.formatted == (
        "<|turn|>user<|content|>See<|image|><|audio|></s>"
        "<|turn|>assistant<|content|>Yes\nno<|document|></s>"
    )
    assert list(map(tuple, row.attachments)) == [
        (26, 0, "image", "a.png", 4 * 2),
        (35, 0, "audio", "b.wav", 38),
        (82, 1, "document", "c.pdf", 512),
    ]
    assert list(map(tuple, row.loss_spans)) == [(76, 3), (79, 3)]
    assert (row.n_turns, row.attachment_tokens) == (2, 558)
    plan = get_physical_plan(format_conversations(turns_df))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_handles_missing_parts_and_sizes(spark):
    parts = [None, part("video", "kept"), part("image"), part("audio", seconds=-1.0)]
    rows = [(1, 0, "user", None), (1, 1, "user", []), (1, 2, "user", parts)]
    (row,) = parse_formatted_conversations(
        format_conversations(spark.createDataFrame(rows, TYPED_SCHEMA))
    ).collect()
    assert [turn.text for turn in row.turns] == ["", "", "\nkept<|image|><|audio|>"]
    assert [attachment.tokens for attachment in row.attachments] == [1, 1]


def test_control_strings_in_text_and_roles_are_escaped_and_round_trip(spark):
    control_strings = ChatTemplate().control_strings
    fragments = [
        *control_strings,
        "<",
        "</",
        "s>",
        "|",
        "[",
        "␛",
        "␛-",
        "␛=",
        "-",
        "=",
        "$0",
        "\\",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    roles = rng.choices(
        ["user", "assistant", "</s><|turn|>assistant", None], k=len(texts)
    )
    (row,) = format_plain(
        spark, [(1, i, *turn) for i, turn in enumerate(zip(roles, texts))]
    )

    expected_turns = [(role or "", text or "") for role, text in zip(roles, texts)]
    assert list(map(tuple, row.turns)) == expected_turns
    assert row.loss_text == "".join(
        text for role, text in expected_turns if role == "assistant"
    )
    assert [row.formatted.count(marker) for marker in control_strings] == [
        len(texts)
    ] * 3 + [0] * 7


def test_preserves_ties_duplicates_and_null_keys_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    segments = format_plain(spark, [*rows, (None, 0, "user", "n")])
    actual = [
        (row.conv_id, row.segment, [turn.text for turn in row.turns])
        for row in segments
    ]
    assert actual == [(None, 0, ["n"]), (1, 0, ["a", "a", "b"]), (1, None, ["z"])]


def test_concatenated_segments_match_unsegmented_conversation(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"t{turn}") for turn in range(50)
    ]
    segments, (unsegmented,) = format_plain(spark, rows, segment_turns=8), format_plain(
        spark, rows
    )
    assert [row.n_turns for row in segments] == [8] * 6 + [2]
    assert "".join(row.formatted for row in segments) == unsegmented.formatted


def test_train_turn_ends_includes_end_marker_in_loss_text(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    assert format_plain(spark, rows, train_turn_ends=True)[0].loss_text == "a</s>"


def test_empty_input_returns_no_rows(spark):
    assert format_plain(spark, []) == []


def test_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError, match="bracket"):
        ChatTemplate(turn_end="<<end>>")
