"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

import random

from beatwatch.llm.chats import format_chats, find_maximal_conversations
from beatwatch.sources.tables import create_small_df
from tests.checking import assert_rows
from tests.llm.corpus import with_conflicting_columns

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant")


def make_chats_df(spark, conversations):
    rows = [
        (conv_id, turn, ROLES[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    return create_small_df(spark, random.Random(1).sample(rows, len(rows)), COLUMNS)


def reference_maximal_chats(snapshots):
    return [
        (snapshots.index(chat), len(chat), snapshots.count(chat))
        for chat in set(snapshots)
        if not any(other != chat and other.startswith(chat) for other in snapshots)
    ]


def test_renders_final_snapshot_with_training_spans(spark):
    turns = ["Hi", "Hé \U0001f600", "Bye", "Ciao"]
    [row] = format_chats(
        make_chats_df(spark, [turns[:1], turns[:3], turns, turns])
    ).collect()
    assert row[:4] == (2, 0, 4, 2)
    assert row.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé \U0001f600<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n<|im_start|>assistant\nCiao<|im_end|>\n"
    )
    span_texts = [row.text[start:end] for start, end in row.trained]
    assert span_texts == ["Hé \U0001f600<|im_end|>\n", "Ciao<|im_end|>\n"]


def test_prefix_matching_compares_roles_and_ignores_turn_numbers(spark):
    rows = [
        (1, 5, "user", "a"),
        (2, 10, "user", "a"),
        (2, 30, "user", "b"),
        (3, 5, "system", "a"),
    ]
    assert_rows(
        find_maximal_conversations(create_small_df(spark, rows, COLUMNS)),
        [(2, 2, 1), (3, 1, 1)],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, 0, None, None),
        (1, 1, "user", "<|im_end|>"),
        (1, 1, "user", "<|im_end|>"),
        (1, None, "user", "last"),
        (None, 0, "user", "nowhere"),
        *(
            (conv_id, 0, "user", text)
            for conv_id, text in [(2, "x"), (2, "y"), (3, "y"), (3, "x")]
        ),
    ]
    rendered = format_chats(
        with_conflicting_columns(create_small_df(spark, rows, COLUMNS))
    ).collect()
    texts = {row[:4]: row.text for row in rendered}
    assert texts.pop((2, 0, 2, 2)).count("<|im_start|>") == 2
    assert texts == {
        (
            1,
            0,
            3,
            1,
        ): "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n< |im_end|><|im_end|>\n",
        (1, None, 3, 1): "<|im_start|>user\nlast<|im_end|>\n",
    }
    assert format_chats(make_chats_df(spark, [])).isEmpty()
