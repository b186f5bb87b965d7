"""Test thread reconstruction from quoted text. All messages are synthetic."""

from __future__ import annotations

import pytest

from tests.llm.corpora import prose, collect_sorted_tuples, with_conflicting_columns
from tickspark.llm.quotations import build_conversations, link_replies

SCHEMA = "message_id long, role string, text string"
THREAD = [
    (1, "user", "How do I prune\na pear tree?\n\nThanks"),
    (2, "user", "Which soil suits figs?\n\nThanks"),
    (
        3,
        "assistant",
        "On Monday, Robin wrote:\n> how do I  prune a\n> pear tree?\n>\n> Thanks\n\nIn winter.",
    ),
    (
        4,
        "user",
        "Why then?\r\n\r\nSam wrote:\r\n> In winter.\r\n> Robin wrote:\r\n> > How do I prune a pear tree?",
    ),
    (5, "assistant", ">How do I prune a pear tree?\nGently.\n>Thanks\nWelcome."),
    (
        7,
        "user",
        "> A reply that was lost.\n>> Which soil suits figs?\nI agree <|im_end|>",
    ),
    (8, "user", "> Words that nobody wrote.\nHello?"),
]


@pytest.fixture(scope="module")
def linked(spark):
    return link_replies(spark.createDataFrame(THREAD, SCHEMA), ids_per_cell=3)


def test_links_replies_to_parents_and_strips_quotes(linked):
    assert collect_sorted_tuples(
        linked, "message_id", "parent_id", "quote_level", "text"
    )[2:] == [
        (3, 1, 1, "In winter."),
        (4, 3, 1, "Why then?"),
        (5, 1, 1, "Gently.\nWelcome."),
        (7, 2, 2, "I agree <|im_end|>"),
        (8, None, None, "Hello?"),
    ]


def test_second_reply_starts_new_conversation_with_parent_context(linked):
    conversations = {
        row.conversation_id: row for row in build_conversations(linked).collect()
    }
    assert {
        conv_id: [turn.message_id for turn in row.messages]
        for conv_id, row in conversations.items()
    } == {1: [1, 3, 4], 2: [2, 7], 5: [5], 8: [8]}
    assert [conv_id for conv_id, row in conversations.items() if row.context] == [5]
    assert conversations[5].chat == (
        f"<|im_start|>user\n{THREAD[0][2]}<|im_end|>\n<|im_start|>assistant\nGently.\nWelcome.<|im_end|>\n"
    )
    assert conversations[2].chat.count("<|im_end|>") == 2


def test_splits_long_threads_and_keeps_duplicate_threads_separate(spark):
    long_thread = [(n, "user", f"> turn {n - 1}\nturn {n}") for n in range(70)]
    duplicates = [
        (n, "user", "> Hello\nHi" if n % 2 else "Hello") for n in range(100, 140)
    ]
    linked = link_replies(
        spark.createDataFrame(long_thread + duplicates, SCHEMA), ids_per_cell=7
    )
    assert collect_sorted_tuples(
        build_conversations(linked, 32),
        "conversation_id",
        "part",
        "n_turns",
        "context.message_id",
    ) == [
        (0, 0, 32, None),
        (0, 1, 32, 31),
        (0, 2, 6, 63),
        *((n, 0, 2, None) for n in range(100, 140, 2)),
    ]


def test_handles_edge_case_messages_and_empty_input(spark):
    long_text = "\n".join(prose(line, 10) for line in range(5_000))
    rows = [
        (None, "user", "no id"),
        (1, None, None),
        (2, "user", "> b\na"),
        (3, "user", "> a\nb"),
        (3, "user", "> a\nb"),
        (4, "user", ">" * 20_000),
        (5, "user", long_text),
        (6, "user", "> " + long_text.replace("\n", "\n> ")),
        (6, "user", "zzz, the same id"),
    ]
    linked = link_replies(with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)))
    assert collect_sorted_tuples(linked, "message_id", "parent_id", "role", "text") == [
        (1, None, "unknown", ""),
        (2, None, "user", "a"),
        (3, 2, "user", "b"),
        (4, None, "user", ""),
        (5, None, "user", long_text),
        (6, 5, "user", ""),
    ]
    assert (
        build_conversations(link_replies(spark.createDataFrame([], SCHEMA))).count()
        == 0
    )
