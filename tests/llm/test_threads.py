"""Tests for quote-based message threading. All chat turns are synthetic."""

import random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.rows import as_dicts, assert_same_rows, group_rows_by, read_raw_rows
from weirworks.llm.queries import threaded_chats
from weirworks.llm.threads import format_chats, parse_message, thread_messages
from weirworks.operators.frames import create_small_df


def test_parse_message_strips_only_quotes_and_attributions():
    text, passages = parse_message(
        "On Monday, Al wrote:\n> > Old.\n> Is 2 > 1?\n\nYes:\n  2 > 1\n>> Older\nShe wrote:"
    )
    assert text == "Yes:\n  2 > 1\nShe wrote:"
    assert [level for level, _, _ in passages] == [0, 0, 1, 2, 2]


def test_links_replies_to_quoted_messages(spark):
    rows = [
        (1, 0, "user", "Is the weir open? It was shut all of last week."),
        (1, 1, "assistant", "> Is the weir open?\nIt opens at noon."),
        (
            1,
            2,
            "user",
            "Al wrote:\n> IT WAS  shut all\n> of last week\n\nThat was for repairs.",
        ),
        (1, 3, "user", "Thanks.\n> It opens at noon.\n> > Is the weir open?"),
        (1, 4, "user", "Which repairs were those?"),
        (
            1,
            5,
            "assistant",
            "> Which repairs were those?\n>> That was for repairs.\nThe gates.",
        ),
        (1, 6, "user", "> Nobody said this.\n> Said only later.\nOdd."),
        (1, 7, "user", "Said only later."),
        (2, 0, "user", "Hello."),
        (2, 1, "user", "> Is the weir open?\nWrong thread."),
    ]
    threaded_df = thread_messages(
        with_conflicting_columns(table(spark, "conversations", rows + rows[:2]))
    )
    expected = [
        (1, 0, 0, None, False, rows[0][3]),
        (1, 1, 1, 0, True, "It opens at noon."),
        (1, 2, 3, 1, True, "Thanks."),
        (1, 3, 2, 0, True, "That was for repairs."),
        (1, 4, 4, 2, True, "Which repairs were those?"),
        (1, 5, 5, 4, True, "The gates."),
        (1, 6, 6, 5, False, "Odd."),
        (1, 7, 7, 6, False, "Said only later."),
        (2, 0, 0, None, False, "Hello."),
        (2, 1, 1, 0, False, "Wrong thread."),
    ]
    assert_same_rows(threaded_df.drop("role"), expected)


def test_threads_large_random_tree_with_edge_case_rows(cluster_like):
    rng = random.Random(6)
    texts = [generate_prose(rng, 2) for _ in range(400)]
    parents = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 400)
    }
    rows = [(7, 0, "user", texts[0])]
    rows += [
        (7, turn, "user", f"> {texts[parent]}\n{texts[turn]}")
        for turn, parent in parents.items()
    ]
    rows += [(None, None, None, text) for text in EDGE_CASE_TEXTS]

    def traverse_preorder(turn: int) -> list[int]:
        return [
            turn,
            *(
                node
                for reply in parents
                if parents[reply] == turn
                for node in traverse_preorder(reply)
            ),
        ]

    actual = as_dicts(thread_messages(table(cluster_like, "conversations", rows)))
    actual = group_rows_by(sorted(actual, key=lambda row: row["position"]), "conv_id")
    assert [(row["turn"], row["reply_to"], row["text"]) for row in actual[7]] == [
        (turn, parents.get(turn), texts[turn]) for turn in traverse_preorder(0)
    ]
    assert sorted(row["text"] for row in actual[None]) == sorted(EDGE_CASE_TEXTS[1:])
    assert all(
        [row["position"] for row in group] == list(range(len(group)))
        for group in actual.values()
    )


def test_splits_long_conversations_into_parts(spark):
    rows = [
        (1, 0, 5, "user", None, False, "Hi"),
        (1, 1, 9, None, 5, True, "a<|im_end|>"),
    ]
    rows += [(1, 2, 6, "user", 5, True, "")]
    schema = "conv_id int, position int, turn int, role string, reply_to int, is_linked boolean, text string"
    first_part = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>unknown\na<| im_end |><|im_end|>"
    )
    expected = [
        (1, 0, 2, 1, [5, 9], [None, 5], first_part),
        (1, 1, 1, 1, [6], [5], "<|im_start|>user\n<|im_end|>"),
    ]
    assert_same_rows(
        format_chats(create_small_df(spark, rows, schema), messages_per_part=2),
        expected,
    )


def test_conversations_without_quotes_preserve_order_and_text(spark, sample_dir):
    messages = sorted(
        read_raw_rows(sample_dir, "conversations"), key=lambda message: message["turn"]
    )
    expected = [
        (
            conv_id,
            "\n".join(
                f"<|im_start|>{message['role']}\n{message['text']}<|im_end|>"
                for message in group
            ),
        )
        for conv_id, group in group_rows_by(messages, "conv_id").items()
    ]
    assert_same_rows(
        threaded_chats(spark, sample_dir).select("conv_id", "chat"), expected
    )
