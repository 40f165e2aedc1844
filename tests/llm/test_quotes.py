"""Tests for reconstructing reply threads from quoted text. All chat turns are synthetic."""

import random
import textwrap
from collections import defaultdict

import pytest

from reelrank.llm import jobs
from reelrank.llm.quotes import (
    MESSAGES_PER_TASK,
    conversations,
    link_messages,
    parse_quotes,
)
from reelrank.session import local_table
from tests.llm.corpus import generate_text, read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows


def linked(spark, rows, task_messages=MESSAGES_PER_TASK):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return link_messages(
        add_conflicting_columns(local_table(spark, rows, schema)), task_messages
    )


def quoted(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_parse_quotes_handles_nesting_attributions_and_code_blocks():
    text, passages = parse_quotes(
        "Kim wrote:\n> > a b\n>> c\n> D, e!\n\nyes\n```\n>>> 1 + 1\n```"
    )
    assert text == "yes\n```\n>>> 1 + 1\n```"
    assert [(level, n_words) for level, _, n_words in passages if level] == [
        (1, 2),
        (2, 3),
    ]
    assert parse_quotes("d   E")[1][0][1:] in [passage[1:] for passage in passages]
    assert parse_quotes("\n no quotes\n\n\n")[0] == "\n no quotes\n\n\n"


def test_links_replies_in_small_thread(spark):
    texts = [
        "Which train goes to the coast? I leave on Friday.",
        "Take the early one from the north station.",
        "> which TRAIN goes\n> to the coast?\nThere is a bus too.",
        "How long does the bus take?",
        ">> I leave on Friday.\n> Take the early one from the north station.\nIt is sold out.",
        "Only on weekdays, though.",
        "> > There is a bus too.\n> Only on weekdays, though.",
        "> Nobody in this thread said that.\nWho did?",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 0, "user", "Nobody in this thread said that."))
    result_df = linked(spark, rows).filter("conv_id = 1").orderBy("position")
    assert list(
        map(tuple, result_df["turn", "reply_to", "by_quote", "depth", "text"].collect())
    ) == [
        (0, None, False, 0, texts[0]),
        (1, 0, True, 1, texts[1]),
        (4, 1, True, 2, "It is sold out."),
        (2, 0, True, 1, "There is a bus too."),
        (3, 2, False, 2, texts[3]),
        (5, 2, True, 2, texts[5]),
        (6, 5, True, 3, ""),
        (7, 6, False, 4, "Who did?"),
    ]


@pytest.mark.parametrize(
    "task_messages", [100, MESSAGES_PER_TASK], ids=["many tasks", "one task"]
)
def test_reconstructs_long_thread_with_heavily_quoted_message(
    spark, no_broadcasts, task_messages
):
    rng = random.Random(0)
    bodies = [generate_text(n, 12, 10**6) for n in range(400)]
    parent_candidates = [[0, n - 1, n - 1, rng.randrange(n)] for n in range(1, 400)]
    parents = [None, *map(rng.choice, parent_candidates)]
    texts, replies = [bodies[0]], defaultdict(list)
    for turn, parent in list(enumerate(parents))[1:]:
        texts.append(f"{quoted(texts[parent])}\n\n{bodies[turn]}")
        replies[parent].append(turn)

    def walk_preorder(turn, depth):
        yield turn, "user", parents[turn], depth, bodies[turn]
        for reply in replies[turn]:
            yield from walk_preorder(reply, depth + 1)

    rows = [(7, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [(8, turn, "user", text) for turn, text in enumerate(texts[:50])]
    threads_df = conversations(linked(spark, rows, task_messages), part_messages=150)
    *parts, prefix_thread = sorted(threads_df.collect())
    assert [message[1:] for message in prefix_thread.messages] == [
        m for m in walk_preorder(0, 0) if m[0] < 50
    ]
    assert [part.n_messages for part in parts] == [150, 150, 100]
    actual = [tuple(message) for part in parts for message in part.messages]
    assert actual == [
        (position, *message) for position, message in enumerate(walk_preorder(0, 0))
    ]


def test_conversations_without_quotes_are_unchanged(spark, datasets):
    result_df = jobs.thread_conversations(spark, datasets["sf0.01"])
    columns = ["conv_id", "turn", "role", "text"]
    assert_same_rows(
        result_df.selectExpr("conv_id", "inline(messages)").select(
            *columns, "position"
        ),
        [
            (*row, row[1])
            for row in read_table_rows(datasets["sf0.01"], "conversations", *columns)
        ],
    )


def test_edge_case_rows(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, None, None, None),
        (1, 0, "user", ""),
        (1, 0, "user", ""),
        (1, 0, "system", "hi"),
    ]
    rows += [
        (None, 5, "user", long_text),
        (None, 6, "user", "so"),
        (None, 9, "user", ">" * 9000 + long_text),
    ]
    assert_same_rows(
        linked(spark, rows),
        [
            (1, 0, 0, "system", None, False, 0, "hi"),
            (1, 1, 0, "user", 0, False, 1, ""),
            (1, 2, None, None, 0, False, 2, ""),
            (None, 0, 5, "user", None, False, 0, long_text),
            (None, 1, 6, "user", 5, False, 1, "so"),
            (None, 2, 9, "user", 5, True, 1, ""),
        ],
    )
    assert conversations(linked(spark, [])).collect() == []
