"""Test branch selection against a reference tree traversal, and formatting round trips. All chats are synthetic."""

import random
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from rollcall.llm.audits import compute_chat_digests
from rollcall.llm.chat_format import format_chats, format_transcripts
from rollcall.llm.reply_trees import (
    LARGE_TREE_THRESHOLD,
    select_best_branches,
    chain_turns,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, sha256
from tests.support import to_multiset

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_top_branches(tree, top_k):
    messages_by_id = {row[1]: row for row in tree}
    branches = []
    for leaf in set(messages_by_id) - {row[2] for row in tree}:
        path = [messages_by_id[leaf]]
        while path[0][2] in messages_by_id:
            path.insert(0, messages_by_id[path[0][2]])
        scores = [row[5] for row in path if row[5] is not None]
        branches.append(
            (
                -fmean(scores) if scores else float("inf"),
                -len(path),
                leaf,
                [row[4] for row in path],
            )
        )
    return [
        (tree[0][0], leaf, rank, *texts)
        for rank, (*_, leaf, texts) in enumerate(sorted(branches)[:top_k], 1)
    ]


@pytest.mark.parametrize("large_tree", [LARGE_TREE_THRESHOLD, 10])
def test_best_branches_match_reference_on_random_trees(spark, large_tree):
    rng = random.Random(1)
    trees = [
        [
            (
                conv,
                n,
                n - rng.randint(1, 4),
                "user",
                f"m{n}",
                rng.choice([None, 0.0, 1.0, 2.0]),
            )
            for n in range(size)
        ]
        for conv, size in enumerate([1, 2, 7, 30, 30])
    ]
    trees.append([(9, n, 0 if n else None, "user", f"m{n}", None) for n in range(300)])
    messages = frame(spark, [row for tree in trees for row in tree], MESSAGE_SCHEMA)
    best_branches = select_best_branches(
        messages, branches=3, large_tree=large_tree
    ).collect()
    actual = [
        (row.conv_id, row.leaf_id, row.rank, *(turn.text for turn in row.turns))
        for row in best_branches
    ]
    assert to_multiset(actual) == to_multiset(
        branch for tree in trees for branch in reference_top_branches(tree, 3)
    )


def test_handles_cycles_null_ids_and_conflicting_message_versions(spark):
    invalid_edges = [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 1),
        (1, 4, 3),
        (2, 9, 9),
        (None, 1, None),
        (2, None, 1),
    ]
    rows = [(*edge, "user", "lost", 9.0) for edge in invalid_edges] + [
        (2, 1, None, None, None, float("nan")),
        (2, 2, 1, "assistant", "worse", 1.0),
        *[(2, 2, 1, "assistant", "a </turn> b", 3.0)] * 2,
    ]
    (chat,) = format_chats(frame(spark, rows, MESSAGE_SCHEMA)).collect()
    assert (
        chat.formatted
        == "<turn><text></turn>\n<turn>assistant<text>a <\\/turn> b</turn>\n"
    )
    assert (
        chat.score,
        [chat.formatted[start:end] for start, end in chat.loss_mask],
    ) == (3.0, ["a <\\/turn> b"])


def test_turns_with_arbitrary_content_round_trip(spark, small):
    rng = random.Random(1)
    fragments = [
        "<",
        ">",
        "\\",
        "/",
        "turn",
        "text",
        "<turn>",
        "</turn>\n",
        "<text>",
        "\n",
        "🙂",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 50_000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    rows = [
        (-1 - n // 7, n, rng.choice(["assistant", "assistant", None, text]), text)
        for n, text in enumerate(texts)
    ]
    rows += [(-1, None, "assistant", "last"), rows[0]]
    rows += [
        tuple(row.values())
        for row in pq.read_table(f"{small}/conversations.parquet").to_pylist()
    ]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (row for row in rows if row[0] == conv_id),
            key=lambda row: (row[1] is None, row[1] or 0),
        )
        assistant_text = "".join(
            text or "" for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for *_, role, text in turns
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert to_multiset(
        compute_chat_digests(frame(spark, rows, TURN_SCHEMA)).drop("formatted_chars")
    ) == to_multiset(expected)


def test_format_transcripts_matches_single_branch_trees_and_shuffles_once(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, "assistant", None),
        (2, 5, None, "c"),
    ]
    turns = frame(spark, [*rows, (None, 0, "user", "lost")], TURN_SCHEMA)
    chats = format_transcripts(turns)
    assert (
        chats._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert sorted(chats.collect()) == sorted(format_chats(chain_turns(turns)).collect())


def test_empty_input_returns_no_conversations(spark):
    assert compute_chat_digests(frame(spark, [], TURN_SCHEMA)).collect() == []
