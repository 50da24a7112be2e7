"""The trie of conversations against one that is built node by node. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict

from gemline.llm import conversation_trie as trie_module
from gemline.llm.conversation_trie import conversation_trie
from gemline.operators import joins

TURNS = "conv_id long, turn int, role string, text string, depth int, path string"


def _nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        found.add(
            (
                min(ids),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(ids),
                sum(len(n) == len(node) + 1 for n in below),
                sum(n not in parents for n in below),
                saved,
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return found


def _varied() -> dict[int, list[tuple[str, str]]]:
    """Every short sequence of three turns once or more, and a thousand copies of one."""
    turns = [("user", "hello there"), ("assistant", "one two three"), ("", "")]
    paths = [list(p) for n in range(1, 4) for p in itertools.product(turns, repeat=n)]
    conversations = {7 * i - 50: path for i, path in enumerate(paths + paths[::3])}
    long = {5000 + i: paths[7] + [("user", f"w {k}") for k in range(30)] for i in range(3)}
    return conversations | long | {10_000 + i: paths[5] for i in range(1000)}


def _rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, k or None, r or None, t or None, 9, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]


def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch):
    conversations = _varied()
    turns = spark.createDataFrame([*_rows(conversations), (None, 1, "user", "of nobody", 9, "x")], TURNS)
    assert {tuple(r) for r in conversation_trie(turns).collect()} == _nodes(conversations)
    # Parents too many to broadcast, and ids in many blocks.
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 100)
    monkeypatch.setattr(trie_module, "BLOCK_BITS", 2)
    assert {tuple(r) for r in conversation_trie(turns).collect()} == _nodes(conversations)


def test_conversations_without_turns_end_in_the_root(spark):
    conversations = {3: [("user", "a b")], 2: [], 9: []}
    turns = spark.createDataFrame(_rows(conversations), TURNS)
    listed = spark.createDataFrame([(i,) for i in (2, 3, 9, 9)], "conv_id int")
    assert {tuple(r) for r in conversation_trie(turns, listed).collect()} == _nodes(conversations)
    assert conversation_trie(turns.limit(0)).collect() == []


def test_repeated_turns_stay_and_have_one_order(spark):
    # Turns that share a number, in two orders.
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = conversation_trie(turns).collect()
    assert len(found) == 4 and {r["n_convs"] for r in found} == {2}
