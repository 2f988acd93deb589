"""The prefix trie against one built turn by turn; all conversations are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from starforge.llm.prefix_trie import prefix_trie


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted(
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
            sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


@pytest.mark.parametrize("piece", [1, 4])
def test_trie_equals_plain_trie(spark, piece):
    rng = random.Random(6)
    conversations: dict[int, list[tuple[str, str]]] = {k: [("user", "same words here")] * 3 for k in range(5000, 5040)}
    long = [("user", f"question {k}") for k in range(37)]
    for k in range(60):
        conversations[k * 7 - 50] = [(rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no it is"])) for _ in range(rng.randrange(9))]
        conversations[9000 + k] = long[: rng.randrange(38)] + [("user", "end")] * (k % 3)
    rows = [(conv, place, role or None, text or None, "x") for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", "x")]
    rows = [(conv, None if place == 0 else place, *rest) for conv, place, *rest in rows]  # a null comes first
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = sorted(map(tuple, prefix_trie(turns, ids, piece).collect()), key=lambda r: (r[0], r[1]))
    assert got == _plain(conversations)


def test_small_tables(spark):
    turns = spark.createDataFrame([(4, 1, "user", "hello"), (4, 1, "user", "hello")], "conv_id bigint, turn int, role string, text string")
    assert [r.depth for r in prefix_trie(turns).orderBy("depth").collect()] == [0, 1, 2]
    assert prefix_trie(turns.limit(0)).count() == 0
    only = prefix_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 1, 0, 1, 0, sha256(b"4").hexdigest())]
