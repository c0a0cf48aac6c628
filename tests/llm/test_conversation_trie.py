"""The conversation trie and tree contraction against plain Python, on chats made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from moneytrail.llm import conversation_trie as trie
from moneytrail.llm.contraction import subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, depth int, _row string, node string"


def made_up_chats():
    """Chats that share openings, one of 90 turns, copies, and rows with nulls and repeated turns."""
    r = random.Random(3)
    opening = [("user", "hello"), ("assistant", "hi 日本"), ("user", "tell me more"), ("assistant", "")]
    chats = {c: opening[: r.randrange(5)] + [(r.choice(["user", None]), r.choice(["a", "b", "", None]))] * r.randrange(3) for c in range(60)}
    chats |= {100 + c: opening + [("user", "same")] for c in range(40)}
    chats[7] = [("user", f"turn {i}") for i in range(90)]
    rows = [(c, t or None, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    return rows + [(3, 1, "user", "x" * 100_000), (3, 1, "user", "again"), (3, 1, "user", "again"), (None, 0, "user", "nowhere")]


def nodes_of(rows, more=()):
    chats = {c: [] for c in more}
    for c, turn, role, text in rows:
        if c is not None:
            chats.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in chats.items()}
    members, ends, children = {}, {}, {}
    for c, turns in sorted(chats.items()):
        ends.setdefault(turns, []).append(str(c))
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def total(path, value):
        below = [path]
        for p in below:
            below += children.get(p, [])
        return sum(value(p) for p in below)

    saved = lambda p: (len(members[p]) - 1) * len(p[-1][1]) if p else 0
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children.get(p, [])), total(p, lambda q: q not in children),
         total(p, saved), hashlib.sha256(",".join(ends.get(p, [])).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("ids_per_piece", [trie.IDS_PER_PIECE, 3])
def test_trie(spark, monkeypatch, ids_per_piece):
    monkeypatch.setattr(trie, "IDS_PER_PIECE", ids_per_piece)
    rows = made_up_chats()
    turns = spark.createDataFrame([(*r, 1, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    silent = spark.createDataFrame([(500,), (2,), (None,)], "conv_id long")
    got = [tuple(r) for r in trie.conversation_trie(turns, silent).collect()]
    want = nodes_of(rows, [500, 2])
    assert len(got) == len(want) and set(got) == want


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_subtree_sums(spark):
    """A forest with a long chain, chains below branches, and a node with many leaves."""
    r = random.Random(1)
    parent = {0: None, 1000: None}
    parent |= {i: i - 1 for i in range(1, 70)} | {i: 35 for i in range(100, 140)}
    parent |= {i: r.choice([i - 1, r.randrange(200, i)]) if i > 200 else 69 for i in range(200, 280)}
    sums = {n: 0 for n in parent}
    for n in parent:
        at = n
        while at is not None:
            sums[at] += n + 1
            at = parent[at]
    tree = spark.createDataFrame([(n, p, n + 1) for n, p in parent.items()], "node long, parent long, v long")
    assert {tuple(row) for row in subtree_sums(tree, ["v"]).collect()} == set(sums.items())
    assert subtree_sums(tree.limit(0), ["v"]).collect() == []
