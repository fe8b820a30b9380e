"""The prefix tree of conversations against a plain version with dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from exposure_stats.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string, ends string, n_convs string"


def plain(rows, turnless=()):
    """Nodes as tuples in the column order of the operator; the root's parent is -1."""
    said = {c: [] for c in turnless}
    for c, _, role, text in sorted((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in rows):
        said.setdefault(c, []).append((role, text))
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node])
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            children[node[:-1]].append(node)
    found = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        counts = len(own), len(children[node]), leaves[node], saved[node]
        found.append((min(own), len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def nodes(spark, rows, turnless=()):
    turns = spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)
    none = spark.createDataFrame([(c,) for c in turnless], "conv_id long") if turnless else None
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.prefix_tree(turns, none).collect())


@pytest.fixture(scope="module")
def conversations():
    """Invented turns: shared starts, equal conversations, null and repeated rows, odd texts."""
    draw = random.Random(5)
    texts = ["hi", "hi 🙂", "", None, "a\nb"]
    rows = [(c, t, draw.choice(["user", None]), draw.choice(texts)) for c in range(-5, 80) for t in range(c % 4 + 1)]
    rows += [(c, t, "user", "same") for c in range(200, 900) for t in range(3)]  # one conversation many times
    rows += [(c, None, "user", "same") for c in (1, 1, 205)]
    return rows


def test_tree_equals_a_plain_version(spark, conversations, monkeypatch):
    expected = plain(conversations, turnless=[1000, 1001])
    assert nodes(spark, conversations, turnless=[1000, 1001]) == expected
    monkeypatch.setattr(trie, "FIRST_CUT", 1)  # tails leave early
    monkeypatch.setattr(trie, "PIECE_IDS", 7)
    assert nodes(spark, conversations, turnless=[1000, 1001]) == expected


def test_long_conversations(spark):
    long = [(c, t, "user", str(t if t < 12 or c < 3 else -c)) for c in range(5) for t in range(60 + c)]
    assert nodes(spark, long) == plain(long)
    one = [(7, t, "user", "x" * (t % 5)) for t in range(20_000)]
    assert len(nodes(spark, one)) == 20_001


def test_rows_without_id_and_empty_tables(spark):
    assert nodes(spark, []) == []
    assert nodes(spark, [(None, 0, "user", "hi")]) == []
    assert nodes(spark, [], turnless=[3, 4]) == plain([], turnless=[3, 4])
