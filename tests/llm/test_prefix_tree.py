"""The prefix tree of conversations against one built turn by turn. All turns are made up."""

from __future__ import annotations

import hashlib
from random import Random

import numpy as np
import pytest

from genmix.llm import prefix_tree
from genmix.llm.parentheses import ParenthesesTree

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in below if m}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        found.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(m[:-1] == node and m != () for m in below), sum(m not in parents for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return found


def made_up(seed: int, most: int = 6) -> dict[int, list[tuple[str, str]]]:
    draw = Random(seed)
    found = {}
    for conv in range(150):
        said = [(draw.choice(["user", ""]), draw.choice(["", "ä", "yes", "no no"])) for _ in range(draw.randint(0, most))]
        found[conv * 7] = [("user", "hello"), ("assistant", "hi")] if conv % 3 == 0 else said
    found[5] = [("user", "again")] * 300
    return found


def rows_of(conversations):
    return [(c, i, r or None, t or None, "other") for c, said in conversations.items()
            for i, (r, t) in enumerate(said)]


@pytest.mark.parametrize("shard_turns", [500_000, 40])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_tree, "SPINE_ROWS", 12)
    conversations = made_up(1)
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_tree.prefix_tree(turns, ids).collect()
    assert {tuple(n) for n in nodes} == brute_force(conversations)
    assert len(nodes) == len(set(nodes))


def test_order_repeats_and_missing_ids(spark):
    rows = [(1, 1, "user", "b", ""), (1, None, "user", "a", ""), (1, 1, "user", "b", ""), (None, 0, "user", "x", "")]
    nodes = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    said = [("user", "a"), ("user", "b"), ("user", "b")]
    assert {tuple(n) for n in nodes} == brute_force({1: said})
    assert not prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect()


def test_parentheses_close_where_the_subtree_ends():
    draw = Random(3)
    depth = [0]
    for _ in range(5000):
        depth.append(draw.randint(1, depth[-1] + 1) if draw.random() < 0.4 else depth[-1] + 1)
    depth = np.array(depth)
    sizes = ParenthesesTree(depth).subtree_sizes()
    for node in range(0, len(depth), 37):
        after = np.flatnonzero(depth[node + 1:] <= depth[node])
        assert sizes[node] == (after[0] + 1 if len(after) else len(depth) - node)
