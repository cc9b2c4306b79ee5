"""The tree of conversation beginnings against brute force; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rxcycle.llm import prefix_trie
from rxcycle.llm.prefix_trie import TernaryTree, medians_first

SCHEMA = "conv_id long, turn int, role string, text string, path string, node string"


def brute_nodes(conversations: dict[int, list]) -> set[tuple]:
    ways = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in conversations.items()}
    members: dict[tuple, list] = {}
    for conv, way in ways.items():
        for depth in range(len(way) + 1):
            members.setdefault(way[:depth], []).append(conv)
    out = set()
    for way, convs in members.items():
        below = [w for w in members if w[:len(way)] == way]
        parents = {w[:-1] for w in below if w}
        saved = sum((len(members[w]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", w[-1][1])) for w in below if w)
        ends = ",".join(str(c) for c in sorted(convs) if len(ways[c]) == len(way))
        out.add((min(convs), len(way), min(members[way[:-1]]) if way else None, len(convs),
                 sum(len(w) == len(way) + 1 for w in below), sum(w not in parents for w in below), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 5, 1])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(8)
    says = [("user", "hello there"), ("user", ""), (None, None), ("bot", "hi\x0bhow are\tyou"), ("bot", "long " * 3000)]
    conversations = {c * 30_000 - 90_000: [says[min(rng.randrange(6), 4)] for _ in range(rng.randint(1, 5))]
                     for c in range(60)}
    conversations |= {c: [says[0], says[3]] for c in range(1, 40)}
    conversations[7] = says * 30
    rows = [(c, i or None, *turn, "clash", "clash") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody's turn", None, None))
    silent = {-5: [], 10**12: []}
    ids = spark.createDataFrame([(c,) for c in [*silent, 7, None]], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == brute_nodes(conversations | silent)


def test_repeated_and_missing_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    twice = spark.createDataFrame([(1, 1, "user", "two words", "", "")] * 2, SCHEMA)
    assert {tuple(r) for r in prefix_trie.prefix_trie(twice).collect()} == brute_nodes({1: [("user", "two words")] * 2})


def test_medians_keep_the_tree_flat():
    tree = TernaryTree()
    for i in medians_first(1000):
        tree.insert([i])
    depth = [0] * len(tree.key)
    for node in range(1, len(tree.key)):
        for below in (tree.low[node], tree.high[node]):
            depth[below] = depth[node] + 1
    assert max(depth[1:]) < 10 and sorted(tree.key[1:]) == list(range(1000))
