"""Conversation tries against ones built a node at a time. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from faultline.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def slow_trie(turns, conversations=()):
    said = defaultdict(list, {c: [] for c in conversations})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(found)] for c, found in said.items()}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, found in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(found) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((found[0], len(node), members[node[:-1]][0] if node else None, len(found), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in found if len(paths[c]) == len(node)).encode()).hexdigest())
                  for node, found in members.items())


def conversations(seed):
    rng = random.Random(seed)
    turns = []
    for conv in range(-20, 150):
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            turns.append((conv * 7, turn, "user" if turn % 2 == 0 else None, f"say {'so ' * rng.choice([0, 0, 0, 1, 5])}", "x", 1))
    long = [(5000 + c, turn, "user", f"turn {turn}" if turn < 100 + c * 170 else f"other {c} {turn}", "x", 1) for c in range(2) for turn in range(300)]
    odd = [(9000, None, "user", "first", None, None), (9000, 3, None, None, None, None), (9001, None, "user", "first", None, None),
           (None, 1, "user", "lost", None, None), (9002, 1, "user", "first", None, None), (9002, 2, "", "", None, None), (9002, 2, "", "", None, None)]
    return [*turns, *long, *odd]


@pytest.mark.parametrize("small", [64, 5000])
def test_trie_matches_one_built_node_by_node(spark, small):
    turns = conversations(small)
    rng = random.Random(1)
    table = spark.createDataFrame(rng.sample(turns, len(turns)), SCHEMA).repartition(3)
    more = spark.createDataFrame([(77777,), (9000,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(table, more, small=small)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(slow_trie(turns, (77777, 9000)), key=repr)


def test_no_turns_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
