"""The conversations of these tests are made up."""

import random

import pytest
from pyspark.sql import functions as F

from waveshape.llm import conversation_tree
from waveshape.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, saved string"


def brute_force(conversations):
    """Nodes and ends from a dictionary of prefixes."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    nodes = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [nodes[p] for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        nodes[prefix] = (
            min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(below),
            sum(n[5] for n in below) or 1, own + sum(n[6] for n in below),
        )
    return sorted(nodes.values(), key=str), sorted((c, min(members[tuple(t)]), len(t)) for c, t in conversations.items())


def check(spark, conversations):
    rows = [(c, i, role or None, text or None, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree, ends = prefix_tree(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA), everyone)
    nodes, last = brute_force(conversations)
    assert sorted(map(tuple, tree.collect()), key=str) == nodes
    assert sorted(map(tuple, ends.collect())) == last


def test_random_conversations(spark):
    pick = random.Random(5)
    made = {c * 7 - 50: [("user", "ab"[: pick.randrange(3)]) for _ in range(pick.randrange(7))] for c in range(120)}
    check(spark, made)


def test_long_chains_and_many_names(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "CHUNK_BITS", 3)
    monkeypatch.setattr(conversation_tree, "STRETCH_BITS", 2)
    nested = {c: [("user", str(i)) for i in range(c)] for c in range(1, 40)}  # each goes on where the last one ends
    copies = {100 + c: [("bot", "same")] * 50 for c in range(3)}
    combs = {200 + c: [("user", "z")] * c + [("bot", f"end {c}")] for c in range(12)}
    check(spark, nested | copies | combs)


def test_order_of_turns(spark):
    rows = [(1, 2, "user", "b", 0, ""), (1, None, "user", "a", 0, ""), (2, 0, "user", "a", 0, ""), (2, 9, "user", "b", 0, ""), (None, 1, "user", "c", 0, "")]
    tree, ends = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.n_convs for r in tree.collect()) == [2, 2, 2]
    assert {(r.conv_id, r.node_conv_id, r.depth) for r in ends.collect()} == {(1, 1, 2), (2, 1, 2)}


def test_repeated_turns_and_no_rows(spark):
    rows = spark.createDataFrame([(5, 1, "user", "hm", 0, "")] * 3, SCHEMA)
    assert sorted((r.depth, r.n_leaves) for r in prefix_tree(rows)[0].collect()) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    tree, ends = prefix_tree(rows.where(F.lit(False)))
    assert tree.collect() == [] and ends.collect() == []
