"""The conversation trie against a plain one of nested prefixes.  All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from churnframe.llm.turn_tries import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows: list[tuple], others: list[int] = ()) -> set[tuple]:
    """Every node as the operator returns it, from the set of all prefixes."""
    talks = {conv: [] for conv in others}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out, below = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].encode().split()) if path else 0
        leaves = sum(below[c][0] for c in children[path]) or 1
        saved = sum(below[c][1] for c in children[path]) + (len(members[path]) - 1) * words
        below[path] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[path]) if len(talks[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out[path] = (min(members[path]), len(path), parent, len(members[path]), len(children[path]), leaves, saved, digest)
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("container_turns", [1, 60, 100_000])
def test_nodes_equal_a_plain_trie(spark, container_turns):
    rng = random.Random(container_turns)
    rows = []
    for conv in range(-20, 300):
        talk = [(rng.choice(["user", None]), rng.choice(["hi", "a b", "", None])) for _ in range(rng.choice([1, 2, 3, 6]))]
        if conv % 3 == 0:
            talk = [("user", "the same opening"), ("bot", "and answer")]
        if conv == 5:
            talk = [("user", "on and on")] * 200
        rows += [(conv, None if i == 0 and conv % 2 else i, *said) for i, said in enumerate(talk)]
    rng.shuffle(rows)
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1000,), (5,)], "conv_id long"), container_turns)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(rows, [1000])


def test_odd_tables(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    long_text = "word " * 300_000
    rows = [(1, 0, "user", long_text, 5), (2, 0, "user", long_text, 6), (2, 0, "user", long_text, 6), (None, 0, "user", "x", 7)]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA + ", depth int")).orderBy("depth").collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["saved_tokens"]) for r in found] == [(1, 0, 2, 300_000), (1, 1, 2, 300_000), (2, 2, 1, 0)]
