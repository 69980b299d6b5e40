"""The trie of conversations against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from feedloom.llm.prefixes import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members.setdefault(tuple(convs[conv][:depth]), []).append(conv)
    out = set()
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(node))
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(m) == len(node) + 1 for m in below),
                 sum(m not in parents for m in below), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def nodes(trie) -> list[tuple]:
    return [tuple(r[c] for c in COLUMNS) for r in trie.collect()]


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_brute_force(spark, block):
    rng = random.Random(block)
    # Made-up turns of few different texts, so that many conversations begin alike.
    convs = {c: [(rng.choice("ab"), rng.choice(["", "é", "one two"])) if rng.random() < 0.25 else ("a", "on") for _ in range(rng.randrange(13))] for c in range(-3, 60)}
    convs |= {c: [("a", "same")] * 9 for c in range(100, 130)} | {200: [("a", "long")] * 300, 201: []}
    rows = [(c, i, r, t, 0) for c, own in convs.items() for i, (r, t) in enumerate(own)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int").repartition(4)
    found = nodes(prefix_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long"), block=block))
    expected = brute_force(convs)
    assert len(found) == len(expected) and set(found) == expected


def test_null_turns_roles_and_texts_and_repeated_rows(spark):
    rows = [(1, 0, "a", "x"), (1, None, None, "y"), (1, 0, "a", "x"), (2, None, "", "y"), (2, 5, "a", None), (None, 1, "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert set(nodes(prefix_trie(turns))) == brute_force({1: [("", "y"), ("a", "x"), ("a", "x")], 2: [("", "y"), ("a", "")]})


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert nodes(prefix_trie(none)) == []
    assert set(nodes(prefix_trie(none, spark.createDataFrame([(4,), (9,)], "conv_id long")))) == brute_force({4: [], 9: []})
