"""The prefix trie against one built from dictionaries, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from homestat.llm.conversation_trie import prefix_trie


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> dict:
    members, longer = defaultdict(list), defaultdict(set)
    for conv_id in sorted(convs):
        for depth in range(len(convs[conv_id]) + 1):
            opening = tuple(convs[conv_id][:depth])
            members[opening].append(conv_id)
            if depth:
                longer[opening[:-1]].add(opening)
    leaves, saved, nodes = {}, {}, {}
    for opening in sorted(members, key=len, reverse=True):
        ids, below = members[opening], longer[opening]
        leaves[opening] = sum(leaves[o] for o in below) or 1
        own = (len(ids) - 1) * len(opening[-1][1].encode()) if opening else 0
        saved[opening] = own + sum(saved[o] for o in below)
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(opening))
        nodes[ids[0], len(opening)] = (members[opening[:-1]][0] if opening else None, len(ids), len(below), leaves[opening],
                                       saved[opening], hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def trie(spark, rows, extra=None, **options):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    others = spark.createDataFrame([(c,) for c in extra], "conv_id long") if extra else None
    found = prefix_trie(turns, others, **options).collect()
    assert len({(r["conv_id"], r["depth"]) for r in found}) == len(found)
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found}


@pytest.mark.parametrize("most", [1, 6, 10_000])
def test_equals_a_trie_of_dictionaries(spark, most):
    rng = random.Random(most)
    words = ["", "hello", "größe", "x" * 300]
    convs = {i: [(rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randrange(5))] for i in rng.sample(range(1000), 150)}
    convs |= {i: [("user", "hello"), ("assistant", "hello")] for i in range(2000, 2100)}  # copies
    convs |= {3000: [("user", str(i)) for i in range(400)], 3001: [("user", str(-i)) for i in range(1, 390)]}  # long ones
    rows = [(c, i, *turn, "extra") for c, turns in convs.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert trie(spark, rows, [c for c, turns in convs.items() if not turns], most=most) == plain_trie(convs)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "user", "a", None), (1, 0, None, None, None), (2, 5, "user", "a", None), (2, 6, "", "", None), (None, 1, "user", "a", None)]
    assert trie(spark, rows) == plain_trie({1: [("user", "a"), ("", "")], 2: [("user", "a"), ("", "")]})
    rows = [(c, 1, "user", text, None) for c, text in ((1, "a"), (1, "b"), (1, "b"), (2, "b"), (2, "a"), (2, "b"))]
    assert {key: node[1] for key, node in trie(spark, rows).items()} == {(1, depth): 2 for depth in range(4)}
    assert trie(spark, []) == {}
