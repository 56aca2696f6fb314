"""Chat formatting against an exhaustive search, on made-up conversations."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from homestat.llm.chat_format import ENDS, MOVES, RELABEL, START, format_conversations, stretch

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(labels):
    best = np.inf
    for path in itertools.product(range(1, 4), repeat=len(labels)):
        cost, before = 0.0, START
        for label, role in zip(labels, path):
            cost, before = cost + MOVES[before, role] + RELABEL * (label != role), role
        best = min(best, cost + ENDS[before])
    return best


def test_repairs_cost_as_little_as_any():
    for n in range(1, 6):
        for labels in itertools.product(range(4), repeat=n):
            costs, _ = stretch(labels)
            assert (costs[START] + ENDS).min() == cheapest(labels)


def rendered(rows):
    text = {}
    for r in sorted(rows, key=lambda r: r["position"]):
        text[r["conv_id"]] = text.get(r["conv_id"], "") + r["rendered"]
    return text


def roles(text):
    assert text.count("<|end|>") * 2 == len(re.findall(r"<\|\w+\|>", text))
    return [r for r in re.findall(r"<\|(\w+)\|>", text) if r != "end"]


def legal(found):
    found = found[1:] if found[0] == "system" else found
    return found == ["user", "assistant"] * (len(found) // 2) and len(found) > 0


def test_rendered_conversations(spark):
    # Made-up turns for the test.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "assistant", "first"), (3, 0, "user", "a"), (3, 1, "user", "b"),
            (4, 0, "system", None), (None, 0, None, "lost"), (5, 0, "tool", "x"), (5, 0, "tool", "x"), (5, 1, "assistant", "y")]
    got = format_conversations(spark.createDataFrame(rows, TURNS)).collect()
    text = rendered(got)
    assert len(got) == len(rows)
    assert text[1] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n"
    assert text[2] == "<|user|>\n<|end|>\n<|assistant|>\nfirst<|end|>\n"
    assert text[3] == "<|user|>\na\nb<|end|>\n<|assistant|>\n<|end|>\n"
    assert text[4] == "<|system|>\n<|end|>\n<|user|>\n<|end|>\n<|assistant|>\n<|end|>\n"
    assert all(legal(roles(t)) for t in text.values())


def test_long_conversation_over_many_parts_is_repaired_at_least_cost(spark):
    rng = random.Random(3)
    labels = [rng.choice(["user", "assistant", "assistant", "user", "system", "other"]) for _ in range(3000)]
    rows = [(7, i, role, f"t{i}") for i, role in enumerate(labels)] + [(c, 0, "user", "q") for c in range(100, 120)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = format_conversations(spark.createDataFrame(rows, TURNS).repartition(4)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    text = rendered(got)[7]
    assert legal(roles(text))
    positions = [int(t) for t in re.findall(r"t(\d+)", text.replace("<|assistant|>", "").replace("<|end|>", ""))]
    assert positions == list(range(3000))
    names = ["start", "system", "user", "assistant"]
    order = sorted((r for r in got if r["conv_id"] == 7), key=lambda r: r["position"])
    numbers = [names.index(r["role"]) if r["role"] in names[1:] else 0 for r in order]
    costs, _ = stretch(tuple(numbers))
    path = [names.index(r["new_role"]) for r in order]
    cost = sum(MOVES[a, b] + RELABEL * (label != b) for a, b, label in zip([START, *path], path, numbers)) + ENDS[path[-1]]
    assert cost == (costs[START] + ENDS).min()


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0
