"""Similar documents against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from homestat.llm import similar_sets
from homestat.llm.similar_sets import bucket_links, linked, named_set, similar_groups, sketch


def shingles(text: str | None, words: int) -> frozenset:
    found = (text or "").lower().split()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def groups_of(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    """Smallest id reachable from each over similar sets."""
    first, changed = {i: i for i in sets}, True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if first[a] != first[b]:
                first[a] = first[b] = min(first[a], first[b])
                changed = True
    return first


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10 ** 6)}"
    return " ".join(out)


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "One", "two words", "two  WORDS", "three of them", "straße \x1c x y z", "straße \x1c x y z"]
    for size, copies in ((40, 60), (300, 40), (30_000, 3)):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(1 + size // 20)) for _ in range(copies)]
    return texts


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    sets = {i: frozenset(shingles(t if t is None else t.replace("\x1c", "|"), 4)) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    expected = groups_of(sets, 80)
    assert len(set(expected.values())) > 12
    for part_sets in (1024, 7):  # crowded buckets are compared whole, or in parts
        monkeypatch.setattr(similar_sets, "PART_SETS", part_sets)
        found = {r["doc_id"]: r for r in similar_groups(docs, words=4).collect()}
        assert {i: r["component_id"] for i, r in found.items()} == expected
        assert all(found[i]["n_shingles"] == len(s) for i, s in sets.items())


def test_sketches_are_full_and_agree_as_often_as_sets_do():
    rng = np.random.default_rng(4)
    for size in (1, 3, 50, 5000):
        agree = []
        for _ in range(40):
            both = np.unique(rng.integers(0, 2 ** 63, 10 * size, dtype=np.uint64))
            one, two = sketch(both[:len(both) * 9 // 10]), sketch(both[len(both) // 10:])
            assert max(one.max(), two.max()) < similar_sets.EMPTY
            agree.append((one == two).mean())
        assert abs(np.mean(agree) - 0.8) < 0.06
    assert linked([np.array([1, 2]), np.array([3]), np.array([2, 1, 3])], 60).tolist() == [0, 1, 0]


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (5, "A b c d e f"), (5, "a b c d e f"), (None, "alone here"), (None, None), (6, None)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found), key=str) == sorted(
        [(None, 2, 5)] * 2 + [(5, 2, 5)] * 2 + [(None, 1, None), (None, 0, None), (6, 0, 6)], key=str)
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_are_confirmed_on_texts_of_the_sets_named(spark):
    texts = ["a b c d e f g h i j k l", "a b c d e f g h i j k l m", "n o p q r", "a b c d e f g h i j k l m n"]
    names = [named_set(text.encode(), 4)[1] for text in texts]
    names[3] = names[2]  # found by a hash that two texts share
    members = [(7, 0, node, name, text) for node, (name, text) in enumerate(zip(names, texts))]
    found = bucket_links(spark.createDataFrame(members, "key long, part long, node long, set binary, text string"), 4, 80).collect()
    assert [{r["a"], r["b"]} for r in found] == [{0, 1}]
