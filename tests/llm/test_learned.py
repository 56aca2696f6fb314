"""The trained operators on small made-up documents: held-out accuracy, counts and odd rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from homestat.llm import language_id, quality_classifier, quality_rules, toxicity
from homestat.llm.text_stats import describe

DOCS = "doc_id long, text string, lang string, score string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up texts in two languages; every fifth is junk and every seventh holds an insult."""
    rng = np.random.default_rng(1)
    words = {"aa": ["the", "with", "house", "there", "which", "thing"], "bb": ["und", "nicht", "über", "schön", "zwei", "ich"]}
    docs, labels = [], []
    for i in range(600):
        lang = "ab"[i % 2] * 2
        text = " ".join(rng.choice(words[lang], 80)) + f" n{i}"
        if i % 5 == 0:
            text = "###$$$ |" * 70
        elif i % 7 == 0:
            text += " dreadful fool"
        docs.append((i, text, None if i % 5 == 0 else lang, "x"))
        labels.append((i, int(i % 5 != 0), int(i % 7 == 0 and i % 5 != 0)))
    docs += [(1000, None, None, "x"), (1001, "", "aa", "x"), (1002, "123 !", None, "x"), (1, docs[1][1], "bb", "x"), (None, "the house", "aa", "x")]
    base = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels + [(2000, None, None)], LABELS).write.parquet(f"{base}/labels.parquet")
    return str(base), {d[0]: d for d in docs}, {row[0]: row for row in labels}, len(docs)


def test_languages(spark, tables):
    base, docs, _, n = tables
    found = language_id.document_languages(spark, base).toPandas()
    assert len(found) == n and found["score"].between(0, 1).all()
    wrong = 0
    for row in found.dropna(subset="doc_id").itertuples():
        text, lang = docs[row.doc_id][1:3]
        assert (row.lang_pred == "und") == (not re.search("[a-z]", text or ""))
        wrong += bool(row.held_out and text and lang and row.lang_pred != lang)
    assert wrong <= 3


def test_texts_between_languages_are_kept(spark):
    undecided = language_id.train([b"a", b"b", b"c"], ["aa", "bb", "cc"], rounds=0)
    docs = spark.createDataFrame([(1, "one zwei trois", None, "x"), (2, "ja", "aa", "x"), (3, "12 !", None, "x"), (4, None, None, "x")], DOCS)
    assert docs.select(language_id.language(docs["text"], undecided)["score"].alias("s")).where("s >= 0.4").isEmpty()
    kept = language_id.keep_identified(docs, undecided)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


@pytest.mark.parametrize("job, label", [(quality_classifier.document_quality, 1), (toxicity.document_toxicity, 2)])
def test_scores(spark, tables, job, label):
    base, _, labels, n = tables
    found = job(spark, base).toPandas()
    assert len(found) == n and found["score"].between(0, 1).all()
    held = [row for row in found.itertuples() if row.held_out and row.doc_id in labels]
    assert len(held) > 50
    assert np.mean([row.predicted == labels[row.doc_id][label] for row in held]) > 0.95


def test_rules(spark, tables):
    base, _, labels, n = tables
    found = quality_rules.document_quality_rules(spark, base).toPandas()
    assert len(found) == n
    assert not found.loc[found["base_failed"], "kept"].any()
    kept = {row.doc_id for row in found.itertuples() if row.kept}
    assert not kept & {i for i, quality, _ in labels.values() if not quality}


def test_counts_by_hand():
    text = "a b c x\na b c\n\na b c\né# <b>\x0b$"
    assert describe(text.encode())[0] == [13, 16, 4, 1, 9]
    assert describe(b"")[0] == [0, 0, 0, 0, 0]
    assert describe(b"x x x x")[0] == [4, 4, 0, 0, 4]


def test_trees_are_monotone():
    rng = np.random.default_rng(2)
    rows = rng.uniform(size=(2000, 2))
    good = (rng.uniform(size=2000) < 0.5 + 0.4 * np.sin(9 * rows[:, 0]) * rows[:, 1]).astype(float)
    trees = quality_rules.fit_trees(rows, good, {0: -1})
    for other in (0.1, 0.5, 0.9):
        line = np.column_stack([np.linspace(0, 1, 200), np.full(200, other)])
        assert (np.diff(trees.margin(line)) <= 1e-9).all()


def test_segments_equal_the_definition():
    def best(weights, low, high):
        """Largest segment first, then the same to its left and right."""
        total, start, end = max(((sum(weights[i:j]), i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0, 0, 0))
        return best(weights, low, start) + [(start, end, total)] + best(weights, end, high) if total > 0 else []

    rng = np.random.default_rng(3)
    for _ in range(60):
        weights = np.round(rng.normal(-0.2, 1, 14), 6)
        got = toxicity.maximal_segments(weights)
        assert [s[:2] for s in got] == [s[:2] for s in best(weights.tolist(), 0, 14)]


def test_only_one_batch_of_windows_is_laid_out_at_a_time(monkeypatch):
    net = language_id.train([b"made up words", b"andere worte hier"], ["a", "b"], rounds=2)
    texts = [b"some made up words " * (i % 90) for i in range(400)]
    alone, whole, seen = [net.documents([text])[0] for text in texts], net.batch, []
    monkeypatch.setattr(net, "batch", lambda part: seen.append(sum(map(len, part))) or whole(part))
    assert np.allclose(net.documents(texts), alone, atol=1e-6)
    assert len(seen) > 1 and max(seen) < 1.1 * language_id.SIDE_BY_SIDE * language_id.WINDOW
