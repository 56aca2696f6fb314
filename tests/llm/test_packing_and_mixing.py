"""Packing and mixing on small made-up documents."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homestat.llm.mixing import mix_sources, with_copies
from homestat.llm.packing import WordEncoder, hilbert_place, pack

DOCS = "doc_id long, text string, source string, plan string"


def test_hilbert_curve_visits_neighbours_in_turn():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        place = hilbert_place((cells + 0.5) / (1 << bits), bits)
        assert sorted(place) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_every_token_lies_in_one_piece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, world! <|endoftext|> it's 12 o'clock", None, "", "naïve café bar " * 900, " \n ", "same", "same"]
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)] + [(5, "same", None, "x")], DOCS)
    pieces = pack(rows, path, size=256, tokens_per_task=4000).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        got = np.concatenate([np.frombuffer(i, "<u4") for i in own["ids"]]).tolist()
        assert got == want * (2 if doc_id == 5 else 1)
        assert set(own["doc_tokens"]) == {len(want)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        total = int(sequence["length"].sum())
        assert total <= 256 and total & (total - 1) == 0


def test_words_are_encoded_once_in_any_case_and_before_any_punctuation():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer, met = WordEncoder(path, 2), Tokenizer.from_file(path), []
    encode = encoder.encoded_words
    encoder.encoded_words = lambda words: met.extend(words) or encode(words)
    # Made-up texts: accents that combine with small letters only, special tokens, quotes and odd blanks.
    texts = ["Stone, stone. STONE stone", "stone... Stone,", "J\u030c x J\u030c.", "<|endoftext|> a<|ENDOFTEXT|> hi<|endoftext|>", "x|> y>. z.>",
             "dogs' it's IT'S. we'll, 'S 's, 'tis", "b\u2260 \u00e9, caf\u00e9. \u201da\u201d,", "a\x01, \x01. b\x1c. c,\x85 d.\u3000e"]
    for text in texts:
        (ids,) = encoder.encode([text.encode()])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        if text.startswith("stone"):
            assert sorted(met) == [b",", b".", b"...", b"stone"]


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(1, 60)), [None, "a", "b", "c", "d"][i % 5], "x") for i in range(1500)]
    rows += [(9000, None, "a", "x"), (9001, " ", "only blank", "x"), (3, "w w", "b", "x"), (3, "w w", "b", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = with_copies(docs).selectExpr("doc.*", "mix.*").toPandas().fillna({"source": "null comes last"})
    again = with_copies(docs.repartition(5)).selectExpr("doc.doc_id", "mix.copies").toPandas()
    assert sorted(zip(found["doc_id"], found["copies"])) == sorted(zip(again["doc_id"], again["copies"]))
    assert len(found) == len(rows) and found["copies"].between(0, 2).all()
    size = {s: int(g["size"].sum()) for s, g in found.groupby("source")}
    weights = dict(zip(["a", "b", "c", "d", "only blank", "null comes last"], [5, 2, 1, 5, 2, 1]))
    # Raise the common level until the limits of twice each size let 1.5 times all words through.
    level = next(v for v in np.arange(0, 1e6, 0.5) if sum(
        min(2 * n, v * weights[s]) for s, n in size.items()) >= 1.5 * sum(size.values()))
    for source, group in found.groupby("source"):
        target = min(2 * size[source], level * weights[source])
        assert abs(group["target"].iloc[0] - target) <= 6
        assert abs((group["size"] * group["copies"]).sum() - target) <= 60
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == found["copies"].sum()


def test_long_documents_leave_no_gap(spark):
    """Made-up sources of 60 one- to nine-word documents and one that holds 40% of the words."""
    rng = np.random.default_rng(5)
    rows = []
    for source in range(60):
        sizes = rng.integers(1, 10, 60).tolist()
        rows += [(len(rows) + i, "w " * n, f"{source:02}", "x") for i, n in enumerate([*sizes, sum(sizes) * 2 // 3])]
    docs = spark.createDataFrame(rows, DOCS)
    for share in (0.3, 1.5):
        found = with_copies(docs, weights=(1,), share=share).selectExpr("doc.source", "mix.*").toPandas()
        found["taken"] = found["size"] * found["copies"]
        by_source = found.groupby("source").agg({"taken": "sum", "target": "first"})
        assert (by_source["taken"] - by_source["target"]).abs().max() <= 9


def test_nothing_to_mix_or_pack(spark):
    none = spark.createDataFrame([], DOCS)
    assert mix_sources(none).count() == 0
    assert pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_long_documents_are_sampled_more_often(spark):
    """Inclusion rates over some seeds: they rise with length as the formula says, for documents of 100 and 900 words."""
    docs = spark.createDataFrame([(i, "word " * (100 if i % 2 else 900), "a") for i in range(1000)], "doc_id long, text string, source string")
    rates = {100: [], 900: []}
    for seed in range(6):
        for row in with_copies(docs, share=1.3, seed=seed).groupBy("mix.size").agg(F.avg(F.col("mix.copies") - 1).alias("rate")).collect():
            rates[row["size"]].append(row["rate"])
    # 0.3 of the words are sampled. Lengths speak for inclusion by 170 and 658 of 1,024, and by 609.2 in the mean of all words.
    assert abs(sum(rates[100]) / 6 - 0.3 * (1 + (170 - 609.2) / 1024)) < 0.03
    assert abs(sum(rates[900]) / 6 - 0.3 * (1 + (658 - 609.2) / 1024)) < 0.03


def test_words_are_counted_once_per_text(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d e", "y")], "doc_id long, text string, source string")
    plan = with_copies(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") + plan.count("regexp_count") == 1
