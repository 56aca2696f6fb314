"""Near duplicates, components, top-k search and the web archive against brute force on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from homestat.llm.components import connected_components
from homestat.llm.near_duplicates import close_pairs, drop_near_duplicates, near_duplicate_groups
from homestat.llm.topk_search import CoverTree, top_k
from homestat.llm.web_archive import export_warc, read_archive, write_archive

DOCS = "doc_id long, text string, fingerprint string"


def groups_of(pairs, nodes):
    """Smallest member reachable from each node."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 3), (3, 9)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups_of(links, {n for link in links for n in link})


def test_no_links_make_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_pairs_equal_brute_force(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1, 1 << 63]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for s in seeds for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fingerprint long, node long")
    for distance in (1, 2, 3):
        want = {frozenset((i, j)) for i, a in enumerate(signed) for j, b in enumerate(signed[:i])
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance}
        assert {frozenset(r) for r in close_pairs(rows, distance).collect()} == want
        assert {frozenset(r) for r in close_pairs(rows, distance, share=2).collect()} == want  # cells in many parts


def test_fingerprints_and_groups(spark):
    words = [f"w{i}" for i in range(400)]
    near = " ".join(words[:399] + ["other"])
    rows = [(4, " ".join(words), None), (2, " ".join(words).upper(), None), (9, near, None), (7, "One two", None), (8, None, None),
            (6, " \n", None), (3, "ÉTÉ x y z t", None), (3, "ÉTÉ x y z t", None), (None, "lone words", None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == len(rows)

    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for doc_id, text, _ in rows:
        assert by_id[doc_id]["fingerprint"] % (1 << 64) == expected(text)
    assert by_id[4]["component_id"] == by_id[2]["component_id"] == 2
    assert by_id[8]["component_id"] == by_id[6]["component_id"] == 6
    assert by_id[None]["component_id"] is None
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    # The one text without an id is a group of its own.
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter({r["component_id"] for r in got})


def test_one_row_stays_of_every_group_whatever_its_ids(spark):
    rows = [(None, "no id at all", "a"), (None, "NO id at all", "b"), (None, "another text without one", "c"),
            (5, "first text of a shared id", "d"), (5, "something else entirely under it", "e"),
            (None, "found with and without", "f"), (8, "found with and without", "g"), (8, "found with and without", "h")]
    kept = [tuple(r) for r in drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    assert set(kept) <= set(rows)
    assert Counter((i, text.lower()) for i, text, _ in kept) == Counter(
        [(None, rows[0][1]), (None, rows[2][1]), (5, rows[3][1]), (5, rows[4][1]), (8, rows[6][1])])


def vector_rows(n, size, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    return [(int(i), [float(v) for v in np.float32(centres[i % 5] + 0.1 * rng.normal(size=size))]) for i in range(n)]


def test_top_k_equals_brute_force(spark):
    rows = vector_rows(600, 8, 3) + [(1000 + i, [0.5] * 8) for i in range(30)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k(vectors, F.col("vec_id") % 20 == 0, k=7).collect()}
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    want = {}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:7]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == want


def test_top_k_over_many_leaves_equals_brute_force(spark):
    rows = vector_rows(900, 6, 8)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = top_k(vectors, F.col("vec_id") % 9 == 0, k=5, data_block=20).collect()
    whole = np.array([np.floor(1024 * np.array(v)) for _, v in rows]).astype(int)
    want = {}
    for q in range(0, 900, 9):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want |= {(q, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == want and len(found) == len(want)


def test_top_k_with_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_k(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], schema)
    assert [tuple(r) for r in top_k(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2048 * 1024)]


def test_tree_descent_keeps_every_pair_that_can_matter():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(c, 1, (200, 3)) for c in rng.normal(0, 30, (12, 3))])
    tree = CoverTree.build(points, 40)
    leaf = tree.nearest(points, len(tree.centres))
    radius = np.full(len(tree.centres), -1.0)
    np.maximum.at(radius, leaf, np.linalg.norm(points - tree.centres[leaf], axis=1))
    scores = points @ points.T
    worst = np.full(len(tree.centres), np.inf)
    np.minimum.at(worst, leaf, np.sort(scores, axis=1)[:, -10])
    kept = {tuple(p) for p in tree.surviving(radius, worst)}
    needed = {(leaf[q], leaf[d]) for q in range(len(points)) for d in np.argsort(scores[q])[-10:]}
    assert needed <= kept
    assert len(kept) < len(tree.centres) ** 2 / 2


PAGES = "page_id long, url string, html string, payload string"


def test_archive_gives_the_pages_back(spark, tmp_dir):
    long = "<p>café\r\n\r\n</p>" * 100
    rows = [(1, "http://a/ b", long, ""), (5, None, long, ""), (3, "u", long, ""), (4, "v", "short", ""), (6, "w", "short", ""),
            (7, "x", None, ""), (8, "y", "", ""), (None, "z", "none", "")]
    write_archive(spark.createDataFrame(rows, PAGES), f"{tmp_dir}/archive")
    archive = read_archive(spark, f"{tmp_dir}/archive")
    got = {r["page_id"]: r for r in archive.collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        payload, row = (html or "").encode(), got[page_id]
        assert bytes(row["payload"]) == payload
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 3)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 5) if revisit else ("response", None))
        http = row["head"].split("\r\n\r\n", 1)[1]
        length = int(re.search(r"\r\nContent-Length: (\d+)", row["head"])[1])
        assert length == len(http.encode()) + (0 if revisit else len(payload))
    assert spark.read.parquet(f"{tmp_dir}/archive/payloads").count() == 4

    export_warc(archive.coalesce(1), f"{tmp_dir}/warc")
    raw = b"".join(gzip.decompress(open(p, "rb").read()) for p in __import__("glob").glob(f"{tmp_dir}/warc/*.gz"))
    records = 0
    while raw:
        heads, rest = raw.split(b"\r\n\r\n", 1)
        assert heads.startswith(b"WARC/1.1\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", heads)[1])
        assert rest[length:length + 4] == b"\r\n\r\n"
        raw, records = rest[length + 4:], records + 1
    assert records == len(rows)
