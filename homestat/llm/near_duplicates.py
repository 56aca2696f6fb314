"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The Manhattan distance of two
such vectors never exceeds the fingerprints' bit distance, so it is a safe first test.  It also makes a
grid join possible: with the segments in g groups, vectors within distance d agree wholly in at least
g - d groups, so close vectors share a cell in one of the grids that leave d groups out.  Pairs from a
cell are then verified on the fingerprints themselves.

Counts are kept in unary (00, 01, 11), which makes the Manhattan distance a bit count as well.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.components import connected_components
from homestat.llm.learning import saved
from homestat.sources.tables import read_table

LOW_BITS = 0x5555555555555555
# Fingerprints of one cell that another one is compared with in one task.
SHARE = 10_000


def simhash(raw: bytes, shingle_words: int) -> int:
    """Fingerprint of a text: the bits set in over half of its shingles' hashes; 0 without words."""
    words = raw.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    total = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each text as a signed long; ASCII case is ignored and null counts as empty."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(raw or b"", shingle_words) for raw in texts.to_pylist()], pa.int64())

    return hashed(text.cast("binary"))


def unary_counts(value: Column) -> Column:
    """Bit counts of the two-bit segments, each in unary."""
    low, high = value.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grids(max_distance: int, groups: int) -> list[int]:
    """One mask per grid: the bits of all groups of segments but ``max_distance``."""
    edges = [2 * round(32 * i / groups) for i in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(masks, groups - max_distance)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def close_pairs(prints: DataFrame, max_distance: int, groups: int = 6, share: int = SHARE) -> DataFrame:
    """Pairs (a, b) of the ``node`` values whose distinct ``fingerprint`` values differ in at most ``max_distance`` bits.

    Only true links leave the join, at most a few thousand for each fingerprint however alike the texts are.
    Cells of more than ``share`` fingerprints are split: each fingerprint lies in one part and is compared with all parts.
    """
    counts = unary_counts(F.col("fingerprint"))
    cells = F.array(*(F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(signed(m))).alias("cell"))
                      for i, m in enumerate(grids(max_distance, groups))))
    placed = prints.select("fingerprint", "node", F.explode(cells).alias("at")).select("at.*", "fingerprint", "node")
    large = (placed.groupBy("grid", "cell").agg(F.ceil(F.count("*") / share).alias("parts")).where("parts > 1"))
    sized = placed.join(large, ["grid", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = sized.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("l")
    right = sized.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts"))).alias("r")
    mine, other = F.col("l.fingerprint"), F.col("r.fingerprint")
    near = ((F.col("l.grid") == F.col("r.grid")) & (F.col("l.cell") == F.col("r.cell")) & (F.col("l.part") == F.col("r.part"))
            & (mine < other)
            & (F.bit_count(unary_counts(mine).bitwiseXOR(unary_counts(other))) <= max_distance)
            & (F.bit_count(mine.bitwiseXOR(other)) <= max_distance))
    return left.join(right, near).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Columns doc_id, ``fingerprint`` (long) and ``component_id``, the smallest doc_id reachable over close fingerprints.

    Equal fingerprints are compared once, whatever the number of their documents.  One row per input row;
    null texts count as empty, and all texts without words belong together.  A fingerprint whose documents
    all lack an id has no component.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(close_pairs(nodes.where("node is not null"), max_distance))
    found = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each group, that with the smallest doc_id, with its columns as they are.

    Rows are told apart by doc_id and text together, so ids may be missing or shared by different texts.
    A row without a doc_id stays only where its whole group has none.
    """
    key = F.xxhash64("doc_id", "text")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key"))
    prints = saved(docs.select(row.alias("row"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("row").alias("row")), "distinct-fingerprints")
    links = connected_components(close_pairs(nodes.select("fingerprint", F.col("fingerprint").alias("node")), max_distance))
    first = (nodes.join(links, F.col("fingerprint") == F.col("node"), "left")
             .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("row").alias("row")).select("row.key"))
    return (docs.select(key.alias("key"), "doc_id", F.struct("*").alias("doc")).join(first, "key", "left_semi")
            .dropDuplicates(["key", "doc_id"]).select("doc.*"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
