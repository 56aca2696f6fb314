"""Near duplicates by MinHash: documents whose sets of word shingles overlap almost wholly.

Sets are sketched by fast similarity sketching.  In each round every shingle is hashed to one bin and to a value in
it, and a bin keeps the least value of the first round that reaches it; later rounds give one bin each to all
shingles, so no bin stays empty.  Two sketches agree in a bin with a chance equal to the sets' similarity, about
as concentrated as with independent hashes, but large sets need one round only.

Bands of bins then lead to candidates, and every link is confirmed on the full sets.  A pair at the least
similarity shares no band in fewer than 1 of 10 million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.components import connected_components
from homestat.sources.files import saved
from homestat.sources.tables import read_table

BINS, BAND = 128, 4
EMPTY, LOW = np.uint64(2 ** 64 - 1), np.uint64(2 ** 32 - 1)
SEEDS = np.random.default_rng(11).integers(1, 2 ** 63, 2 * BINS, dtype=np.uint64)
WORD_SEEDS = np.random.default_rng(12).integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)
# A bucket's sets are compared in parts of about so many sets and shingles.
PART_SETS, PART_SHINGLES = 1024, 1_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly: multiply and fold the high bits down, twice."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_set(raw: bytes, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text with fewer words is one shingle, without words it has none."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, raw.lower().split()), np.uint64)
    width = min(words, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    return np.unique(mixed(sum(hashes[i:i + count] * WORD_SEEDS[i] for i in range(width))))


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The least (round, value) of every bin. Rounds are done several at a time; those past the last bin filled change nothing."""
    out, done = np.full(bins, EMPTY), 0
    while done < 2 * bins and out.max() == EMPTY:
        end = min(2 * bins, done + 1 + 8 * bins // len(shingles))  # mostly enough to fill all bins
        rounds = np.arange(done, end, dtype=np.uint64)[:, None]
        found = mixed(shingles ^ SEEDS[done:end, None])
        at = (found >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        if end > bins:
            at = np.where(rounds < bins, at, rounds - np.uint64(bins))
        values = (rounds << np.uint64(32)) | (found & LOW)
        np.minimum.at(out, at.ravel().view(np.int64), values.ravel())
        done = end
    return out


def named_set(raw: bytes | None, words: int) -> tuple[np.ndarray, bytes | None]:
    """A text's shingle set and a digest that names it."""
    shingles = shingle_set(raw or b"", words)
    return shingles, xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def sketched(text: Column, words: int) -> Column:
    """Struct of the size and name of a text's shingle set and the bands of its sketch."""
    @F.arrow_udf("n_shingles long, set binary, bands array<long>")
    def work(texts: pa.Array) -> pa.Array:
        sizes, names, bands = [], [], []
        for raw in texts.to_pylist():
            shingles, name = named_set(raw, words)
            bins = sketch(shingles) if name else np.zeros(0, np.uint64)
            band = mixed(sum(bins[i::BAND] * WORD_SEEDS[i] for i in range(BAND)) + SEEDS[:len(bins) // BAND])
            sizes.append(len(shingles)), names.append(name), bands.append(band.view(np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                          ["n_shingles", "set", "bands"])

    return work(text.cast("binary"))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links lead to, over pairs whose common part is ``percent`` of their union or more.

    Only hashes that several sets have count towards common parts; they are compared some thousand at a time.
    """
    sizes, first = np.array([len(s) for s in sets]), np.arange(len(sets))
    _, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[where]
    row, column = np.repeat(first, sizes)[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column, common = row[order], column[order], np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, True)
    while True:
        least = np.where(near, first, len(sets)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def bucket_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar enough within each group of ``members`` (key, part, node, set, text).

    Texts are shorter than the hashes of their shingles, which are made here.  A text that is not of the ``set`` named
    beside it was found by mistake, and is left out.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, names, sets, out = None, [], [], []

        def settle() -> None:
            if len(sets) > 1:
                out.extend((names[i], names[to]) for i, to in enumerate(linked(sets, percent)) if i != to)

        for batch in batches:
            for key, part, name, wanted, text in batch.itertuples(index=False):
                if (key, part) != now:
                    settle()
                    now, names, sets = (key, part), [], []
                shingles, found = named_set(text, words)
                if found == wanted:
                    names.append(name)
                    sets.append(shingles)
            yield pd.DataFrame(out, columns=["a", "b"])
            out.clear()
        settle()
        yield pd.DataFrame(out, columns=["a", "b"])

    group = ["key", "part"]
    return (members.select(*group, "node", "set", F.col("text").cast("binary")).repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(compare, "a long, b long"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Columns doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable over similar shingle sets.

    Sets are similar if their common part is at least ``percent`` per cent of their union.  ASCII case is ignored, a
    text with fewer than ``words`` words is one shingle, and one without words, or null, belongs to no other.  One row
    per input row, which may share doc_ids; rows without one take part, and a group of such rows alone has no id.

    Equal sets are compared once, and so are bands with the same members.  A bucket of many sets is dealt to tasks in
    parts, every two of which meet once, so memory is bounded and no pair is left out; its work grows with the square
    of the different sets in it.
    """
    # Texts are found again by a hash; the full sets of candidates are then made anew, which is less than keeping or moving them.
    source = F.xxhash64("text").alias("source")
    found = saved(docs.select("doc_id", source, sketched(F.col("text"), words).alias("found")).select("doc_id", "source", "found.*"), "sketches")
    sets = found.where("set is not null").groupBy("set").agg(F.min("source").alias("source"), F.min("n_shingles").alias("n"), F.min("bands").alias("bands"))
    sets = saved(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    # Dealt by key once, for counting the buckets and for choosing from them.
    placed = sets.select("node", "n", F.explode("bands").alias("key")).repartition("key")
    parts = F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("n") / PART_SHINGLES))
    buckets = placed.groupBy("key").agg(F.count("*").alias("held"), F.bit_xor(F.xxhash64("node")).alias("members"), F.min("node").alias("first"),
                                        parts.alias("parts")).where("held > 1")
    buckets = buckets.groupBy("held", "members", "first").agg(F.min("key").alias("key"), F.min("parts").alias("parts"))
    mine = F.pmod(F.xxhash64("node", F.lit("part")), F.col("parts"))
    # Parts i < j meet in the group i * parts + j; a bucket of one part is a group by itself.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != mine) | (F.col("parts") == 1))
    groups = F.transform(others, lambda other: F.least(other, mine) * F.col("parts") + F.greatest(other, mine))
    members = placed.join(buckets, "key").groupBy("node").agg(F.collect_list(F.struct("key", groups.alias("parts"))).alias("groups"))
    wanted = saved(sets.select("node", "set", "source").join(members, "node"), "candidates")
    # Only candidates' texts are moved, once: dealt by their hash, for dropping copies and for meeting their set's name.
    texts = (docs.select(source, "text").join(wanted.select("source"), "source", "left_semi").repartition("source").distinct()
             .join(wanted, "source"))
    placed_texts = texts.select("node", "set", "text", F.explode("groups").alias("group")).select(
        "node", "set", "text", "group.key", F.explode("group.parts").alias("part"))
    links = connected_components(bucket_links(placed_texts, words, percent))
    groups = sets.select("set", "node").join(links, "node", "left").select("set", F.coalesce("component", "node").alias("group"))
    named = found.select("doc_id", "n_shingles", "set").join(groups, "set", "left")
    first = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document by its 4-word shingles, and whether the document is the one to keep."""
    groups = similar_groups(read_table(spark, base_dir, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
