"""Exact top-k search by inner product with a cover tree over queries and data together.

The tree's centres come from a bounded sample; every vector joins its nearest leaf, and each node knows
the radius that covers its vectors.  No vector under a node can score more with any query under another
than the two centres and radii allow, so a pair of nodes is skipped once that bound is below the k-th
score that each query of the group has reached already.  What is left is scored exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.llm.learning import bounded_sample, saved
from homestat.sources.tables import read_table

DATA_BLOCK, QUERY_BLOCK, MAX_LEAVES = 4096, 512, 1024


@dataclass(frozen=True)
class CoverTree:
    """Centres in farthest-first order: the first 1, 4, 16, ... of them are the nodes of the levels."""

    centres: np.ndarray
    levels: list[int]

    @classmethod
    def build(cls, points: np.ndarray, leaves: int) -> CoverTree:
        chosen, away = [0], np.linalg.norm(points - points[:1], axis=1)
        while len(chosen) < min(leaves, len(points)) and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, np.linalg.norm(points - points[chosen[-1]], axis=1))
        levels = [1]
        while levels[-1] < len(chosen):
            levels.append(min(4 * levels[-1], len(chosen)))
        return cls(points[chosen], levels)

    def nearest(self, points: np.ndarray, among: int) -> np.ndarray:
        """The nearest of the first ``among`` centres to each point."""
        centres = self.centres[:among]
        return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)

    def surviving(self, radius: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Pairs (query leaf, data leaf) left by the dual-tree descent.

        ``radius`` covers each leaf's vectors (below 0: none) and ``worst`` is the least k-th score that the
        leaf's queries are sure of (infinite: no queries).
        """
        parents, spans = [], [(radius, worst)]
        for size in reversed(self.levels[:-1]):
            below = self.centres[:len(spans[0][0])]
            parent = self.nearest(below, size)
            reach = np.where(spans[0][0] >= 0, spans[0][0] + np.linalg.norm(below - self.centres[parent], axis=1), -1)
            up = np.full(size, -1.0), np.full(size, np.inf)
            np.maximum.at(up[0], parent, reach)
            np.minimum.at(up[1], parent, spans[0][1])
            parents.insert(0, parent)
            spans.insert(0, up)
        pairs = np.zeros((1, 2), np.int64)
        length = np.linalg.norm(self.centres, axis=1)
        for depth, (reach, least) in enumerate(spans):
            if depth:
                children = [np.flatnonzero(parents[depth - 1] == node) for node in range(self.levels[depth - 1])]
                pairs = np.concatenate([np.stack(np.meshgrid(children[q], children[d], indexing="ij"), -1).reshape(-1, 2)
                                        for q, d in pairs] or [pairs])
            q, d = pairs.T
            most = ((self.centres[q] * self.centres[d]).sum(axis=1) + reach[q] * length[d] + reach[d] * length[q]
                    + reach[q] * reach[d])
            # The margin covers rounding in the bound itself; scores are whole numbers.
            pairs = pairs[(reach[q] >= 0) & (reach[d] >= 0) & (least[q] < np.inf)
                          & (most + 1 + 1e-9 * np.abs(most) >= least[q])]
        return pairs


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Columns vec_id and ``x``, floor(scale * component); vectors with null or non-finite components are left out."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return vectors.where(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("x"))


def matrix(rows, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; short vectors end in zeros."""
    out = np.zeros((len(rows), width))
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        few = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return few[np.lexsort((ids[few], -scores[few]))[:k]]
    return np.lexsort((ids, -scores))


def blocks(rows: DataFrame, group: Column, size: int, counts: dict[int, int]) -> DataFrame:
    """Rows of a group dealt into blocks of about ``size``: columns group, ids and xs."""
    parts = F.create_map(*(F.lit(v) for g, n in counts.items() for v in (g, -(-n // size)))) if counts else F.lit(None)
    dealt = rows.withColumn("group", group)
    salt = F.pmod(F.xxhash64("vec_id"), F.coalesce(parts[F.col("group")], F.lit(1))).alias("salt") if counts else F.lit(0).alias("salt")
    return (dealt.select("group", salt, F.struct("vec_id", "x").alias("row")).groupBy("group", "salt")
            .agg(F.collect_list("row").alias("rows")).select("group", F.col("rows.vec_id").alias("ids"), F.col("rows.x").alias("xs")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          data_block: int = DATA_BLOCK) -> DataFrame:
    """The k highest inner products of every query with all other vectors: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vec_id``.  Ties go to the smaller vec_id.  Repeated rows of a vec_id
    count as one vector.  Vectors of different lengths are compared as if the shorter ended in zeros.
    The tree gets one leaf for every ``data_block`` vectors, and they are scored in blocks of about that size.
    """
    data = saved(whole_vectors(vectors, scale).dropDuplicates(["vec_id"]).withColumn("query", is_query), "vectors")
    width, count = data.agg(F.max(F.size("x")), F.count("*")).first()
    result = "query_id long, vec_id long, score long"
    if not count:
        return data.sparkSession.createDataFrame([], result).selectExpr("query_id", "1 AS rank", "vec_id", "score")
    sample = bounded_sample(data, "vec_id", 4 * MAX_LEAVES).orderBy("vec_id").toPandas()
    known, ids = matrix(sample["x"], width), sample["vec_id"].to_numpy()
    tree = CoverTree.build(known if len(known) else np.zeros((1, width)), min(MAX_LEAVES, -(-count // data_block)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = matrix(batch["x"], width)
            leaf = tree.nearest(points, len(tree.centres))
            batch["leaf"], batch["away"] = leaf, np.linalg.norm(points - tree.centres[leaf], axis=1)
            batch["sure"] = np.nan
            asks = np.flatnonzero(batch["query"])
            for at in asks:
                scores = (known @ points[at])[ids != batch["vec_id"].iat[at]]
                batch.loc[batch.index[at], "sure"] = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            yield batch

    placed = saved(data.mapInPandas(place, "vec_id long, x array<long>, query boolean, leaf long, away double, sure double"), "placed-vectors")
    nodes = placed.groupBy("leaf").agg(F.count("*").alias("n"), F.count_if("query").alias("queries"), F.max("away").alias("away"),
                                       F.min(F.when(F.col("query"), F.col("sure"))).alias("worst")).toPandas().set_index("leaf")
    nodes = nodes.reindex(range(len(tree.centres)))
    pairs = tree.surviving(nodes["away"].fillna(-1).to_numpy(float) * (1 + 1e-9), nodes["worst"].fillna(np.inf).to_numpy(float))

    # Few queries to a leaf share a block with those of the next leaves, so data moves less often.
    queries = nodes["queries"].fillna(0).astype(int)
    shared = (queries.cumsum() - queries) // QUERY_BLOCK
    of_leaf = F.element_at(F.array(*map(F.lit, shared.tolist())), (F.col("leaf") + 1).cast("int")).cast("long")
    wanted = pd.DataFrame({"group": shared.to_numpy()[pairs[:, 0]], "leaf": pairs[:, 1]}, dtype="int64").drop_duplicates()
    asked = blocks(placed.where("query"), of_leaf, QUERY_BLOCK, queries.groupby(shared).sum().to_dict())
    stored = blocks(placed, F.col("leaf"), data_block, {leaf: int(n) for leaf, n in nodes["n"].dropna().items()})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_ids, query_xs, vec_ids, xs in batch.itertuples(index=False):
                scores = matrix(query_xs, width) @ matrix(xs, width).T
                for query_id, row in zip(query_ids, scores):
                    others = np.flatnonzero(vec_ids != query_id)
                    top = others[best(row[others], vec_ids[others], k)]
                    yield pd.DataFrame({"query_id": query_id, "vec_id": vec_ids[top], "score": row[top].astype(np.int64)})

    tasks = (asked.select("group", F.col("ids").alias("query_ids"), F.col("xs").alias("query_xs"))
             .join(data.sparkSession.createDataFrame(wanted, "group long, leaf long"), "group")
             .join(stored.withColumnRenamed("group", "leaf"), "leaf").select("query_ids", "query_xs", "ids", "xs"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tasks.mapInPandas(score, result).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
