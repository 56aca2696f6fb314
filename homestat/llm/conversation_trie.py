"""Prefix trie of conversations: which openings they share, and how much text sharing them saves.

Built as a burst trie.  A container holds all conversations that begin with the same turns.  While one holds too
many, it bursts: it becomes a head of the trie, and its conversations move on to one container for each next turn.
The containers left are sorted and swept once each, side by side, which gives the nodes below the heads; the
heads themselves are put together from their containers' totals.

Equal conversations are one entry throughout, so no number of copies makes a container burst or a task slow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.sources.files import saved

# A turn's id: a digest of its role and text, then the number of the text's bytes.
DIGEST, ID = 16, 20
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
SWEPT = f"{NODE}, heads array<string>"
NO_ENDS = hashlib.sha256().hexdigest()


def turn_id(role: Column, text: Column) -> Column:
    """Id of a turn as hexadecimal text. Null roles and texts count as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    named = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(named, 1, 2 * DIGEST), F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * (ID - DIGEST), "0"))


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Columns conv_id and ``turns``, the ids of its turns in order as one binary value."""
    named = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id")).alias("turn"))
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(named.schema["turn"].dataType)))
    ids = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["id"])
    return named.groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("turns"))


def with_ends(convs: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns: its smallest conv_id, number of conversations and the digest of their ids.

    Only ids and digests are sorted, and each group is read as a stream, so many equal conversations need no memory.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, first, n, digest, done = None, 0, 0, None, []
        for batch in batches:
            for whole, conv_id in zip(batch["whole"], batch["conv_id"]):
                if whole == now:
                    digest.update(b",%d" % conv_id)
                    n += 1
                    continue
                if n:
                    done.append((first, n, digest.hexdigest()))
                now, first, n, digest = whole, conv_id, 1, hashlib.sha256(b"%d" % conv_id)
            yield pd.DataFrame(done, columns=columns)
            done = []
        yield pd.DataFrame([(first, n, digest.hexdigest())] if n else [], columns=columns)

    columns = ["conv_id", "ends", "ends_sha256"]
    named = convs.select(F.sha2("turns", 256).alias("whole"), "conv_id")
    ends = (named.repartition("whole").sortWithinPartitions("whole", "conv_id")
            .mapInPandas(digests, "conv_id long, ends long, ends_sha256 string"))
    return convs.join(ends, "conv_id")


def burst(entries: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Entries in containers of at most ``most``, and those that end at a head.

    ``place`` names an entry's container: a digest of the turns that all of the container share, then the size of the
    last one.  ``depth`` is their number, and ``heads`` lists the heads above it, the root first.  Takes as many passes as there are turns that
    more than ``most`` different conversations have in common; a pass moves only what still has to move.
    """
    held = entries.select("*", F.lit(0).alias("depth"), F.lit("").alias("place"), F.array().cast("array<string>").alias("heads"))
    settled, resting = [], []
    while True:
        full = held.groupBy("place").count().where(F.col("count") > most).select("place")  # at most rows / most of them
        full = saved(full, "full-containers")
        if full.isEmpty():
            settled.append(held)
            break
        settled.append(held.join(full, "place", "left_anti"))
        above = F.concat("heads", F.array("place"))
        moving = held.join(full, "place", "left_semi").withColumn("heads", above)
        ended = F.length("turns") == ID * F.col("depth")
        resting.append(moving.where(ended))
        turn = F.hex(F.substring(F.col("turns"), ID * F.col("depth") + 1, F.lit(ID)))
        below = F.concat(F.sha2(F.concat("place", turn), 256), F.right(turn, F.lit(2 * (ID - DIGEST))))
        held = saved(moving.where(~ended).select(*entries.columns, (F.col("depth") + 1).alias("depth"), below.alias("place"), "heads"),
                     "containers")
    return reduce(DataFrame.unionByName, settled), reduce(DataFrame.unionByName, resting) if resting else None


class Node:
    """An open node of the sweep: what is known of the conversations that begin with its turns."""

    __slots__ = ("size", "first", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, size: int):
        self.size, self.first, self.convs, self.children, self.leaves, self.saved = size, None, 0, 0, 0, 0
        self.ends, self.waiting = NO_ENDS, []

    def add(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(first, self.first)
        self.convs += convs

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.size

    def adopt(self, child: Node) -> None:
        """Take in a closed child, whose row waits until this node's smallest conv_id is known."""
        self.add(child.first, child.convs)
        self.children, self.leaves, self.saved = self.children + 1, self.leaves + child.leaves, self.saved + child.saved
        self.waiting.append(child)

    def row(self, depth: int, parent: int | None, heads=None) -> tuple:
        return self.first, depth, parent, self.convs, self.children, self.leaves, self.saved, self.ends, heads


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the containers in ``batches``, sorted by place and turns. Only a container's top node has ``heads``.

    Holds one path of the trie, and the closed children of the nodes on it.
    """
    path, place, top, heads, turns, out = [], None, 0, None, b"", []

    def close(keep: int) -> None:
        """Close all open nodes but the first ``keep``."""
        while len(path) > keep:
            node = path.pop()
            node.close()
            depth = top + len(path)
            out.extend(child.row(depth + 1, node.first) for child in node.waiting)
            node.waiting = []
            if path:
                path[-1].adopt(node)
            else:
                out.append(node.row(depth, None, heads))

    def rows() -> pd.DataFrame:
        columns = [field.split()[0] for field in SWEPT.split(", ")]
        return pd.DataFrame(out, columns=columns).astype({"parent_conv_id": "Int64"})

    for batch in batches:
        for entry in batch.itertuples(index=False):
            if entry.place != place:
                close(0)
                place, top, heads, turns = entry.place, entry.depth, entry.heads, b""
            shared = top
            while shared < top + len(path) - 1 and turns[ID * shared:ID * (shared + 1)] == entry.turns[ID * shared:ID * (shared + 1)]:
                shared += 1
            close(shared - top + 1)
            turns = entry.turns
            for depth in range(top + len(path), len(turns) // ID + 1):
                path.append(Node(int.from_bytes(turns[ID * depth - ID + DIGEST:ID * depth], "big")))
            path[-1].add(entry.conv_id, entry.ends)
            path[-1].ends = entry.ends_sha256
        yield rows()
        out.clear()
    close(0)
    yield rows()


def head_nodes(tops: DataFrame, resting: DataFrame) -> DataFrame:
    """Nodes of the containers that burst, from the top nodes of the containers below and what ended at a head itself."""
    own = F.col("depth") == F.size("heads") - 1  # of all heads above an entry, the one right above it
    parts = tops.select("conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(1).alias("n_children"),
                        F.lit(None).cast("string").alias("ends_sha256"), "heads", F.posexplode("heads").alias("depth", "place")).union(
        resting.select("conv_id", "ends", F.lit(0), F.lit(0), F.lit(0), "ends_sha256", "heads", F.posexplode("heads")))
    heads = saved(parts.groupBy("place", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.sum(F.when(own, F.col("n_children")).otherwise(0)).alias("n_children"),
        F.max(F.when(own, F.col("ends_sha256"))).alias("ends_sha256"),
        F.min(F.slice("heads", 1, F.col("depth"))).alias("above")), "heads")
    size = F.conv(F.right("place", F.lit(2 * (ID - DIGEST))), 16, 10).cast("long")
    shared = (F.col("n_convs") - 1) * F.coalesce(size, F.lit(0))
    within = (heads.select(shared.alias("shared"), F.explode(F.concat("above", F.array("place"))).alias("place"))
              .groupBy("place").agg(F.sum("shared").alias("shared")))
    parent = F.element_at("above", -1)
    children = heads.where("depth > 0").groupBy(parent.alias("place")).agg(F.count("*").alias("heads"))
    return heads.join(within, "place").join(children, "place", "left").select(
        "place", F.when(F.col("depth") > 0, parent).alias("parent"), "conv_id", "depth", "n_convs",
        (F.col("n_children") + F.coalesce("heads", F.lit(0))).alias("n_children"), "n_leaves",
        (F.col("below") + F.col("shared")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = 10_000) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    ``conv_id`` is the smallest of the conversations that begin so and, with ``depth``, names the node;
    ``parent_conv_id`` does so for the opening one turn shorter.  ``n_convs`` conversations begin so, ``n_children``
    openings are one turn longer, ``n_leaves`` conversations below differ and are not continued by others.
    ``saved_tokens`` are the bytes of text not repeated when this opening and all that continue it are stored once,
    and ``ends_sha256`` is the digest of the ids of the conversations that end here, ascending and joined by commas.

    Turns are ordered by turn, null first; turns with equal numbers go by a digest of role and text.  Repeated rows are
    turns of their own.  Null roles and texts count as empty, rows without a conv_id are left out.  ``conversations``
    may name further conv_ids, without turns.  No conversations give no rows.

    A container bursts when it holds more than ``most`` different conversations.  A conversation's turn ids, 20 bytes
    each, lie in one row.
    """
    entries = saved(with_ends(saved(sequences(turns, conversations), "sequences")), "entries")
    settled, resting = burst(entries, most)
    columns = ["place", "turns", "conv_id", "ends", "ends_sha256", "depth", "heads"]
    swept = saved(settled.select(*columns).repartition("place").sortWithinPartitions("place", "turns").mapInPandas(sweep, SWEPT), "nodes")
    names = [field.split()[0] for field in NODE.split(", ")]
    if resting is None:
        return swept.select(*names)
    tops = swept.where("heads is not null")
    heads = saved(head_nodes(tops, resting), "head-nodes")
    firsts = heads.select(F.col("place").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = tops.withColumn("parent", F.element_at("heads", -1)).drop("parent_conv_id")
    return reduce(DataFrame.union, [swept.where("heads is null").select(*names), below.join(firsts, "parent").select(*names),
                                    heads.join(firsts, "parent", "left").select(*names)])
