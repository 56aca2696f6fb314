"""Chat formatting: repair the order of roles at minimum cost, then render the conversation.

A legal conversation may open with a system turn and then alternates user and assistant, ending with the
assistant.  Dynamic programming over that automaton finds the cheapest repair: keep a turn, merge it with
the one before, give it another role, or insert an empty turn.  Costs of consecutive stretches combine, so
a conversation of any length is worked on in parts that several tasks share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.learning import saved
from homestat.sources.tables import read_table

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("start", "system", "user", "assistant")
MERGE, INSERT, RELABEL, NEVER = 1.0, 2.0, 3.0, np.inf
# Cost of going from the last turn's role (row) to the next turn's (column).
MOVES = np.array([[NEVER, 0, 0, INSERT],       # the conversation opens; an empty user turn may come first
                  [NEVER, MERGE, 0, INSERT],
                  [NEVER, NEVER, MERGE, 0],
                  [NEVER, NEVER, 0, MERGE]])
# Cost of ending after each role: what is missing up to an assistant turn is inserted empty.
ENDS = np.array([NEVER, 2 * INSERT, INSERT, 0])


@lru_cache(maxsize=100_000)
def stretch(labels: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest repairs of consecutive turns: ``costs[entry, exit]`` and ``steps[turn, entry, exit]``.

    ``labels`` are the turns' roles (0: unknown), entry is the role before them, and a step is
    4 * the role before a turn + the role the turn gets.
    """
    costs = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    back = np.zeros((len(labels), 4, 4), np.int8)
    for at, label in enumerate(labels):
        through = costs[:, :, None] + (MOVES + RELABEL * (np.arange(4) != label))[None]
        back[at], costs = through.argmin(axis=1), through.min(axis=1)
    steps = np.zeros_like(back)
    entry, role = np.indices((4, 4))
    for at in range(len(labels) - 1, -1, -1):
        before = back[at][entry, role]
        steps[at], role = 4 * before + role, before
    return costs, steps


def label_of(role: str | None) -> int:
    return ROLES.index(role) if role in ROLES[1:] else 0


def choose_steps(turns: DataFrame) -> DataFrame:
    """Sort all turns and add ``step``, the chosen repair, and ``last``, whether the conversation ends there.

    Conversations that lie within one batch are settled at once.  The first and last of a batch may go on
    elsewhere: their steps are kept for every entry and exit until the parts' costs have been put together.
    """
    keys = ["conv_id", "turn", "role", "text"]
    schema = "conv_id long, turn long, role string, text string, position long, step int, last boolean, part long, steps binary, costs array<double>"

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, n = batch["conv_id"].fillna(-1).to_numpy(np.int64), len(batch)
            known = batch["conv_id"].notna().to_numpy()
            starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (known[1:] != known[:-1])])[:n]
            labels = list(map(label_of, batch["role"]))
            out = {"step": [None] * n, "last": [False] * n, "part": [None] * n, "steps": [None] * n, "costs": [None] * n}
            for start, end in zip(starts, [*starts[1:], n]):
                costs, steps = stretch(tuple(labels[start:end]))
                out["last"][end - 1] = True
                if start and end < n:
                    out["step"][start:end] = steps[:, START, int((costs[START] + ENDS).argmin())].tolist()
                else:
                    out["part"][start:end] = [position + int(start)] * (end - start)
                    out["steps"][start:end] = [s.tobytes() for s in steps]
                    out["costs"][start] = costs.ravel().tolist()
            yield batch.assign(position=position + np.arange(n), step=pd.array(out.pop("step"), "Int32"),
                               part=pd.array(out.pop("part"), "Int64"), **out)
            position += n

    ordered = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = saved(ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        F.col("conv_id"), "turn", "role", "text").mapInPandas(work, schema), "turns")

    def put_together(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        costs = [np.array(c).reshape(4, 4) for c in parts["costs"]]
        reached, back = np.array([0, NEVER, NEVER, NEVER]), []
        for cost in costs:
            through = reached[:, None] + cost
            back.append(through.argmin(axis=0))
            reached = through.min(axis=0)
        at, ways = int((reached + ENDS).argmin()), []
        for before in reversed(back):
            ways.append(4 * int(before[at]) + at)
            at = int(before[at])
        return pd.DataFrame({"part": parts["part"], "way": ways[::-1], "ends": [False] * (len(parts) - 1) + [True]})

    open_parts = ordered.where("part IS NOT NULL")
    ways = (open_parts.where("costs IS NOT NULL").select("conv_id", "part", "costs").groupBy("conv_id")
            .applyInPandas(put_together, "part long, way int, ends boolean"))
    chosen = F.conv(F.hex(F.substring("steps", F.col("way") + 1, F.lit(1))), 16, 10).cast("int")
    columns = ["conv_id", "turn", "role", "text", "position"]
    settled = open_parts.join(ways, "part").select(*columns, chosen.alias("step"), (F.col("last") & F.col("ends")).alias("last"))
    return ordered.where("part IS NULL").select(*columns, "step", "last").union(settled)


def head(role: Column | str) -> Column:
    return F.concat(F.lit("<|"), F.lit(role) if isinstance(role, str) else role, F.lit("|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repaired and rendered turns: conv_id, turn, role, new_role, repair, rendered and position.

    Joined in order of ``position``, a conversation's ``rendered`` texts are its training text.  ``repair``
    is keep, merge, relabel or insert (an empty turn before this one), or two of them.  Turns are ordered by
    turn, then role and text; repeated rows are turns of their own.  Null texts are empty, unknown or null
    roles get the cheapest role, and turns without a conv_id make up one conversation.
    """
    before, now = F.floor(F.col("step") / 4), F.col("step") % 4
    names = F.array(*map(F.lit, ROLES))
    new_role = F.element_at(names, (now + 1).cast("int"))
    merged = before == now
    inserted = (now == ASSISTANT) & before.isin(START, SYSTEM)
    close = F.lit("<|end|>\n")
    opening = F.when(merged, "\n").otherwise(F.concat(
        F.when(before == START, "").otherwise(close), F.when(inserted, F.concat(head("user"), close)).otherwise(""), head(new_role)))
    missing = (F.when(now == SYSTEM, F.concat(head("user"), close, head("assistant"), close))
               .when(now == USER, F.concat(head("assistant"), close)).otherwise(""))
    ending = F.when(F.col("last"), F.concat(close, missing)).otherwise("")
    changed = F.when(F.coalesce(F.col("role") != new_role, F.lit(True)), "relabel")
    repair = F.concat_ws("+", F.when(merged, "merge").when(inserted, "insert"), changed)
    return choose_steps(turns).select(
        "conv_id", "turn", "role", new_role.alias("new_role"), F.coalesce(F.nullif(repair, F.lit("")), F.lit("keep")).alias("repair"),
        F.concat(opening, F.coalesce("text", F.lit("")), ending).alias("rendered"), "position")


def formatted_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation with legal roles, rendered turn by turn."""
    return format_conversations(read_table(spark, base_dir, "conversations"))
