"""Language identification: a bidirectional gated recurrent network over bytes.

The network labels every byte position of a text and pools the positions' probabilities per document.
It is trained in numpy by backpropagation through time on short passages of labelled documents.
Texts are read whole: they are cut into windows that are run side by side as one batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.learning import bounded_sample, in_fold
from homestat.sources.tables import read_table

HELD_OUT = (4, 2)
UNKNOWN = "und"
WINDOW, SIDE_BY_SIDE = 128, 1024
TRAINING_BYTES = 64


@dataclass
class Direction:
    """One gated recurrent layer: update gate z, reset gate r and candidate n, each with its own weights."""

    byte: list[np.ndarray]
    state: list[np.ndarray]

    @classmethod
    def random(cls, size: int, random: np.random.Generator) -> Direction:
        return cls([random.normal(0, 0.3, (256, size)).astype(np.float32) for _ in "zrn"],
                   [random.normal(0, 0.3, (size, size)).astype(np.float32) for _ in "zrn"])

    def run(self, steps: np.ndarray) -> np.ndarray:
        """States after each step; ``steps`` holds one row of bytes per time step, one column per window."""
        n_steps, width = steps.shape
        size = len(self.state[0])
        states = np.zeros((n_steps + 1, width, size), np.float32)
        z, r, n, work = (np.empty((width, size), np.float32) for _ in range(4))
        for t, at in enumerate(steps):
            before, after = states[t], states[t + 1]
            for gate, k in ((z, 0), (r, 1)):
                np.take(self.byte[k], at, axis=0, out=gate, mode="clip")
                np.matmul(before, self.state[k], out=work)
                gate += work
                np.tanh(gate, out=gate)  # a logistic gate is (1 + tanh) / 2
                gate += 1
                gate *= 0.5
            np.matmul(before, self.state[2], out=work)
            work *= r
            np.take(self.byte[2], at, axis=0, out=n, mode="clip")
            n += work
            np.tanh(n, out=n)
            n -= before
            n *= z
            np.add(before, n, out=after)
        return states

    def gradients(self, steps: np.ndarray, states: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: gradients of ``byte`` and ``state`` from those of the states."""
        size = states.shape[2]
        to_byte = [np.zeros(steps.shape + (size,), np.float32) for _ in "zrn"]
        to_state = [np.zeros((size, size), np.float32) for _ in "zrn"]
        carry = np.zeros(states.shape[1:], np.float32)
        for t in range(len(steps) - 1, -1, -1):
            before, at = states[t], steps[t]
            z, r = (0.5 + 0.5 * np.tanh(self.byte[k][at] + before @ self.state[k]) for k in (0, 1))
            inner = before @ self.state[2]
            n = np.tanh(self.byte[2][at] + r * inner)
            carry = carry + wanted[t]
            on_n = carry * z * (1 - n * n)
            on_z = carry * (n - before) * 2 * z * (1 - z)
            on_r = on_n * inner * 2 * r * (1 - r)
            carry = carry * (1 - z)
            for k, (on_byte, on_inner) in enumerate(((on_z, on_z), (on_r, on_r), (on_n, on_n * r))):
                to_byte[k][t] = on_byte
                to_state[k] += before.T @ on_inner
                carry = carry + on_inner @ self.state[k].T
        flat = steps.ravel()
        sums = [np.stack([np.bincount(flat, g, minlength=256) for g in part.reshape(-1, size).T], axis=1) for part in to_byte]
        return [*sums, *to_state]


@dataclass
class Labeller:
    """The trained network and the languages it tells apart."""

    languages: list[str]
    forward: Direction
    backward: Direction
    out: np.ndarray = field(default_factory=lambda: np.zeros((1, 1), np.float32))

    def hidden(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both layers' states, and the inputs of the output layer for every position."""
        ahead, behind = self.forward.run(steps), self.backward.run(steps[::-1])
        ones = np.ones(steps.shape + (1,), np.float32)
        return ahead, behind, np.concatenate([ahead[1:], behind[:0:-1], ones], axis=2)

    def positions(self, hidden: np.ndarray) -> np.ndarray:
        """Probability of each language at each position."""
        odds = hidden.reshape(-1, hidden.shape[2]) @ self.out
        np.exp(np.clip(odds, -30, 30, out=odds), out=odds)
        odds /= odds @ np.ones((odds.shape[1], 1), np.float32)
        return odds.reshape(*hidden.shape[:2], -1)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all positions of each text.

        Only as many texts are laid out at a time as fill one batch of windows.
        """
        filled = np.cumsum([-(-len(text) // WINDOW) for text in texts]) // SIDE_BY_SIDE
        starts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
        return np.concatenate([self.batch(texts[start:end]) for start, end in zip(starts, starts[1:])])

    def batch(self, texts: list[bytes]) -> np.ndarray:
        windows = np.array([-(-len(text) // WINDOW) for text in texts], np.int64)
        joined = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, windows)), np.uint8)
        joined = joined.reshape(-1, WINDOW)
        sums = np.zeros((len(joined), len(self.languages)))
        width = max(1, -(-len(joined) // max(1, round(len(joined) / SIDE_BY_SIDE))))  # leaves no small rest
        for start in range(0, len(joined), width):
            steps = np.ascontiguousarray(joined[start:start + width].T).astype(np.int64)
            sums[start:start + width] = np.einsum("twk,tw->wk", self.positions(self.hidden(steps)[2]), (steps > 0).astype(np.float32))
        owner = np.repeat(np.arange(len(texts)), windows)
        total = np.stack([np.bincount(owner, column, minlength=len(texts)) for column in sums.T], axis=1)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train(passages: list[bytes], languages: list[str], size: int = 8, rounds: int = 200, width: int = 256,
          rate: float = 0.02, seed: int = 3) -> Labeller:
    """Train on passages with their languages; each batch shows all languages equally often."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    net = Labeller(names, Direction.random(size, random), Direction.random(size, random),
                   np.zeros((2 * size + 1, max(len(names), 1)), np.float32))
    if len(names) < 2:
        return net
    by_language = [[p for p, language in zip(passages, languages) if language == name] for name in names]
    weights = [*net.forward.byte, *net.forward.state, *net.backward.byte, *net.backward.state, net.out]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, rounds + 1):
        truth = random.integers(0, len(names), width)
        batch = []
        for k in truth:
            passage = by_language[k][random.integers(len(by_language[k]))]
            start = random.integers(0, max(1, len(passage) - TRAINING_BYTES + 1))
            batch.append(passage[start:start + TRAINING_BYTES].ljust(TRAINING_BYTES, b"\0"))
        steps = np.frombuffer(b"".join(batch), np.uint8).reshape(width, -1).T.astype(np.int64)
        ahead, behind, hidden = net.hidden(steps)
        wrong = (net.positions(hidden) - np.eye(len(names), dtype=np.float32)[truth]) * (steps > 0)[:, :, None]
        wrong /= steps.size
        on_hidden = wrong @ net.out.T
        gradients = [*net.forward.gradients(steps, ahead, on_hidden[:, :, :size]),
                     *net.backward.gradients(steps[::-1], behind, on_hidden[::-1, :, size:2 * size]),
                     np.einsum("twh,twk->hk", hidden, wrong)]
        pace = rate * min(1.0, 3 * (1 - step / (rounds + 1)))
        for weight, gradient, (first, second) in zip(weights, gradients, moments):
            first += 0.1 * (gradient - first)
            second += 0.02 * (gradient * gradient - second)
            weight -= pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.98 ** step)) + 1e-8)
    return net


def learn_languages(docs: DataFrame, max_rows: int = 4_000, passage_chars: int = 400) -> Labeller:
    """Train on one passage from each of about ``max_rows`` documents whose language is known.

    Only texts and languages outside the held-out fold are seen.  The bound keeps the driver's share small.
    """
    known = (docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), *HELD_OUT))
             .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang"))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - passage_chars, F.lit(1))).cast("int") + 1
    rows = (bounded_sample(known, "doc_id", max_rows)
            .select("lang", F.lower(F.substring("text", start, F.lit(passage_chars))).cast("binary").alias("passage"))
            .orderBy("lang", "passage").toPandas())
    return train([bytes(p) for p in rows["passage"]], list(rows["lang"]))


def language(text: Column, net: Labeller) -> Column:
    """Struct of ``lang`` and ``score``; a text that is null or has no letter is ``und`` with score 0."""
    @F.arrow_udf("lang string, score double")
    def labelled(texts: pa.Array) -> pa.Array:
        shares = net.documents([raw or b"" for raw in texts.to_pylist()])
        best = shares.argmax(axis=1) if len(net.languages) else np.zeros(len(shares), int)
        names = np.array(net.languages or [UNKNOWN], object)[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares.max(axis=1, initial=0.0))],
                                          ["lang", "score"])

    # Texts without a letter reach the network as empty ones.
    letters = F.when(text.rlike(r"\p{L}"), F.lower(text))
    found = labelled(letters.cast("binary"))
    return F.when(found["score"] > 0, found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def keep_identified(docs: DataFrame, net: Labeller) -> DataFrame:
    """The documents that are given a language, however mixed or short, with their columns as they are."""
    return docs.where(language(F.col("text"), net)["lang"] != UNKNOWN)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, one row per input row."""
    docs = read_table(spark, base_dir, "documents")
    net = learn_languages(docs)
    return docs.select("doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"),
                       language(F.col("text"), net).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
