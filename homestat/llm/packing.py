"""Packing documents into training sequences along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions, where a Hilbert curve gives it a
place on a line on which alike documents are close.  Documents are range-sorted by that place and laid
end to end, so a sequence holds neighbours on the curve and only its own range's end is left open.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homestat.llm.learning import saved
from homestat.sources.tables import read_table

DIMENSIONS, BITS = 4, 15
CACHED_BYTES = 96 << 20
MARK = b"\x01"
# Punctuation that may close a word. Marks that end special tokens are left where they are.
CLOSING = bytes(set(string.punctuation.encode()) - set(b"<|>"))


class WordEncoder:
    """Encodes texts word by word; the ids of words met lately come from a cache of bounded size.

    Exact for tokenizers that split at white space and drop it, and between letters and punctuation.
    """

    def __init__(self, path: str, end_id: int, cached_bytes: int = CACHED_BYTES):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        (self.mark,) = self.tokenizer.encode(MARK.decode(), add_special_tokens=False).ids
        alphabet = string.ascii_lowercase
        self.ignores_case = self.tokenizer.encode(alphabet.upper()).ids == self.tokenizer.encode(alphabet).ids
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Words move to ``known`` when met. Once it is half of what may be held, it replaces ``older``.
        self.known, self.older, self.held, self.most = {}, {}, 0, cached_bytes // 2
        # Token ids are hashed to buckets, and buckets projected to a point each.
        random = np.random.default_rng(5)
        buckets = random.normal(size=(4096, DIMENSIONS)).astype(np.float32)
        self.points = buckets[random.integers(0, len(buckets), 1 << (8 * self.kind.itemsize if self.kind.itemsize == 2 else 20))]

    def words(self, raw: bytes) -> list[bytes]:
        """The words of a text, in lower case where that leaves all ids the same."""
        if self.ignores_case and b"\xcc" not in raw:  # an accent may combine with a small letter only
            lower = raw.lower()
            if not any(token in lower for token in self.special):
                return lower.split()
        return raw.split()

    def encode(self, raws: list[bytes]) -> list[np.ndarray]:
        """Ids of each text and the end id. New words are encoded together, for about a megabyte of text at a time."""
        out, part, size = [], [], 0
        for at, raw in enumerate(raws, 1):
            part.append(self.words(raw))
            size += len(raw)
            if size > 1 << 20 or at == len(raws):
                self.learn(set().union(*part))
                out += [np.frombuffer(b"".join(map(self.known.__getitem__, words)) + self.end, self.kind) for words in part]
                part, size = [], 0
        return out

    def learn(self, words: set[bytes]) -> None:
        """Put all ``words`` into ``known``. A word with closing punctuation is put together from its two parts."""
        if self.held > self.most:
            self.known, self.older, self.held = {}, self.known, 0
        new = words.difference(self.known)
        closed = [(word, core, word[len(core):]) for word in new if (core := word.rstrip(CLOSING)) != word and core[-1:].isalpha()]
        new.difference_update([word for word, _, _ in closed])
        new.update([core for _, core, _ in closed], [end for _, _, end in closed])
        new = new.difference(self.known)
        again = new & self.older.keys()
        found = {word: self.older.pop(word) for word in again}
        found.update(self.encoded_words(new - again))
        self.known.update(found)
        joined = {word: self.known[core] + self.known[end] for word, core, end in closed}
        self.known.update(joined)
        for part in (found, joined):
            self.held += sum(map(len, part)) + sum(map(len, part.values())) + 150 * len(part)  # an entry's own size

    def encoded_words(self, words: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids. Words are encoded as one text, with a control character between any two."""
        odd = [word for word in words if MARK in word]
        for word in odd:
            yield word, np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, self.kind).tobytes()
        plain = list(words.difference(odd))
        text = b"".join(word + b" " + MARK + b" " for word in plain).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)
        ends, width, raw, start = np.flatnonzero(ids == self.mark) * self.kind.itemsize, self.kind.itemsize, ids.tobytes(), 0
        for word, end in zip(plain, ends.tolist(), strict=True):
            yield word, raw[start:end]
            start = end + width

    def place(self, ids: np.ndarray) -> np.ndarray:
        """A document's point, each coordinate from 0 to 1."""
        return 0.5 + np.arctan(4 * self.points.take(ids, axis=0, mode="wrap").mean(axis=0)) / np.pi


@lru_cache(maxsize=1)
def encoder(path: str, end_id: int) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return WordEncoder(path, end_id)


def hilbert_place(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points`` (coordinates from 0 to 1).

    Works from the highest bit down: each level turns and mirrors the lower bits into the frame of the
    cell entered, then the levels' bits are read in Gray-code order.
    """
    x = np.clip((points * (1 << bits)).astype(np.int64), 0, (1 << bits) - 1).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            mirrored = (x[axis] & bit) > 0
            swap = np.where(mirrored, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(mirrored, below, swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> level) & 1)
    return place


def encoded(text: Column, tokenizer: str, end_id: int) -> Column:
    """Struct of a text's ``ids`` (packed integers), their number ``tokens`` and the ``place`` on the curve."""
    @F.arrow_udf("ids binary, tokens long, place long")
    def encode(texts: pa.Array) -> pa.Array:
        with_ids = encoder(tokenizer, end_id)
        ids = with_ids.encode([raw or b"" for raw in texts.to_pylist()])
        places = hilbert_place(np.array([with_ids.place(i) for i in ids]).reshape(-1, DIMENSIONS))
        return pa.StructArray.from_arrays([pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(map(len, ids), pa.int64()),
                                           pa.array(places)], ["ids", "tokens", "place"])

    return encode(text.cast("binary"))


def lay_out(docs: Iterator[tuple[int | None, np.ndarray]], size: int) -> Iterator[list[tuple]]:
    """Sequences of ``size`` ids from documents laid end to end, each a list of (doc_id, start, doc_tokens, ids).

    What is left at the end goes into sequences of falling powers of two, which need no padding.
    """
    held, room, pieces = [], size, []
    for doc_id, ids in docs:
        start = 0
        while start < len(ids):
            part = ids[start:start + room]
            held.append((doc_id, start, len(ids), part))
            start, room = start + len(part), room - len(part)
            if not room:
                yield held
                held, room = [], size
    left = size - room
    for doc_id, start, tokens, ids in held:
        while len(ids):
            room = (1 << (left.bit_length() - 1)) - sum(len(p[3]) for p in pieces)
            pieces.append((doc_id, start, tokens, ids[:room]))
            start, ids = start + len(pieces[-1][3]), ids[room:]
            if len(pieces[-1][3]) == room:
                left -= sum(len(p[3]) for p in pieces)
                yield pieces
                pieces = []


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, tokens_per_task: int = 8_000_000) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens; one row per piece of a document.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers.  ``sequence_id`` and
    ``offset`` say where it lies, ``start`` how many of its document's ids came before.  Null and empty
    texts are a lone end id.  Repeated rows are packed as often as they occur.
    """
    found = docs.select("doc_id", encoded(F.col("text"), tokenizer, end_id).alias("found")).select("doc_id", "found.*")
    tokens = saved(found, "tokens")
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    kind = encoder(tokenizer, end_id).kind

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, first, held = [], TaskContext.get().partitionId() << 32, 0
        stream = ((None if pd.isna(d) else int(d), np.frombuffer(i, kind)) for b in batches for d, i in zip(b["doc_id"], b["ids"]))
        for number, pieces in enumerate(lay_out(stream, size)):
            offset = 0
            for doc_id, start, doc_tokens, ids in pieces:
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, first + number, offset))
                offset += len(ids)
            held += offset
            if held > 1 << 20:
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    columns = [field.split()[0] for field in PIECES.split(", ")]
    along = tokens.repartitionByRange(max(1, -(-total // tokens_per_task)), "place", "doc_id").sortWithinPartitions("place", "doc_id")
    return along.select("doc_id", "ids").mapInPandas(sequences, PIECES)


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read_table(spark, base_dir, "documents"), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
