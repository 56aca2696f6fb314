"""Counts and ratios that describe a whole text: its words, lines, symbols and repetition.

Words are runs of anything but the ASCII white space characters; counts work on UTF-8 bytes.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = list(b"\t\n\x0b\x0c\r ")
SYMBOLS = list(b"#*$%&|<>")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share",
            "upper_share", "digit_share", "mark_share", "words_per_line", "longest_word")


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words that lie in some 3-word window found twice or more, and the number of distinct words."""
    n, first = len(words), {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    if n < 4:
        return 0, len(first)
    _, pairs = np.unique(ids[:-2] * n + ids[1:-1], return_inverse=True)
    _, windows, found = np.unique(pairs * n + ids[2:], return_inverse=True, return_counts=True)
    again = found[windows] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= again
    return int(covered.sum()), len(first)


def describe(raw: bytes) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and ``FEATURES`` of one text."""
    words = raw.split()
    n = len(words)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = int(seen.sum() - seen[0x80:0xC0].sum() - seen[SPACES].sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeated, distinct = repeated_words(words)
    symbols = int(seen[SYMBOLS].sum())
    per_char, per_word = 1 / max(chars, 1), 1 / max(n, 1)
    marks = seen[0x21:0x30].sum() + seen[0x3A:0x41].sum() + seen[0x5B:0x61].sum() + seen[0x7B:0x7F].sum()
    features = [np.log1p(n), chars * per_word, symbols * per_char, duplicates / max(len(lines), 1), repeated * per_word,
                distinct * per_word, seen[0x41:0x5B].sum() * per_char, seen[0x30:0x3A].sum() * per_char, marks * per_char,
                np.log1p(n / max(len(lines), 1)), np.log1p(max(map(len, words), default=0))]
    return [n, chars, symbols, duplicates, repeated], features


def describe_all(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """``describe`` of each text as two matrices; null is an empty text."""
    both = [describe(raw or b"") for raw in texts]
    return (np.array([c for c, _ in both], np.int64).reshape(-1, len(COUNTS)),
            np.array([f for _, f in both], np.float64).reshape(-1, len(FEATURES)))


def statistics(text: Column) -> Column:
    """The ``FEATURES`` of each text as an array column."""
    @F.arrow_udf("array<double>")
    def numbers(texts: pa.Array) -> pa.Array:
        return pa.array(list(describe_all(texts.to_pylist())[1]), pa.list_(pa.float64()))

    return numbers(text.cast("binary"))
