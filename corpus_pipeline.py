"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, base_dir) and works on what the stage before it kept: documents in a known
language, of good quality, one of each group of near duplicates, mixed to the sources' target weights and
packed into sequences.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homestat.llm.language_id import keep_identified, learn_languages
from homestat.llm.learning import saved
from homestat.llm.mixing import mix_sources
from homestat.llm.near_duplicates import drop_near_duplicates
from homestat.llm.packing import pack
from homestat.llm.quality_classifier import keep_good, learn_quality
from homestat.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that have no language, as they hold no letters."""
    return keep_identified(docs, learn_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, learn_quality(docs, read_table(spark, base_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group with fingerprints of 3-word shingles at most 2 bits apart."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its target share of words."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the mix into sequences of 4096 tokens; one row per piece, with its token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("near duplicates", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again for the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.lower().replace(" ", "-"))
    return docs
