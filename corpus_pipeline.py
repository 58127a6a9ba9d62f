"""From raw documents to packed training sequences.

Each stage reads the documents that the one before it wrote, so a stage that
fails can be run again by itself. All stages but the last return the columns
of the table ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import exact_dedup, language_id, mixing, near_dedup, packing
from tarmac.llm.storage import stored
from tarmac.session import share_package
from tarmac.sources.tables import read_named


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go.

    If no document names its language, none can be told, and all with a letter stay.
    """
    share_package(spark)
    prototypes = language_id.learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language(F.col("text"), prototypes)
    return docs.where(found["lang"] != language_id.UNDETERMINED)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    share_package(spark)
    return exact_dedup.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with SimHash fingerprints that differ in few bits."""
    share_package(spark)
    return near_dedup.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, left out or cut so that the sources have their weights."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    share_package(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored and read again by the next."""
    docs = read_named(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{number}-{name.replace(' ', '-')}")
    return docs
