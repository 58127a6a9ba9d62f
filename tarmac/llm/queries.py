"""Corpus jobs over documents, web pages and vectors: functions of (spark, tables_dir).

The tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (exact_dedup, language_id, line_dedup, mixing, near_dedup, packing, quality, ranked_search,
                        token_cache, token_files, toxicity, warc)
from tarmac.operators.joins import broadcast_if_small
from tarmac.session import share_package, work_folder
from tarmac.sources.tables import read_named


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    share_package(spark)
    return read_named(spark, tables_dir, "documents")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens.

    The count starts from an empty cache; pass a lasting folder to
    ``token_cache.count_tokens`` to build on earlier counts.
    """
    counts = token_cache.count_tokens(_documents(spark, tables_dir), work_folder(spark, "token-cache"),
                                      _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and describe what they hold."""
    folder = token_files.write_token_files(_documents(spark, tables_dir), work_folder(spark, "token-files"),
                                           _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    return quality.judge(_documents(spark, tables_dir)).drop("rejected_by")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, sources weighted 3, 1, 2 in turn."""
    return mixing.mix(_documents(spark, tables_dir)).drop("draw")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    prototypes = language_id.learn_prototypes(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts, for every document."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir)).drop("content")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir)).drop("kept", "content")


def near_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-equal lines that each line of every document is in, and the line of it to keep."""
    return line_dedup.duplicate_lines(_documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))

    docs = _documents(spark, tables_dir).select("doc_id", "text")
    labels = read_named(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & ~held_out())
    # Drawn before the join, so that only the sampled labels look for their texts.
    drawn = labels.select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(toxicity.MAX_LABELLED)
    model = toxicity.learn(docs.join(broadcast_if_small(drawn), "doc_id"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and describe every record."""
    share_package(spark)
    folder = warc.write_archives(read_named(spark, tables_dir, "pages"), work_folder(spark, "web-archives"))
    return warc.read_archives(spark, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for every benchmark item."""
    return ranked_search.search(_documents(spark, tables_dir), read_named(spark, tables_dir, "benchmark"))
