"""Token counts with a cache keyed by what was counted and by which tokenizer.

A text's count depends only on its content and the tokenizer, so counts are
stored under the digests of both. A run encodes only texts that no earlier
run has counted, each once however often it occurs, and appends their counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.tokens import encoder, vocabulary

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


def cached_counts(docs: DataFrame, cache: str, tokenizer: str) -> DataFrame:
    """What the cache folder holds for this tokenizer; no rows if nothing was stored there yet."""
    version = hashlib.sha256(vocabulary(tokenizer).encode()).hexdigest()
    spark = docs.sparkSession
    try:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        counts = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at a time may both have counted a text.
    return counts.where(F.col("tokenizer") == version).groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache: str, tokenizer: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_bytes`` of its text in UTF-8 and ``n_tokens``, without added special tokens.

    ``cache`` is a folder that only grows. A null text counts as empty, the one
    normalisation that keeps every count. Rows are returned as often as they
    occur, null ids included; other columns are not read.
    """
    content = vocabulary(tokenizer)
    version = hashlib.sha256(content.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(content).ids
        for batch in batches:
            counts = [len(encode_text(text.as_py())) // 4 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column(0), pa.array(counts, pa.int64())],
                names=["tokenizer", "content", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(text.cast("binary"), 256)
    distinct = docs.select(digest.alias("content"), text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(cached_counts(docs, cache, tokenizer), "content", "left_anti")
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)

    # Stored, so that the join below meets plain tables and can split a text that many rows share.
    rows = stored(docs.select(F.col(id_col).alias("id"), digest.alias("content"), F.octet_length(text).cast("long").alias("n_bytes")),
                  "text-digests")
    counts = stored(cached_counts(docs, cache, tokenizer), "token-counts")
    return rows.join(counts, "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
