"""Exact deduplication by composable polynomial fingerprints.

A text is read as the digits of a number and taken modulo two primes. Equal
chunks of a text are hashed side by side in one matrix product; the
fingerprint of two parts is the first one's, shifted by the second one's
length, plus the second one's, so a text of any length is hashed chunk by
chunk. Texts with equal fingerprints and lengths are then compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import content_key, kept_rows, stored
from tarmac.operators.joins import broadcast_if_small

# Primes below 2^31. A chunk's sum of bytes times powers stays below 2^53 and so is exact in floating point.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
CHUNK = 4096
_POWERS = np.array([[pow(BASE, CHUNK - 1 - i, p) for p in PRIMES] for i in range(CHUNK)], dtype=np.float64)

COMPARED_CHUNK = 1 << 16


def combine(first: tuple[int, int], second: tuple[int, int], second_length: int) -> tuple[int, int]:
    """The fingerprint of two texts in a row."""
    return tuple((a * pow(BASE, second_length, p) + b) % p for a, b, p in zip(first, second, PRIMES))


def fingerprint(content: bytes) -> tuple[int, int]:
    """The content's fingerprint modulo each prime; 0 for no content."""
    padded = np.zeros(-(-len(content) // CHUNK) * CHUNK, dtype=np.float64)
    padded[len(padded) - len(content):] = np.frombuffer(content, np.uint8)  # leading zeros change nothing
    found = (0, 0)
    for chunk in (padded.reshape(-1, CHUNK) @ _POWERS).astype(np.int64).tolist():
        found = combine(found, tuple(chunk), CHUNK) if found != (0, 0) else (chunk[0] % PRIMES[0], chunk[1] % PRIMES[1])
    return found


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z in lower case and null as empty: what must be equal."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _print(content: bytes) -> int:
    high, low = fingerprint(content)
    return high << 31 | low


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = (normalised(text.as_py()) for text in batch.column(1))
        found = [(_print(content), len(content), hashlib.sha256(content).hexdigest()) for content in contents]
        columns = zip(*found) if found else [()] * 3
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                                         names=["doc", "content", "print", "bytes", "text_sha256"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            found = []
            for text in batch.column(0).slice(start, 1000):
                content = normalised(text.as_py())
                own = _print(content)
                found += [(own, len(content), at // COMPARED_CHUNK, content[at:at + COMPARED_CHUNK]) for at in range(0, len(content), COMPARED_CHUNK)]
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(),) * 3 + (pa.binary(),))],
                                             names=["print", "bytes", "place", "chunk"])


def _differing(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Fingerprints and lengths that texts which are not equal share.

    All texts of a fingerprint are cut at the same places. They are equal if
    at every place the smallest chunk is also the largest, which Spark finds
    in one pass, first within each task, however many copies there are.
    """
    shared = rows.groupBy("print", "bytes").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    chunks = texts.mapInArrow(_chunks, "print long, bytes long, place long, chunk binary")
    return (chunks.join(broadcast_if_small(stored(shared, "equal-fingerprints")), ["print", "bytes"])
            .groupBy("print", "bytes", "place").agg((F.min("chunk") != F.max("chunk")).alias("differs"))
            .where("differs").select("print", "bytes").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, the row that stays of those with an equal text.

    Texts are equal if they are the same after A-Z are taken in lower case;
    null counts as empty. The row with the largest id stays, one of them if it
    is repeated; null ids only stay among themselves. Returns the row's id,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the normalised
    text and ``content``, a key of the text as it is. Should different texts share a fingerprint, their digests keep them apart.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), content_key(F.col(text_col)).alias("content"))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(texts.mapInArrow(_prints, f"doc {kind}, content long, print long, bytes long, text_sha256 string")
                  .withColumn("row", F.monotonically_increasing_id()), "text-fingerprints")
    differing = broadcast_if_small(stored(_differing(texts.select("text"), rows).withColumn("apart", F.lit(True)), "unequal-fingerprints"))
    own = F.when(F.col("apart"), F.col("text_sha256")).otherwise("")
    rows = rows.join(differing, ["print", "bytes"], "left").withColumn("text", own)
    # Stored, so that the join below meets plain tables and can split a text that many rows share.
    groups = stored(rows.groupBy("print", "bytes", "text")
                    .agg(F.max(F.struct("doc", "row")).alias("keep"), F.count("*").alias("group_size")), "text-groups")
    return rows.join(groups, ["print", "bytes", "text"]).select(
        F.col("doc").alias(id_col), F.col("keep.doc").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "content")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Null and empty texts are equal, so one of their rows stays. Of equal texts
    the row with the largest id stays, once if it is repeated.
    """
    found = exact_duplicates(docs, id_col, text_col)
    return kept_rows(docs, found.select(F.col(id_col).alias("id"), "content", "kept"), id_col, text_col)
