"""Token-id files: each document compressed by itself with a dictionary they share.

A folder holds three Parquet tables, so any store that Spark reaches will do:

- ``dictionary``: one row, the zstandard dictionary and its SHA-256 digest.
- ``blocks``: documents in ascending order of their ids. A block joins the
  compressed documents and says where each ends, so that one can be read
  without the others, and names the dictionary by its digest.
- ``parts``: for each part of the order, the number of ids before it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tokens import encoder, vocabulary
from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.tables import write_table

BLOCK_BYTES = 1 << 20
BLOCKS = ("part long, block long, first_doc long, last_doc long, dictionary string, "
          "docs array<long>, starts array<long>, ends array<long>, payload binary")


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = 1000, sample_chars: int = 4096,
                     size: int = 64 << 10, id_col: str = "doc_id", text_col: str = "text") -> bytes:
    """A dictionary for the ids of documents like these.

    It is trained on ``sample_chars`` characters of about ``sample`` documents drawn by a
    hash of their texts, from a place in each that the hash names. The sample changes only
    how small the files get. With too few documents to train on, their ids themselves serve as the dictionary.
    """
    places = F.greatest(F.char_length(text_col) - sample_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(text_col), places) + 1).cast("int")
    # Copies of a text are drawn or left together, so the first distinct ones are taken, each from one task.
    one_in = max(1, docs.count() // (2 * sample))
    drawn = (docs.where(F.pmod(F.xxhash64(F.lit(sample), text_col), F.lit(one_in)) == 0)
             .select(F.substring(text_col, start, F.lit(sample_chars)).alias("text")).distinct())
    encode_text = encoder(vocabulary(tokenizer)).ids
    samples = [encode_text(row.text) for row in drawn.orderBy("text").limit(sample).collect()]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) or struct.pack("<4I", *range(4)))[-size:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> str:
    """Write the ids of every document, ``end_id`` after each, to a new ``folder``.

    A null or empty text has the end id alone. Null document ids come first;
    repeated ones stay together, in the order of their texts. Other columns
    are not read.
    """
    spark = docs.sparkSession
    shared = train_dictionary(docs, tokenizer, id_col=id_col, text_col=text_col)
    digest = hashlib.sha256(shared).hexdigest()
    write_table(spark.createDataFrame([(digest, bytearray(shared))], "dictionary string, content binary").coalesce(1),
                f"{folder}/dictionary")
    content, end = vocabulary(tokenizer), end_id.to_bytes(4, "little")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(content).ids
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared))
        part = TaskContext.get().partitionId()
        frames, ids, starts, total, block = [], [], [], 0, 0

        def made() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = {"part": part, "block": block, "first_doc": known[0] if known else None,
                   "last_doc": known[-1] if known else None, "dictionary": digest, "docs": ids,
                   "starts": [*starts, total], "ends": list(accumulate(map(len, frames))), "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                           ("dictionary", pa.string()), ("docs", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                           ("ends", pa.list_(pa.int64())), ("payload", pa.binary())])
        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode_text(text.as_py()) + end
                frames.append(packer.compress(tokens))
                ids.append(doc)
                starts.append(total)
                total += len(tokens) // 4
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield made()
                    frames, ids, starts, size, block = [], [], [], 0, block + 1
        if ids:
            yield made()

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
               .repartitionByRange("doc").sortWithinPartitions("doc", "text"))
    write_table(ordered.mapInArrow(compress, BLOCKS), f"{folder}/blocks")
    totals = (spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
              .groupBy("part").agg(F.max(F.element_at("starts", -1)).alias("n_ids")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task of the write
    write_table(totals.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before")),
                f"{folder}/parts")
    return folder


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """The documents of a folder, or those with ``doc_id`` alone: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of ids of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers. For one document only the blocks
    around it are read and only its own bytes are decompressed.
    """
    digest, shared = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(shared).hexdigest() != digest:
        raise ValueError(f"the dictionary in {folder} is damaged")
    shared = bytes(shared)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    if doc_id is not None:
        blocks = blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    parts = broadcast_if_small(spark.read.schema("part long, ids_before long").parquet(f"{folder}/parts"))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if block["dictionary"] != digest:
                    raise ValueError(f"a block in {folder} needs the dictionary {block['dictionary']}")
                found = [(doc, block["ids_before"] + start, unpacker.decompress(block["payload"][begin:end]))
                         for doc, start, begin, end in zip(block["docs"], block["starts"], [0, *block["ends"]], block["ends"])
                         if doc_id is None or doc == doc_id]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 3, (pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "start", "ids"])

    return (blocks.join(parts, "part").select("dictionary", "docs", "starts", "ends", "payload", "ids_before")
            .mapInArrow(restore, "doc_id long, start long, ids binary"))
