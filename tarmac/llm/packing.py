"""Packing tokenized documents into training sequences of a fixed length.

Overlong documents are first cut into full windows. The pieces left over are
placed by best-fit decreasing: the longest first, each into the open window
with the least room that still holds it. A segment tree over the remaining
capacities finds that window in a number of steps set by the window's length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.tokens import encoder, vocabulary

# Tokens packed together by one task: enough pieces to fill windows well, few enough for its memory.
SHARD_TOKENS = 1 << 24


class OpenWindows:
    """Windows with room left, in a segment tree indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}
        self.count = 0

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._open[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least remaining capacity of an open window that holds ``length`` tokens."""
        node = self._leaves + length
        if self._open[node]:
            return length
        while node > 1:
            if node & 1 == 0 and self._open[node + 1]:
                node += 1
                while node < self._leaves:
                    node *= 2
                    if not self._open[node]:
                        node += 1
                return node - self._leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece of ``length`` tokens into a window; its number and the piece's offset there."""
        room = self._tightest(length)
        if room is None:
            window, room = self.count, self._capacity
            self.count += 1
        else:
            window = self._windows[room].pop()
            self._change(room, -1)
        if room > length:
            self._windows.setdefault(room - length, []).append(window)
            self._change(room - length, 1)
        return window, self._capacity - room


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces of at most ``window``.

    Every row of ``docs`` gives its pieces: its id, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` of the piece's ids as
    little-endian unsigned 32-bit integers, and ``doc_tokens``. A null or
    empty text has the end id alone. Other columns are not read.
    """
    content, end = vocabulary(tokenizer), end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(content).ids
        names = ["start", "length", "ids_crc32", "doc_tokens"]
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode_text(text.as_py()) + end
                for at in range(0, len(ids), 4 * window):
                    part = ids[at:at + 4 * window]
                    rows.append(row)
                    pieces.append((at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = zip(*pieces) if pieces else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long")
            .withColumnRenamed("doc", id_col))


def pack(pieces: DataFrame, window: int = 4096, shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` in that sequence.

    Pieces are dealt by a hash of their position into shards of about
    ``shard_tokens`` tokens, which are packed independently; a hot document or
    a table of copies spreads like any other. ``pieces`` is read twice, so it
    should be a stored table. Ties in length are placed by id, start and
    checksum; repeated rows are packed as often as they occur. An empty table
    gives an empty result.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = 1 + total // shard_tokens
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(shards)))
    schema = dealt.schema

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, windows = None, OpenWindows(window)
        for batch in batches:
            ids, offsets = [], []
            for own, length in zip(batch.column("shard").to_pylist(), batch.column("length").to_pylist()):
                if own != shard:
                    shard, windows = own, OpenWindows(window)
                number, offset = windows.place(length)
                ids.append((own << 40) + number)
                offsets.append(offset)
            kept = [batch.column(c) for c in schema.names if c != "shard"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                                             names=[*(c for c in schema.names if c != "shard"), "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != "shard")
    return (dealt.repartition(shards, "shard")
            .sortWithinPartitions("shard", F.desc("length"), id_col, "start", "ids_crc32")
            .mapInArrow(fill, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Tokenize and pack all documents; one row per piece, as ``token_pieces`` and ``pack`` describe."""
    return pack(stored(token_pieces(docs, tokenizer, end_id, window), "token-pieces"), window)
