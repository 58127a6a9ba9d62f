"""Web archives in seekable Zstandard bundles.

Each task writes its pages as WARC records to files of its own. Records are
grouped into frames that decompress by themselves, and a seek table at the end of
the file tells where each frame lies, in the public seekable format: any
Zstandard tool reads the whole file as one stream of records. An index maps the
identifier of each record to its file, its frame and its place in the frame.

A folder holds ``archives`` with the files and ``index`` as a Parquet table. Only
files that the index names count; a task that was lost may have left others.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.tables import write_table

# Shorter payloads are stored each time: a reference to another record would hardly be smaller.
MIN_SHARED_BYTES = 1000
FRAME_BYTES = 1 << 20
FILE_BYTES = 64 << 20
INDEX = "record string, file string, frame long, offset long, length long"

# Numbers of the seekable Zstandard format.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Bundle:
    """A file of frames under construction."""

    def __init__(self, stream: BinaryIO):
        self.size = 0
        self._stream, self._packer = stream, zstandard.ZstdCompressor(level=3)
        self._frames: list[tuple[int, int]] = []
        self._open = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame's number and its place there."""
        if self._open and len(self._open) + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self._frames), len(self._open)
        self._open += record
        return place

    def _end_frame(self) -> None:
        packed = self._packer.compress(bytes(self._open))
        self._stream.write(packed)
        self._frames.append((len(packed), len(self._open)))
        self.size += len(packed)
        self._open.clear()

    def close(self) -> None:
        if self._open:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self._frames)
        self._stream.write(struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries
                           + struct.pack("<IBI", len(self._frames), 0, _SEEKABLE))
        self._stream.close()


def frame_places(stream: BinaryIO) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the seek table at the end of a file."""
    end = stream.seek(0, 2)
    stream.seek(end - 9)
    count, described, magic = struct.unpack("<IBI", stream.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    width = 12 if described & 0x80 else 8  # with or without a checksum
    stream.seek(end - 9 - count * width)
    entries, places, start = stream.read(count * width), [], 0
    for at in range(0, len(entries), width):
        size = struct.unpack_from("<I", entries, at)[0]
        places.append((start, size))
        start += size
    return places


def record_id(row_id: object, prefix: str) -> str:
    return prefix + ("" if row_id is None else quote(str(row_id), safe=""))


def record(row_id: object, url: str | None, payload: bytes, refers_to: object, captured: str, prefix: str) -> bytes:
    """A page as a WARC record: a response, or a revisit of the response of ``refers_to`` if that isn't null."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id(row_id, prefix)}>"),
              ("WARC-Date", captured), ("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", _SAME_PAYLOAD), ("WARC-Refers-To", f"<{record_id(refers_to, prefix)}>")]
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))])
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """The records of a frame: fields, the full payload's size, and the payload, empty for a revisit."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = _fields(content[at:end])
        start = end + 4
        at = start + int(fields["Content-Length"]) + 4
        http_end = content.index(b"\r\n\r\n", start)
        yield fields, int(_fields(content[start:http_end])["Content-Length"]), content[http_end + 4:at - 4]


def write_archives(pages: DataFrame, folder: str, prefix: str = "urn:page:", id_col: str = "page_id", url_col: str = "url",
                   text_col: str = "html") -> str:
    """Write a record for every row of ``pages`` to a new ``folder``.

    The payload is the text in UTF-8, empty for null. Of rows with an equal payload of
    ``MIN_SHARED_BYTES`` or more, the one with the largest id is a response, and
    the others are revisits that refer to it. Rows without an id are
    responses that nothing refers to, and so are repeated rows of the largest id. A
    record's identifier is ``prefix`` and the row's id. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text.alias("text"), F.sha2(text.cast("binary"), 256).alias("content"))
    kept = (rows.where(F.octet_length("text") >= MIN_SHARED_BYTES).groupBy("content")
            .agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("content", "kept"))
    rows = (rows.join(broadcast_if_small(stored(kept, "repeated-payloads")), "content", "left")
            .select("id", "url", "text", F.when(F.col("id") < F.col("kept"), F.col("kept")).alias("refers_to")))
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(f"{folder}/archives")
        files.create_dir(root, recursive=True)
        task, number, bundle, name = TaskContext.get().taskAttemptId(), 0, None, ""
        for batch in batches:
            found = []
            for row_id, url, page, refers_to in zip(*(batch.column(i) for i in range(4))):
                if bundle is None:
                    name = f"pages-{task:08d}-{number:04d}.warc.zst"
                    bundle, number = Bundle(files.open_output_stream(f"{root}/{name}", compression=None)), number + 1
                content = record(row_id.as_py(), url.as_py(), page.as_py().encode("utf-8", "surrogatepass"), refers_to.as_py(), captured, prefix)
                found.append((record_id(row_id.as_py(), prefix), name, *bundle.add(content), len(content)))
                if bundle.size >= FILE_BYTES:
                    bundle.close()
                    bundle = None
            columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(),) * 2 + (pa.int64(),) * 3)],
                                             names=["record", "file", "frame", "offset", "length"])
        if bundle is not None:
            bundle.close()

    write_table(rows.mapInArrow(write, INDEX), f"{folder}/index")
    return folder


def read_archives(spark: SparkSession, folder: str, prefix: str = "urn:page:") -> DataFrame:
    """All records of a folder: ``id`` (as text), ``payload_bytes`` and ``payload_digest`` (SHA-1 in
    hexadecimal) of the full payload, ``record_type``, ``refers_to`` and ``payload``, null for a revisit.

    A task reads a file frame by frame. A payload that doesn't match its digest raises an error.
    """
    files = spark.read.schema(INDEX).parquet(f"{folder}/index").groupBy("file").count()
    files = files.repartition(max(1, min(files.count(), 10_000)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(f"{folder}/archives")
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_file(f"{root}/{name}") as stream:
                    for start, size in frame_places(stream):
                        stream.seek(start)
                        yield described(zstandard.ZstdDecompressor().decompress(stream.read(size)))

    def source_id(field: str | None) -> str | None:
        return unquote(field[len(prefix) + 1:-1]) or None if field else None

    def described(frame: bytes) -> pa.RecordBatch:
        found = []
        for fields, size, payload in read_records(frame):
            digest, kind = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")), fields["WARC-Type"]
            if kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
                raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
            found.append((source_id(fields["WARC-Record-ID"]), size, digest.hex(), kind, source_id(fields.get("WARC-Refers-To")),
                          payload if kind == "response" else None))
        kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                          names=["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return files.select("file").mapInArrow(read, "id string, payload_bytes long, payload_digest string, record_type string, "
                                                 "refers_to string, payload binary")


def read_record(spark: SparkSession, folder: str, row_id: object, prefix: str = "urn:page:") -> bytes | None:
    """The WARC record of one row as written, or null: only its frame is read and decompressed."""
    found = spark.read.schema(INDEX).parquet(f"{folder}/index").where(F.col("record") == record_id(row_id, prefix)).first()
    if found is None:
        return None
    store, root = FileSystem.from_uri(f"{folder}/archives")
    with store.open_input_file(f"{root}/{found.file}") as stream:
        start, size = frame_places(stream)[found.frame]
        stream.seek(start)
        return zstandard.ZstdDecompressor().decompress(stream.read(size))[found.offset:found.offset + found.length]
