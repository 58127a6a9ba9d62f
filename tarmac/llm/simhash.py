"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import content_key

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
# The bits of every byte value, lowest first, and where each byte of a hash is counted.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, width: int = 4) -> int:
    """The 64-bit SimHash of a whole text, letters A-Z taken in lower case.

    A bit is set if it is set in over half the hashes of the text's runs of
    ``width`` words, repeats included. A text of fewer words is one run; one
    without words, or null, has the fingerprint 0.
    """
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), "<u8")
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
    often = 2 * (values.reshape(8, 256) @ _BITS).ravel() > len(hashes)
    return int.from_bytes(np.packbits(often, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``content`` (a key of the text) and ``fingerprint`` (the 64 bits as a signed long) of every row; other columns are not read."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), width) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))], names=["doc", "content", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), content_key(F.col(text_col)).alias("content"))
            .mapInArrow(hashed, f"doc {kind}, content long, fingerprint long"))
