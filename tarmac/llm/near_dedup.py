"""Near-duplicate groups of documents by SimHash and fuzzy keys.

Two fingerprints are linked if they differ in at most four of their 64 bits.
The bits are cut into three segments. Either one segment is the same in both,
or each holds an error; four errors then leave two segments with one error
each. The first kind of pair meets in the segment's value, the second in the
Golay codewords near both segments. Pairs that meet are checked in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import golay
from tarmac.llm.components import components
from tarmac.llm.simhash import fingerprints
from tarmac.llm.storage import kept_rows, stored

SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_BITS = 4


def _keys(batches: Iterator[pa.RecordBatch], probe: bool) -> Iterator[pa.RecordBatch]:
    """Keys of fingerprints: those they are found by, or with ``probe`` those they look for."""
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 5000):
            part = prints[at:at + 5000]
            bits = part.view(np.uint64)
            values = [((bits >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.int64) for start, width in SEGMENTS]
            near = [golay.codewords(value) for value in values]
            keys = [value << 4 | place for place, value in enumerate(values)]
            owners = [part] * len(values)
            for place, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2), len(SEGMENTS)):
                (first, n_first), (second, n_second) = near[i], near[j]
                for x in range(first.shape[1] if probe else 1):
                    for y in range(second.shape[1] if probe else 1):
                        there = (x < n_first) & (y < n_second)
                        keys.append((first[there, x] << 12 | second[there, y]) << 4 | place)
                        owners.append(part[there])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], names=["key", "print"])


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in ``fingerprint`` that differ in one to four bits, each once."""
    found = prints.select("fingerprint").mapInArrow(lambda batches: _keys(batches, False), "key long, print long")
    sought = prints.select("fingerprint").mapInArrow(lambda batches: _keys(batches, True), "key long, print long")
    # Spark guesses the size of the keys from the fingerprints, of which each has dozens, and would broadcast them.
    return (found.select("key", F.col("print").alias("a")).join(sought.select("key", F.col("print").alias("b")).hint("merge"), "key")
            .where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS) & (F.col("a") != F.col("b")))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, its ``fingerprint`` (16 hexadecimal digits), ``component_id``, ``kept`` and ``content``.

    The component is the smallest id that links lead to, the row's own
    included. Rows with equal fingerprints are linked without being paired,
    texts without words, null or empty, among them. Null ids are never
    smallest; a component of null ids alone has a null id. Repeated rows are
    returned as often as they occur. One row of each component is ``kept``, one
    with the smallest id; ``content`` is a key of the row's text.
    """
    rows = stored(fingerprints(docs, width, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    first = F.struct(F.col("doc").isNull().alias("none"), "doc", "row")
    classes = stored(rows.groupBy("fingerprint").agg(F.min(first).alias("first")), "fingerprint-classes")
    groups = components(linked_fingerprints(classes))
    grouped = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    grouped = stored(grouped.select("fingerprint", "component", "first"), "fingerprint-groups")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    # Stored, so that the join below meets plain tables and can split a fingerprint that many rows share.
    named = stored(grouped.select("fingerprint", "component").join(firsts, "component"), "fingerprint-components")
    return rows.join(named, "fingerprint").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"), "content")


def one_of_each(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The row with the smallest id stays, once if it is repeated. Texts without
    words, null ones among them, are one group.
    """
    found = near_duplicates(docs, width, id_col, text_col)
    return kept_rows(docs, found.select(F.col(id_col).alias("id"), "content", "kept"), id_col, text_col)
