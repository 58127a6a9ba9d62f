"""Ranked lexical search for many queries at once, sharing what they have in common.

Queries repeat each other's terms. Term sets that several queries hold are found
first, and the queries are rewritten as sums over a graph of such sets: the
most shared pair of terms or sets becomes a set of its own until no pair is
shared. For each document the score of a set is then added up once, whatever the
number of queries above it in the graph.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.best_rows import BestRows
from tarmac.llm.storage import stored

# Queries that one pass over the documents answers.
QUERIES = 2000
# Pairs are sought among this many of a query's most shared terms. A lower bound shares less and changes no score.
PAIRED_TERMS = 200
# Scores of documents held at a time, over all terms, sets and queries.
HELD_SCORES = 1 << 22

# Letters and digits stay, A-Z in lower case, and so do all bytes outside ASCII; the rest separates terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class SharedSums:
    """Queries as sums. Numbers below ``len(vocabulary)`` stand for terms, higher ones for the pairs in ``sets``."""

    vocabulary: list[bytes]
    sets: list[tuple[int, int]]
    queries: list[list[int]]


def share(queries: list[list[bytes]]) -> SharedSums:
    """Mine the term sets that queries share. A term that a query repeats counts each time."""
    vocabulary = sorted({term for query in queries for term in query})
    number = {term: i for i, term in enumerate(vocabulary)}
    # A query's second use of a term is a part of its own, which other queries with two uses share.
    uses: dict[tuple[int, int], int] = {}
    terms_of, holders = [], defaultdict(set)
    for i, query in enumerate(queries):
        for term, times in Counter(query).items():
            for use in range(times):
                part = uses.setdefault((number[term], use), len(uses))
                holders[part].add(i)
    terms_of = [term for term, _ in uses]
    parts: list[set[int]] = [set() for _ in queries]
    for part, found in holders.items():
        for i in found:
            parts[i].add(part)

    def most_shared(candidates: Iterable[int]) -> list[int]:
        shared = [part for part in candidates if len(holders[part]) > 1]
        return sorted(sorted(shared, key=lambda part: (-len(holders[part]), part))[:PAIRED_TERMS])

    together = Counter(pair for query in parts for pair in combinations(most_shared(query), 2))
    heap = [(-n, pair) for pair, n in together.items() if n > 1]
    heapq.heapify(heap)
    sets: list[tuple[int, int]] = []
    while heap:
        n, (a, b) = heapq.heappop(heap)
        common = holders[a] & holders[b]
        if len(common) < 2:
            continue
        if len(common) < -n:
            heapq.heappush(heap, (-len(common), (a, b)))
            continue
        made = len(uses) + len(sets)
        sets.append((a, b))
        holders[a] -= common
        holders[b] -= common
        holders[made] = common
        for i in common:
            parts[i] -= {a, b}
        beside = Counter(part for i in common for part in most_shared(parts[i]))
        for i in common:
            parts[i].add(made)
        for part, times in beside.items():
            if times > 1:
                heapq.heappush(heap, (-times, (part, made)))

    def node(part: int) -> int:
        return terms_of[part] if part < len(uses) else len(vocabulary) + part - len(uses)

    return SharedSums(vocabulary, [(node(a), node(b)) for a, b in sets], [[node(part) for part in sorted(query)] for query in parts])


def postings(docs: DataFrame, vocabulary: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``n`` terms with repeats, and how often the document holds each term of the ``vocabulary`` that it has."""
    number = {term: i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times, ends = [], [], [], [0]
            for text in batch.column(1):
                own = terms(text.as_py())
                held = Counter(map(number.get, own))
                held.pop(None, None)
                sizes.append(len(own))
                found.extend(held)
                times.extend(held.values())
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], names=["doc", "n", "terms", "times"])

    return (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(count, "doc long, n long, terms array<int>, times array<long>"))


def _ranked(docs: DataFrame, queries: list[list[bytes]], most: int, id_col: str, text_col: str) -> DataFrame:
    """``query`` (its place in the list), ``doc``, ``score`` and ``rank`` of each query's best documents."""
    plan = share(queries)
    held = stored(postings(docs, plan.vocabulary, id_col, text_col), "search-postings")
    n_docs, n_terms = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having.get(i, 0) + 1)))
                        for i in range(len(plan.vocabulary))], dtype=np.int64)
    nodes = len(plan.vocabulary) + len(plan.sets)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestRows(most, np.ones(len(plan.queries), np.int64))
        step = max(1, HELD_SCORES // (nodes + len(plan.queries)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, sizes = part.column("doc").to_numpy(), part.column("n").to_numpy()
                lengths = 75 + 25 * sizes * n_docs // max(n_terms, 1)
                doc = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                term, times = part.column("terms").flatten().to_numpy(), part.column("times").flatten().to_numpy()
                # What a document adds to the score of every term, then of every shared set.
                sums = np.zeros((nodes, len(ids)), np.int64)
                sums[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * lengths[doc]))
                for place, (a, b) in enumerate(plan.sets, len(plan.vocabulary)):
                    np.add(sums[a], sums[b], out=sums[place])
                for query, parts in enumerate(plan.queries):
                    scores = sums[parts].sum(axis=0)
                    fits = np.flatnonzero(scores >= found.floor[query])
                    found.add(np.full(len(fits), query), scores[fits], ids[fits])
                found.best()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.best()], names=["query", "score", "doc"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (held.where("doc is not null and size(terms) > 0").mapInArrow(best, "query long, score long, doc long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def search(docs: DataFrame, queries: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``most`` documents with the highest scores for each query.

    A term is a run of letters, digits and characters outside ASCII, with A-Z in lower
    case. A query's score for a document is the sum over its terms, repeats
    included, of the term's weight (higher for rarer terms) times a share that
    grows with the term's occurrences and falls with the document's length, all in
    whole numbers. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``
    above 0, equal scores by ascending id.

    Null and empty texts have no terms. Documents without an id count in the
    statistics, but can't be named in a result. Repeated rows are ranked one by
    one, and a repeated query is answered each time. The queries reach the driver in
    blocks of ``QUERIES``, each of which reads the documents once.
    """
    spark = docs.sparkSession
    rows = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).toLocalIterator()
    kind = queries.schema[query_id_col].dataType.simpleString()
    result = spark.createDataFrame([], f"`{query_id_col}` {kind}, rank int, `{id_col}` long, score long")
    while block := list(islice(rows, QUERIES)):
        ranked = _ranked(docs, [terms(row.text) for row in block], most, id_col, text_col)
        names = spark.createDataFrame([(i, row.id) for i, row in enumerate(block)], f"query long, id {kind}")
        result = result.union(ranked.join(F.broadcast(names), "query").select("id", "rank", "doc", "score"))
    return result
