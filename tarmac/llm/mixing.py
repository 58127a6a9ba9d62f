"""Mixing sources to target weights with quotas of equal-token blocks.

The words of a source, its documents in a seeded random order, are thought of
as a line of blocks of equal size. Sainte-Laguë apportionment turns the
sources' targets into whole numbers of blocks, and again a source's blocks
into quotas for its shards. A shard takes all its blocks as often as the quota
allows and then the first ones in the seeded order. So a shard needs just three
numbers: how often all of it is taken, and up to which document, and which of
its words, once more.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.operators.joins import broadcast_if_small

BLOCK_WORDS = 64
# The smallest source's target is at least this many blocks, so smaller sources than usual make blocks smaller.
LEAST_BLOCKS = 100
SHARD_WORDS = 200_000
# Shards of one source; beyond this they grow instead. A shard's task holds a few numbers a document.
MOST_SHARDS = 4096


WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Give ``seats`` to parties one by one, each to the highest quotient votes / (2 * seats so far + 1).

    Ties go to the first party. Seats that the quotients surely give are
    given at once, so the work depends on the parties alone.
    """
    total = sum(votes)
    if total <= 0:
        return [0] * len(votes)
    sure = max(0.0, seats - len(votes) / 2)
    given = [int(v * sure / total + 0.5) if sure else 0 for v in votes]
    queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, given)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * given[i] + 1), i))
    return given


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what a source would get above ``most`` times its size is shared again."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, size in enumerate(sizes) if size > 0], total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


@dataclass(frozen=True)
class Shares:
    """What a mix takes: ``shards`` has a row for each shard of each source, ``sizes`` one for each document."""

    shards: DataFrame
    sizes: DataFrame


def _shares(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int,
            id_col: str, text_col: str, source_col: str) -> Shares:
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               _draw(id_col, text_col, seed).alias("draw"), word_count(F.col(text_col)).alias("size")), "mix-sizes")
    spark = docs.sparkSession
    sources = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda row: (row.source is None, row.source or ""))
    totals = [row["size"] for row in sources]
    targets = source_targets(totals, [weights[i % len(weights)] for i in range(len(sources))], share * sum(totals), most)
    block = int(min(BLOCK_WORDS, max(1, min((t for t in targets if t > 0), default=1) // LEAST_BLOCKS)))
    blocks = sainte_lague(targets, round(sum(targets) / block))

    table = [(i, row.source, row["size"], targets[i], min(MOST_SHARDS, 1 + row["size"] // SHARD_WORDS))
             for i, row in enumerate(sources)]
    known = spark.createDataFrame(table, "number int, source string, source_size long, target double, shards long")
    dealt = _dealt(sizes, broadcast_if_small(known))
    by_source: dict[int, list[tuple[int, int]]] = {}
    for number, shard, size in dealt.groupBy("number", "shard").agg(F.sum("size")).sort("number", "shard").collect():
        by_source.setdefault(number, []).append((shard, size))
    quotas = []
    for number, shards in by_source.items():
        for (shard, size), quota in zip(shards, sainte_lague([size for _, size in shards], blocks[number])):
            there = -(-size // block)
            times, first = divmod(min(quota, int(most) * there), there) if there else (0, 0)
            quotas.append((number, shard, times, first * block))
    taken = spark.createDataFrame(quotas, "number int, shard long, times long, first_words long")

    # Repeated rows share a draw; each of them gives an equal part of the words at the cut.
    order = Window.partitionBy("number", "shard").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (dealt.join(broadcast_if_small(taken.where("first_words > 0")), ["number", "shard"])
            .groupBy("number", "shard", "first_words", "draw").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
            .withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
            .where("before < first_words and before + words >= first_words")
            .select("number", "shard", F.col("draw").alias("cut"), F.expr("(first_words - before) div n").alias("cut_words"),
                    F.expr("words div n").alias("cut_size")))
    # A shard whose blocks reach past its last word has no cut: all of it is taken once more.
    shards = (taken.join(cuts, ["number", "shard"], "left").join(known, "number")
              .withColumn("times", F.col("times") + F.when((F.col("first_words") > 0) & F.col("cut").isNull(), 1).otherwise(0)))
    return Shares(stored(shards, "mix-shares"), sizes)


def _dealt(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows with the number and figures of their source and the shard that their draw puts them in."""
    return (rows.join(known.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("shard", F.pmod(F.xxhash64("draw"), "shards")))


def _with_shares(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Rows with what the mix takes of them: all of it ``times``, and ``part`` of its words, -1 for all, once more."""
    known = shards.select("number", "source", "source_size", "target", "shards").distinct()
    own = shards.select("number", "shard", "times", "cut", "cut_words", "cut_size")
    part = (F.when(F.col("draw") < F.col("cut"), -1)
            .when(F.col("draw") == F.col("cut"), F.when(F.col("cut_words") == F.col("cut_size"), -1).otherwise(F.col("cut_words"))).otherwise(0))
    return _dealt(rows, broadcast_if_small(known)).join(broadcast_if_small(own), ["number", "shard"]).withColumn("part", part)


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document.

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``share`` times all words; none exceeds ``most`` (a whole number)
    times its size. Returns a row for each row of ``docs``: its id, ``draw``
    (its place in the seeded order), ``size``, ``source_size``, ``target`` and
    ``taken``. A document is taken whole up to ``most`` times; at most one a
    shard is taken in part, from its start. Reruns give the same result, and
    repeated rows are taken alike. Null texts have size 0. The driver holds a
    row for each source and shard.
    """
    shares = _shares(docs, weights, share, most, seed, id_col, text_col, source_col)
    more = F.when(F.col("part") < 0, F.col("size")).otherwise(F.col("part"))
    return _with_shares(shares.sizes, shares.shards).select(
        F.col("id").alias(id_col), "draw", "size", "source_size", "target", (F.col("times") * F.col("size") + more).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document appears as often as it is taken whole, and once more with its
    first words if it is also taken in part; repeated rows are taken alike.
    Documents without words, null ones among them, are not in the mix. No text
    is shuffled: what a document gives follows from its shard's few numbers.
    """
    shares = _shares(docs, weights, share, most, seed, id_col, text_col, source_col)
    rows = docs.where(F.btrim(text_col, F.lit(" \t\n\v\f\r")) != "").select(
        F.col(source_col).alias("source"), _draw(id_col, text_col, seed).alias("draw"), F.struct("*").alias("row"))
    whole = (F.col("times") + (F.col("part") < 0).cast("int")).cast("int")
    copies = F.array_repeat(F.lit(0).cast("long"), whole)
    copies = F.when(F.col("part") > 0, F.concat(copies, F.array(F.col("part").cast("long")))).otherwise(copies)
    text = F.col(f"row.`{text_col}`")
    # Each piece is a word with the white space before it.
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(F.col("words") == 0, text).otherwise(F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), ""))
    return (_with_shares(rows, shares.shards).select("row", F.explode(copies).alias("words"))
            .select(*(cut.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns)))
