"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def _to_smallest(neighbours: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = neighbours.join(least, "a")
    if keep_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a``, ``b``).

    Links are turned in rounds into stars around the smallest nodes: first the
    larger neighbours of every node move to the smallest one around it, then
    the smaller ones do. The number of rounds grows with the logarithm of the
    number of nodes. Each round is stored. Nulls and links of a node to itself
    are ignored; a table without links gives no rows.
    """
    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        content = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if content == state:
            break
        state = content
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, keep_larger=True)
        current = stored(_to_smallest(larger, keep_larger=False), "links")
    centres = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
