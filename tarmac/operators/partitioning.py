"""Partition-count guards for CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 500_000


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when it has fewer partitions.

    A table stored as a few large row groups is read by a few tasks; heavy
    per-row work after the scan (parsing, multi-column distinct counts,
    tree training) would then run on a few cores. Inputs already split into
    enough partitions, the usual case for large tables, pass through untouched.
    """
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def bounded(df: DataFrame, rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """Deal ``df`` out evenly if any of its partitions has more than ``rows`` rows.

    A file with few large row groups gives few large partitions. Training keeps
    its rows in the partitions it gets them in and reads each as a whole, many times over.
    """
    sizes = df.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    if (sizes[0] or 0) <= rows:
        return df
    return df.repartition(-(-sizes[1] // rows))


def dealt_by(df: DataFrame, total: int, *keys: str | Column, rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """Shuffle ``df``, which has up to ``total`` rows, by ``keys`` into partitions of about ``rows`` rows at most.

    Left to itself, Spark joins small partitions until there is one for each core, and those grow with the table.
    """
    needed = -(-total // rows)
    if needed <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(needed, *keys)
