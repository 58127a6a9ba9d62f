"""Approximate aggregates in bounded memory: distinct counts, quantiles and
heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summaries (``percentile_approx``); both are
partial aggregates, merged across partitions like any sum.

Heavy hitters use its frequent-items sketch (``approx_top_k``), which keeps a
bounded number of counters whatever the number of values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns: dict[str, Column], rsd: float = 0.01) -> DataFrame:
    """One row of approximate distinct counts (relative standard deviation ``rsd``)."""
    return df.agg(*[F.approx_count_distinct(expr, rsd).alias(name) for name, expr in columns.items()])


def approx_quantiles(df: DataFrame, group: str, measures: dict[str, str], probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group and probability q: approximate q-quantiles of each measure.

    Each returned value is a value of the group's rows whose rank is within
    n / ``accuracy`` of q n.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(col, probs, accuracy).alias(name) for name, col in measures.items()]
    per_group = df.groupBy(group).agg(*aggs)
    items = F.arrays_zip(probs.alias("q"), *[F.col(name) for name in measures])
    return (per_group.select(group, F.inline(items))
                     .select(group, F.col("q"), *[F.col(name) for name in measures]))


def heavy_hitters(df: DataFrame, value: Column, share: float, counters: int = 10_000) -> DataFrame:
    """Values holding at least ``share`` of the rows, with estimated counts, in one aggregation.

    With ``counters`` tracked values, estimates are off by a few rows in every
    ``counters`` at most. Nulls count as rows but are not reported.
    """
    most = 2 * math.ceil(1 / share)  # more than can hold the share, nulls and estimates just above it included
    top = F.expr(f"approx_top_k(value, {most}, {max(counters, most)})")
    found = df.select(value.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return (found.select("total", F.inline("top").alias("value", "count_approx"))
                 .where(F.col("value").isNotNull() & (F.col("count_approx") >= share * F.col("total")))
                 .drop("total"))
