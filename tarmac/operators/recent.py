"""Counts of what happened at a place shortly before a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counts_before(moments: DataFrame, events: DataFrame, place: str, minute: str, flag: str, span: int) -> DataFrame:
    """For every ``place`` and ``minute`` of ``moments``, the events in the ``span`` minutes before it.

    Returns them once each with ``events`` and ``flagged``, those whose ``flag``
    is true. Both tables are first counted by place and minute, so a window
    holds at most one row for each minute of the place's history, however busy
    it was. Rows without a place or minute are ignored.
    """
    both = (events.select(place, minute, F.lit(1).alias("n"), F.col(flag).cast("int").alias("m"), F.lit(False).alias("asked"))
            .union(moments.select(place, minute, F.lit(0), F.lit(0), F.lit(True)))
            .where(F.col(place).isNotNull() & F.col(minute).isNotNull()))
    counted = both.groupBy(place, minute).agg(F.sum("n").alias("n"), F.sum("m").alias("m"), F.max("asked").alias("asked"))
    before = Window.partitionBy(place).orderBy(minute).rangeBetween(-span, -1)
    return counted.select(
        place, minute, "asked", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("events"),
        F.coalesce(F.sum("m").over(before), F.lit(0)).alias("flagged")).where("asked").drop("asked")
