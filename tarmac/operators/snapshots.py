"""Differences between two stored snapshots of a table without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table


def differing_rows(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs, with ``older_copies`` and ``newer_copies``.

    Both tables have the same columns, in any order. Nulls equal each other. Copies are
    counted before the shuffle, so a row repeated any number of times stays one.
    """
    columns = older.columns
    sides = (older.select(*columns, F.lit(1).alias("__older"), F.lit(0).alias("__newer"))
             .unionByName(newer.select("*", F.lit(0).alias("__older"), F.lit(1).alias("__newer"))))
    return (sides.groupBy(*columns).agg(F.sum("__older").alias("older_copies"), F.sum("__newer").alias("newer_copies"))
            .where("older_copies <> newer_copies"))


def compare_snapshots(spark: SparkSession, older: str, newer: str) -> DataFrame:
    """``differing_rows`` of the snapshots stored at two paths."""
    return differing_rows(read_table(spark, older), read_table(spark, newer))
