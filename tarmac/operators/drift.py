"""How far the values of a period have moved from those of all periods before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import work_folder
from tarmac.sources.tables import read_table, write_table


def _total(columns: Sequence[str]) -> Column:
    return sum((F.col(c) for c in columns[1:]), F.col(columns[0]))


def _value_counts(df: DataFrame, period: str, periods: Sequence[int], categories: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Rows of each value in each period (``n0``, ``n1``, ...), stored in order of value.

    ``bucket`` numbers the ranges of values that lie together, so that running
    sums over a measure of any number of values need no task that sees them all.
    """
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number")) for c in categories]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in measures]
    counts = df.select(period, F.inline(F.array(*values))).groupBy("feature", "text", "number").agg(
        *[F.count_if(F.col(period) == p).alias(f"n{i}") for i, p in enumerate(periods)])
    ordered = counts.repartitionByRange("feature", "number", "text").withColumn("bucket", F.spark_partition_id())
    return read_table(df.sparkSession, write_table(ordered, work_folder(df.sparkSession, "value-counts")))


def _running(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the counts of each value by those of all values up to it."""
    totals = counts.groupBy("feature", "bucket").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("feature", "bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns])
    within = Window.partitionBy("feature", "bucket").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each range and measure, of which there are no more than shuffle partitions.
    return counts.join(F.broadcast(offsets), ["feature", "bucket"]).select(
        "feature", *[(F.sum(c).over(within) + F.col(f"{c}_before")).alias(c) for c in columns])


def drift_by_period(df: DataFrame, period: str, periods: Sequence[int], categories: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compare each period's values with those of all earlier ``periods``, which are given in order.

    Returns for each feature and period that has rows, earlier periods having
    some too: ``period_rows``, ``earlier_rows``, ``drift`` from 0 to 1 and
    ``unseen_share``, the share of rows with a value never seen before. For
    ``measures``, drift is the largest difference between the shares of rows up
    to some value (Kolmogorov-Smirnov); for ``categories``, half the sum of the
    differences between the values' shares (total variation). Null is a value
    of its own. The rows are read and shuffled once, already counted by value.
    """
    columns = [f"n{i}" for i in range(len(periods))]
    counts = _value_counts(df, period, periods, categories, measures)
    # Every feature has one value in each row, so the rows of one feature's values are those of the table.
    sums = counts.where(F.col("feature") == [*categories, *measures][0]).agg(*[F.sum(c) for c in columns]).first()
    rows = [n or 0 for n in sums]
    compared = [i for i in range(1, len(periods)) if rows[i] and sum(rows[:i])]
    schema = f"feature string, `{period}` int, period_rows bigint, earlier_rows bigint, drift double, unseen_share double"
    if not compared:
        return df.sparkSession.createDataFrame([], schema)

    def moved(i: int) -> Column:
        return F.abs(F.col(f"n{i}") / F.lit(rows[i]) - _total(columns[:i]) / F.lit(sum(rows[:i])))

    unseen = counts.groupBy("feature").agg(
        *[(F.sum(F.when(_total(columns[:i]) == 0, F.col(f"n{i}")).otherwise(0)) / F.lit(rows[i])).alias(f"u{i}") for i in compared])
    named = counts.where(F.col("feature").isin(*categories)).groupBy("feature").agg(*[(F.sum(moved(i)) / 2).alias(f"d{i}") for i in compared])
    measured = _running(counts.where(F.col("feature").isin(*measures)), columns).groupBy("feature").agg(*[F.max(moved(i)).alias(f"d{i}") for i in compared])
    found = F.array(*[F.struct(
        F.lit(periods[i]).alias(period), F.lit(rows[i]).cast("bigint").alias("period_rows"), F.lit(sum(rows[:i])).cast("bigint").alias("earlier_rows"),
        F.col(f"d{i}").alias("drift"), F.col(f"u{i}").alias("unseen_share")) for i in compared])
    return named.union(measured).join(unseen, "feature").select("feature", F.inline(found))
