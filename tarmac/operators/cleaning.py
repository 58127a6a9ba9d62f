"""Cleaning and profiling of a raw table with a binary outcome.

All operators are ``DataFrame -> DataFrame`` and add at most one shuffle.
Profiles are single aggregations with map-side partial aggregation, so a
hot key or a dominant value never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, TimestampNTZType, TimestampType

from tarmac.functions.rules import (
    RULE_ORDER,
    as_digits,
    as_int,
    first_broken_rule,
    is_missing,
    passes_cleaning,
)
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.partitioning import spread
from tarmac.spec import TableSpec


def guard(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep rows whose guard column equals its value; null guards go too."""
    if spec.guard is None:
        return df
    column, value = spec.guard
    return df.where(F.col(column) == F.lit(value))


def conformed_columns(df: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> list[Column]:
    """Cleaned columns in order: key (or ``extra``), calendar int, categories as text,
    measures double and the label int."""
    cols: list[Column] = [F.col(c) for c in extra]
    if spec.key:
        cols.append(F.col(spec.key))
    cols += [as_int(df, c).alias(c) for c in spec.calendar]
    for c in spec.categorical:
        if isinstance(df.schema[c].dataType, StringType):
            cols.append(F.col(c))
        else:
            cols.append(as_digits(df, c).alias(c))
    cols += [F.col(c).try_cast("double").alias(c) for c in spec.measures]
    cols.append(as_int(df, spec.label).alias(spec.label))
    return cols


def clean(df: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Apply every cleaning rule in one filter, then cast in one projection.

    Repeated rows stay and nothing is imputed; calendar columns are not
    checked, so null days and out-of-range months survive.
    """
    return df.where(passes_cleaning(df, spec)).select(*conformed_columns(df, spec, extra))


def model_inputs(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The key and inputs of rows whose inputs are all usable. The outcome is neither checked nor returned."""
    usable = F.lit(True)
    for c in (*spec.calendar, *spec.categorical, *spec.measures):
        usable = usable & ~is_missing(df, c)
    for c in spec.measures:
        usable = usable & (F.col(c) > 0)
    return guard(df, spec).where(usable).select(*conformed_columns(df, spec)).drop(spec.label)


def rejects(df: DataFrame, spec: TableSpec, columns: list[str]) -> DataFrame:
    """Rows that cleaning removes, tagged with the first rule each breaks."""
    rule = first_broken_rule(df, spec)
    key = [spec.key] if spec.key else []
    return (df.withColumn("rule", rule)
              .where(F.col("rule").isNotNull())
              .select(*key, "rule", *columns))


def audit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows entering cleaning, removed by each rule (first broken only) and kept.

    One aggregation over the input; ``input`` equals the sum of the others.
    """
    rule = first_broken_rule(df, spec)
    aggs = [F.count(F.lit(1)).alias("input")]
    aggs += [F.count_if(rule == F.lit(name)).alias(name) for name in RULE_ORDER]
    aggs.append(F.count_if(rule.isNull()).alias("kept"))
    totals = df.agg(*aggs)
    stages = ["input", *RULE_ORDER, "kept"]
    pairs = ", ".join(f"'{s}', `{s}`" for s in stages)
    return totals.select(F.expr(f"stack({len(stages)}, {pairs}) as (stage, rows)"))


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the number of nulls in each column; NaN is a value, not a null."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included."""
    return df.select(column).distinct()


def _distinct_key(column: str, dtype) -> Column:
    """Text that is equal exactly when two values count as the same distinct value.

    -0.0 and 0.0 are one value and all NaNs are one value, as in Spark's own
    grouping; timestamps are keyed by their instant, not by local wall time.
    """
    c = F.col(f"`{column}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        c = F.unix_micros(c.cast("timestamp"))
    return c.cast("string")


def column_profile(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per column, in table order: rows, nulls, NaNs and distinct non-null values.

    The exact profile is one unpivot to (position, value) pairs, counted with
    map-side partial aggregation and then added up per position, so the table
    is read once and each column costs one short key instead of a slot in a
    wide multi-distinct expansion. Exact counting must still shuffle every
    distinct value; with ``exact=False`` the counts are HyperLogLog estimates
    (relative standard deviation ``rsd``) computed in a single aggregation,
    with no shuffle of values at all.
    """
    df = spread(df)
    fields = df.schema.fields
    if not exact:
        return _approximate_profile(df, rsd)
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), _distinct_key(f.name, f.dataType).alias("v")) for i, f in enumerate(fields, start=1)])
    fractional = [i for i, f in enumerate(fields, start=1) if isinstance(f.dataType, (DoubleType, FloatType))]
    nan = F.col("position").isin(fractional) & (F.col("v") == "NaN")
    counts = df.select(F.inline(pairs)).groupBy("position", "v").agg(F.count("*").alias("n"))
    found = counts.groupBy("position").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(nan, F.col("n"))).alias("nans"), F.count("v").alias("distinct_values"))
    # A table without rows still has its columns.
    columns = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields, start=1)], "position int, column_name string")
    return (columns.join(found, "position", "left").na.fill(0, ["rows", "nulls", "nans", "distinct_values"])
                   .select("position", "column_name", "rows", "nulls", "nans", "distinct_values").orderBy("position"))


def _approximate_profile(df: DataFrame, rsd: float) -> DataFrame:
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        nans = F.count_if(F.isnan(c)) if isinstance(f.dataType, (DoubleType, FloatType)) else F.lit(0).cast("bigint")
        aggs.append(nans.alias(f"x{i}"))
        aggs.append(F.approx_count_distinct(_distinct_key(f.name, f.dataType), rsd).alias(f"d{i}"))
    totals = df.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.col("__rows").alias("rows"), F.col(f"n{i}").alias("nulls"), F.col(f"x{i}").alias("nans"),
                 F.col(f"d{i}").cast("bigint").alias("distinct_values"))
        for i, f in enumerate(fields)])))


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key. Meant for tables whose rows sharing a key are copies."""
    return df.dropDuplicates([key])


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest keys, identical copies collapsed.

    Only the key column is shuffled to find the ``n`` smallest distinct keys;
    the full rows are then fetched with a broadcast semi-join of those keys.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    rows = df.join(F.broadcast(keys), on=key, how="left_semi").dropDuplicates()
    return rows.orderBy(key)


def unknown_values(df: DataFrame, key: str, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Values of fact columns that match no row of their reference table.

    ``checks`` holds (fact column, reference table, reference column). Values
    are compared exactly as text, ids as plain digits. Each fact column is
    aggregated per value first, so the anti-join only sees distinct values.
    Gives column_name, value, rows and the smallest key holding the value.
    """
    parts = []
    for column, ref, ref_column in checks:
        value = as_digits(df, column) if not isinstance(df.schema[column].dataType, StringType) \
            else F.col(column)
        per_value = (df.where(F.col(column).isNotNull())
                       .groupBy(value.alias("value"))
                       .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias(f"min_{key}")))
        ref_value = as_digits(ref, ref_column) if not isinstance(ref.schema[ref_column].dataType, StringType) \
            else F.col(ref_column)
        known = ref.select(ref_value.alias("value")).where(F.col("value").isNotNull()).distinct()
        missing = per_value.join(broadcast_if_small(known), on="value", how="left_anti")
        parts.append(missing.select(F.lit(column).alias("column_name"), "value", "rows", f"min_{key}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

