"""Column profiles that are stored per delivered file and merged later.

A profile holds counts and two sketches a column: one for distinct values and one
for quantiles. Both can be merged in any order, so a new file is read once
and old files never again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tarmac.operators.joins import broadcast_if_small

# Sizes of the sketches: standard errors of 0.8% of the distinct count and less than 0.5% of the ranks.
DISTINCT_BITS = 14
QUANTILE_ITEMS = 800


def file_profiles(df: DataFrame, file_col: str) -> DataFrame:
    """One row per file and column of ``df``: ``rows``, ``nulls``, ``nans`` and the sketches, from one aggregation."""
    measured = []
    for field in df.schema.fields:
        c, fractional = F.col(field.name), isinstance(field.dataType, (DoubleType, FloatType))
        nan = F.isnan(c) if fractional else F.lit(False)
        number = F.when(~nan, c.cast("double")) if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        measured.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("rows"), F.count_if(c.isNull()).alias("nulls"),
            F.count_if(nan & c.isNotNull()).alias("nans"), F.count(number).alias("numbers"),
            # Adding zero makes both zeros one value.
            F.hll_sketch_agg((c + 0.0 if fractional else c).cast("string"), DISTINCT_BITS).alias("distinct_values"),
            F.kll_sketch_agg_double(number, QUANTILE_ITEMS).alias("quantiles")))
    return df.groupBy(file_col).agg(F.array(*measured).alias("columns")).select(file_col, F.inline("columns"))


def add_profiles(df: DataFrame, folder: str, file_col: str) -> None:
    """Profile the files that ``folder`` has no profile of yet, and add theirs."""
    try:
        known = df.sparkSession.read.parquet(folder).select(file_col).distinct()
        df = df.join(broadcast_if_small(known), file_col, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    file_profiles(df, file_col).write.mode("append").parquet(folder)


def merged_profile(spark: SparkSession, folder: str, file_col: str, by_file: bool = False, files: list[str] | None = None) -> DataFrame:
    """The profile of all stored files together, or of those in ``files``; with ``by_file``, of each by itself.

    ``distinct_approx`` and ``median_approx`` are estimates; the median is one of
    the column's values, null for columns that hold no numbers.
    """
    stored = spark.read.parquet(folder)
    if files is not None:
        stored = stored.where(F.col(file_col).isin(files))
    group = F.col(file_col) if by_file else F.lit(None).cast("string")
    merged = stored.groupBy(group.alias(file_col), "column_name").agg(
        *(F.sum(c).alias(c) for c in ("rows", "nulls", "nans", "numbers")),
        F.hll_union_agg("distinct_values").alias("distinct_values"), F.kll_merge_agg_double("quantiles").alias("quantiles"))
    return merged.select(file_col, "column_name", "rows", "nulls", "nans", F.hll_sketch_estimate("distinct_values").alias("distinct_approx"),
                         F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("median_approx"))
