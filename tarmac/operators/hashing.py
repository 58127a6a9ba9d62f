"""Encoding categories of any number of values at a fixed width.

A value's position is a hash of its column and itself, so nothing is fitted or
listed, new values need no refit, and the driver holds no vocabulary. Different
values may share a position, as if placed at random.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 1 << 18


def _terms(inputs: dict[str, Column]) -> Column:
    """Name and term of each input that isn't null. A term is 16 hexadecimal digits that stand for name and value."""
    found = F.array(*[F.struct(F.lit(name).alias("feature"),
                               F.when(value.isNotNull(), F.lpad(F.hex(F.xxhash64(F.lit(name), value.cast("string"))), 16, "0")).alias("term"))
                      for name, value in inputs.items()])
    return F.filter(found, lambda item: item["term"].isNotNull())


def category_positions(df: DataFrame, keys: list[str], inputs: dict[str, Column], width: int = WIDTH) -> DataFrame:
    """``feature`` and ``position`` of every input of each row that isn't null."""
    return (df.select(*keys, F.inline(_terms(inputs)))
            .select(*keys, "feature", F.pmod(F.hash("term"), F.lit(width)).alias("position")))


def category_vectors(df: DataFrame, inputs: dict[str, Column], width: int = WIDTH, output: str = "features") -> DataFrame:
    """Add a sparse vector with 1 at the position of each input; inputs that share one add up."""
    terms = df.withColumn("__terms", F.transform(_terms(inputs), lambda item: item["term"]))
    return HashingTF(numFeatures=width, inputCol="__terms", outputCol=output).transform(terms).drop("__terms")
