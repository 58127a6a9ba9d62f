from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.operators import features
from tarmac.operators.partitioning import bounded


@pytest.fixture(scope="module")
def binary_rows(spark):
    # For x = 0 the labels are 0, 0, 0, 1; for x = 1 they are 0, 1, 1, 1.
    rows = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (1, 1), (1, 1)]
    df = spark.createDataFrame(rows, "x int, label int")
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(df)


def _objective(encoded, model, std, reg=0.5):
    w = model.coefficients.toArray()
    b = model.intercept
    penalty = 0.25 * sum((s * wj) ** 2 for s, wj in zip(std, w)) * (reg / 0.5)
    margins = model.transform(encoded).select(
        "DEP_DEL15", F.element_at(vector_to_array("rawPrediction"), 2).alias("m"))
    loss = margins.select(F.avg(F.log1p(F.exp(-F.col("m"))) * F.col("DEP_DEL15")
                                + F.log1p(F.exp(F.col("m"))) * (1 - F.col("DEP_DEL15")))).first()[0]
    return loss + penalty, b


def encoding_std(encoded):
    """Sample standard deviation of every feature slot, computed in Spark."""
    arr = encoded.select(vector_to_array("features").alias("f"))
    width = len(arr.first()["f"])
    row = arr.select(*[F.stddev_samp(F.col("f")[i]).alias(f"s{i}") for i in range(width)]).first()
    return [row[f"s{i}"] or 0.0 for i in range(width)]


def test_large_partitions_are_dealt_out(spark):
    rows = spark.range(0, 1000, 1, 1)
    assert bounded(rows, 1000).rdd.getNumPartitions() == 1
    dealt = bounded(rows, 300)
    assert sorted(row.id for row in dealt.collect()) == list(range(1000))
    assert max(dealt.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()) <= 300
    assert bounded(rows.limit(0), 300).count() == 0
