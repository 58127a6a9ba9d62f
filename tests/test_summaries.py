"""Hashed categories, metric intervals and mergeable profiles against exact values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.operators import hashing, intervals, metrics, profiles
from tarmac.plans import encoding, evaluation, preparation
from tarmac.plans.common import flights
from tarmac.session import work_folder


def test_positions_are_those_of_the_vectors_and_spread_evenly(spark):
    rows = spark.range(20_000).select("id", F.col("id").cast("string").alias("a"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("b"))
    inputs = {"a": F.col("a"), "b": F.col("b")}
    places = hashing.category_positions(rows, ["id"], inputs, 1024)
    assert places.count() == 30_000
    vectors = hashing.category_vectors(rows, inputs, 1024).select("id", F.posexplode(vector_to_array("features")).alias("position", "times")).where("times > 0")
    assert places.groupBy("id", "position").count().exceptAll(vectors.select("id", "position", F.col("times").cast("long"))).count() == 0
    wide = hashing.category_positions(rows, ["id"], inputs)
    n = hashing.WIDTH
    assert wide.select("position").distinct().count() == pytest.approx(n * (1 - (1 - 1 / n) ** 30_000), rel=0.05)
    # Another input's rows change nothing.
    assert wide.where("id < 50").exceptAll(hashing.category_positions(rows.where("id < 50"), ["id"], inputs)).count() == 0


def test_wide_category_job(spark, sf0001):
    found = encoding.wide_category_vectors(spark, sf0001)
    assert found.columns == ["flight_id", "feature", "position"] and found.count() == found.select("flight_id", "feature").distinct().count()
    assert {r["feature"] for r in found.select("feature").distinct().collect()} == {
        "OP_UNIQUE_CARRIER", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "TAIL_NUM", "route", "flight_number"}


def test_intervals_are_those_of_drawing_rows(spark, sf001):
    found = {r["metric"]: r for r in evaluation.metric_intervals(spark, sf001).collect()}
    scored = evaluation.scored_flights(spark, sf001)
    exact = metrics.evaluate(scored, "DEP_DEL15", "prediction", score="score", digits=None)
    names = {"accuracy": "accuracy", "precision": "positive_precision", "recall": "positive_recall", "f1": "positive_f1", "auc": "auc",
             "weighted_precision": "weighted_precision", "weighted_recall": "weighted_recall", "weighted_f1": "weighted_f1"}
    assert {name: row["value"] for name, row in found.items()} == pytest.approx({name: exact[other] for name, other in names.items()})
    # Draw the flights themselves, each with its copies.
    rows = scored.groupBy("flight_id", "DEP_DEL15", "prediction").count().toPandas()
    rng, accuracy, precision = np.random.default_rng(0), [], []
    y, p, n = (rows[c].to_numpy() for c in ("DEP_DEL15", "prediction", "count"))
    for _ in range(1500):
        at = rng.integers(0, len(rows), len(rows))
        accuracy.append(n[at][y[at] == p[at]].sum() / n[at].sum())
        precision.append(n[at][(y[at] == 1) & (p[at] == 1)].sum() / n[at][p[at] == 1].sum())
    for name, sample in (("accuracy", accuracy), ("precision", precision)):
        low, high = np.quantile(sample, [0.025, 0.975])
        assert found[name]["lower"] == pytest.approx(low, abs=0.15 * (high - low)) and found[name]["upper"] == pytest.approx(high, abs=0.15 * (high - low))


def test_intervals_without_a_class_or_rows(spark):
    rows = spark.createDataFrame([(1, 0, 0.2), (2, 0, 0.9), (3, None, 0.1), (4, 1, None)], "k int, y int, s double")
    found = {r["metric"]: r["value"] for r in intervals.metric_intervals(rows, "k", "y", "s").collect()}
    assert found["accuracy"] == 0.5 and found["precision"] == found["recall"] == found["f1"] == 0 and found["auc"] is None
    assert intervals.metric_intervals(rows.limit(0), "k", "y", "s").count() == 0


def test_merged_profiles_are_near_the_exact_ones(spark, sf001):
    table = flights(spark, sf001)
    found = {(r["source_file"], r["column_name"]): r for r in preparation.delivered_file_profiles(spark, sf001).collect()}
    files = [r[0] for r in table.select("source_file").distinct().collect()]
    assert len(found) == (len(files) + 1) * len(table.columns)
    rows = table.toPandas()
    for name, part in [(None, rows), (files[0], rows[rows.source_file == files[0]])]:
        for column in ("flight_id", "TAIL_NUM", "DISTANCE", "AIR_TIME", "MONTH", "ingested_at"):
            row, values = found[name, column], part[column].dropna()
            assert row["rows"] == len(part) and abs(row["distinct_approx"] - values.nunique()) <= max(1.5, 0.05 * values.nunique())
            if column in ("TAIL_NUM", "ingested_at"):
                assert row["median_approx"] is None
            else:
                below, upto = (values < row["median_approx"]).sum(), (values <= row["median_approx"]).sum()
                assert below < upto and below - 0.02 * len(values) - 1 <= len(values) / 2 <= upto + 0.02 * len(values) + 1


def test_only_new_files_are_profiled(spark):
    folder, schema = work_folder(spark, "test-profiles"), "f string, x double"
    first = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("a", None), ("b", 0.0), ("b", -0.0)], schema)
    profiles.add_profiles(first, folder, "f")
    profiles.add_profiles(first.union(spark.createDataFrame([("a", 5.0), ("c", None)], schema)), folder, "f")
    found = {r["f"]: r for r in profiles.merged_profile(spark, folder, "f", by_file=True).where("column_name = 'x'").collect()}
    assert {f: (r["rows"], r["nulls"], r["nans"], r["distinct_approx"], r["median_approx"]) for f, r in found.items()} == {
        "a": (3, 1, 1, 2, 1.0), "b": (2, 0, 0, 1, 0.0), "c": (1, 1, 0, 0, None)}
    both = profiles.merged_profile(spark, folder, "f", files=["a", "c"]).where("column_name = 'x'").first()
    assert (both["f"], both["rows"], both["nulls"], both["median_approx"]) == (None, 4, 2, 1.0)
