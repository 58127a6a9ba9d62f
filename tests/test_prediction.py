"""Stored models, calibrated chances and tests on later months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import calibration, metrics


def test_calibration_never_falls_and_meets_the_rates(spark):
    # Made-up scores of 1.5 times the real chance, with ties, a null score and a null label.
    rows = spark.range(40_000).select((F.rand(1) * 0.6).alias("chance")).select(
        (F.round("chance", 3) * 1.5).alias("score"), (F.rand(2) < F.col("chance")).cast("int").alias("label")).cache()
    odd = spark.createDataFrame([(None, 1), (0.5, None)], "score double, label int")
    learned = calibration.fit_calibration(rows.union(odd), "label")
    found = calibration.calibrate(learned, rows).orderBy("score").select("score", "calibrated").collect()
    values = [r["calibrated"] for r in found]
    assert all(a <= b for a, b in zip(values, values[1:]))
    assert sum(abs(r["calibrated"] - r["score"] / 1.5) for r in found) / len(found) < 0.02
    bands = calibration.reliability(calibration.calibrate(learned, rows), "label").orderBy("band").collect()
    assert sum(r["rows"] for r in bands) == 40_000
    for r in bands:
        assert r["band"] / 20 <= r["mean_calibrated"] < (r["band"] + 1) / 20 and r["observed_rate"] == r["positives"] / r["rows"]
        assert r["rows"] < 500 or abs(r["mean_calibrated"] - r["observed_rate"]) < 0.05
    assert [r["mean_raw"] for r in bands] == sorted(r["mean_raw"] for r in bands)


def test_values_at_the_edges_of_bands(spark):
    edges = [b / 20 for b in range(21)]
    rows = spark.createDataFrame([(e, e, 1) for e in edges for _ in range(7)], "score double, calibrated double, label int")
    found = {r["band"]: (r["rows"], r["mean_calibrated"]) for r in calibration.reliability(rows, "label").collect()}
    assert {b: n for b, (n, _) in found.items()} == {**{b: 7 for b in range(19)}, 19: 14}
    assert all(found[b][1] == edges[b] for b in range(19))


def test_without_rows_to_learn_from_scores_stay(spark):
    none = spark.createDataFrame([], "score double, label int")
    assert calibration.fit_calibration(none, "label") is None
    assert calibration.calibrate(None, spark.createDataFrame([(0.3, 1)], "score double, label int")).first()["calibrated"] == 0.3


def test_one_pass_gives_the_metrics_of_separate_ones(spark):
    rows = spark.range(3000).select((F.rand(1) < 0.3).cast("int").alias("y"), F.round(F.rand(2), 2).alias("s")).withColumn("p", (F.col("s") > 0.5).cast("double"))
    rows = rows.union(spark.createDataFrame([(None, 0.5, 1.0), (1, None, 0.0), (0, 0.2, None)], "y int, s double, p double")).cache()
    found = metrics.evaluate(rows, "y", "p", score="s", digits=None)
    assert found == {**metrics.summarize(metrics.pair_counts(rows, "y", "p")), "auc": metrics.auc_value(rows, "y", "s")}
