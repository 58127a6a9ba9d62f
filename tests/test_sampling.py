from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions.draws import poisson_cut_points, uniform
from tarmac.operators import sampling
from tarmac.plans import sampling as sampling_plans


@pytest.fixture(scope="module")
def rows(spark):
    # Keys 0..19999 with label 1 on every fifth key; keys 0..99 appear twice as copies.
    data = [(k, int(k % 5 == 0)) for k in range(20_000)] + [(k, int(k % 5 == 0)) for k in range(100)]
    return spark.createDataFrame(data, "k bigint, y int")


def draws(df, purpose, seed):
    return {r["k"]: r["u"] for r in df.select("k", uniform(purpose, seed, F.col("k")).alias("u")).distinct().collect()}


def test_split_is_independent_of_partitioning(rows):
    a = sampling.assign_split(rows, "k").select("k", "split").distinct()
    b = sampling.assign_split(rows.repartition(7, "y"), "k").select("k", "split").distinct()
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("k").count().where("count > 1").count() == 0


def test_split_shares_within_bounds(rows):
    counts = {r["split"]: r["count"] for r in
              sampling.assign_split(rows.select("k").distinct(), "k").groupBy("split").count().collect()}
    m = 20_000
    for name, p in [("train", 0.7), ("validation", 0.15), ("test", 0.15)]:
        assert abs(counts[name] - p * m) <= 4 * math.sqrt(p * (1 - p) * m)


def test_oversample_matches_brute_force(rows):
    positives = rows.where("y = 1")
    out = sampling.oversample(positives, "k", 3.0, 42)
    got = {r["k"]: r["n"] for r in out.groupBy("k").agg(F.max("copy_no").alias("n")).collect()}
    cuts = poisson_cut_points(3.0)
    u = draws(positives, "copies", 42)
    expected = {k: bisect.bisect_right(cuts, v) for k, v in u.items()}
    assert got == {k: n for k, n in expected.items() if n > 0}
    # Copy numbers run 1..n without gaps.
    assert out.groupBy("k").agg(F.count("*").alias("c"), F.countDistinct("copy_no").alias("d")) \
              .where("c <> d").count() == sum(1 for k in range(0, 100, 5) if expected.get(k, 0) > 0)


def test_poisson_cut_points_are_a_cdf():
    cuts = poisson_cut_points(3.0)
    assert cuts[0] == pytest.approx(math.exp(-3.0))
    assert all(a < b for a, b in zip(cuts, cuts[1:]))
    assert cuts[-1] > 1 - 1e-15


def test_rebalance_rates_within_bounds(rows):
    out = sampling.rebalance(rows, "y", "k", sampling.Rates(3.0, 0.3), 42)
    by = {r["y"]: r["count"] for r in out.groupBy("y").count().collect()}
    p = rows.where("y = 1").count()
    q = rows.where("y = 0").count()
    assert abs(by[1] - 3 * p) <= 4 * math.sqrt(3 * p) + 60
    assert abs(by[0] - 0.3 * q) <= 4 * math.sqrt(0.21 * q) + 60


def test_prepare_splits_keeps_test_untouched(rows):
    out = sampling.prepare_splits(rows, "y", "k", {"train": sampling.Rates(3.0, 0.3),
                                                   "validation": sampling.Rates(3.0, 0.3)})
    assert out.groupBy("k").agg(F.countDistinct("split").alias("s")).where("s > 1").count() == 0
    test_rows = out.where("split = 'test'")
    assert test_rows.where("copy_no <> 1").count() == 0
    test_keys = test_rows.select("k").distinct()
    assert test_rows.count() == rows.join(test_keys, "k", "left_semi").count()


def test_capped_sample_is_exact_and_smallest(rows):
    out = sampling.capped_sample(rows, "k", 0.5, 300, seed=42)
    keys = [r["k"] for r in out.collect()]
    assert len(keys) == 300
    u = draws(rows, "sample", 42)
    kept = sorted((v, k) for k, v in u.items() if v < 0.5)
    # Copies share a draw, so the 300 smallest rows may include both copies of a key.
    expected = []
    for v, k in kept:
        expected += [k] * (2 if k < 100 else 1)
    assert sorted(keys) == sorted(expected[:300])


def test_capped_sample_below_cap_keeps_all_drawn(rows):
    out = sampling.capped_sample(rows, "k", 0.01, 50_000, seed=42)
    u = draws(rows, "sample", 42)
    expected = sum((2 if k < 100 else 1) for k, v in u.items() if v < 0.01)
    assert out.count() == expected


def test_folds_cover_zero_to_four(rows):
    out = sampling.assign_fold(rows.select("k").distinct(), "k", 5)
    counts = {r["fold"]: r["count"] for r in out.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2, 3, 4}
    for c in counts.values():
        assert abs(c - 4000) <= 4 * math.sqrt(0.16 * 20_000)


def test_split_label_balance_on_flights(spark, sf001):
    out = {(r["split"], r["DEP_DEL15"]): r["count"]
           for r in sampling_plans.split_label_balance(spark, sf001).collect()}
    split = sampling_plans.split_sizes(spark, sf001).collect()
    sizes = {r["split"]: r["count"] for r in split}
    assert out[("test", 0)] + out[("test", 1)] == sizes["test"]


def test_undersampling_keeps_the_rows_drawn(rows):
    u = draws(rows, "copies", 42)
    expected = sum((2 if k < 100 else 1) for k, v in u.items() if v < 0.3)
    assert sampling.undersample(rows, "k", 0.3).count() == expected
