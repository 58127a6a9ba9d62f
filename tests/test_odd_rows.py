"""Jobs without reference SQL, run on the tables with nulls, repeated rows and
repeated keys, checked against the laws they promise."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tarmac.operators.cleaning import column_profile
from tarmac.plans import encoding, estimates, evaluation, sampling
from tarmac.plans.common import cleaned_flights, flights


def test_split_and_folds_cover_each_flight_once(spark, odd_dir):
    cleaned = cleaned_flights(spark, odd_dir)
    ids = cleaned.select("flight_id").distinct().count()
    for df, column, values in [(sampling.three_way_split(spark, odd_dir), "split", {"train", "validation", "test"}),
                               (sampling.fold_assignment(spark, odd_dir), "fold", {0, 1, 2, 3, 4})]:
        assert df.count() == ids
        assert df.select("flight_id").distinct().count() == ids
        assert {r[0] for r in df.select(column).distinct().collect()} == values


def test_split_sizes_sum_to_cleaned_rows(spark, odd_dir):
    total = cleaned_flights(spark, odd_dir).count()
    sizes = {r["split"]: r["count"] for r in sampling.split_sizes(spark, odd_dir).collect()}
    assert sum(sizes.values()) == total
    for name, p in [("train", 0.7), ("validation", 0.15), ("test", 0.15)]:
        dup = total - cleaned_flights(spark, odd_dir).select("flight_id").distinct().count()
        assert abs(sizes[name] - p * total) <= 4 * math.sqrt(p * (1 - p) * total) + dup


def test_prepared_test_split_is_untouched(spark, odd_dir):
    prepared = sampling.prepare_splits(spark, odd_dir)
    test = prepared.where("split = 'test'")
    cleaned = cleaned_flights(spark, odd_dir)
    expected = cleaned.join(test.select("flight_id").distinct(), "flight_id", "left_semi")
    assert sorted(test.drop("split", "copy_no").collect()) == sorted(expected.collect())
    assert prepared.groupBy("flight_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0


def test_bernoulli_sample_keeps_copies_together(spark, odd_dir):
    sample = sampling.bernoulli_sample(spark, odd_dir)
    cleaned = cleaned_flights(spark, odd_dir)
    kept = sample.select("flight_id").distinct()
    assert sample.count() == cleaned.join(kept, "flight_id", "left_semi").count()
    m = cleaned.select("flight_id").distinct().count()
    assert abs(kept.count() - 0.25 * m) <= 4 * math.sqrt(0.1875 * m)


def test_capped_sample_and_rebalance_bounds(spark, odd_dir):
    cleaned = cleaned_flights(spark, odd_dir)
    n = cleaned.count()
    capped = sampling.capped_sample(spark, odd_dir).count()
    assert capped <= 50_000 and abs(capped - 0.02 * n) <= 4 * math.sqrt(0.0196 * n) + 10
    p = cleaned.where("DEP_DEL15 = 1").count()
    q = cleaned.where("DEP_DEL15 = 0").count()
    out = {r["DEP_DEL15"]: r["count"] for r in
           sampling.rebalance_training(spark, odd_dir).groupBy("DEP_DEL15").count().collect()}
    assert abs(out[1] - 3 * p) <= 4 * math.sqrt(3 * p) + 3 * (n - cleaned.select("flight_id").distinct().count())
    assert abs(out[0] - 0.3 * q) <= 4 * math.sqrt(0.21 * q) + (n - cleaned.select("flight_id").distinct().count())


def test_binned_auc_matches_exact(spark, odd_dir):
    exact = evaluation.roc_auc_exact(spark, odd_dir).first()
    binned = evaluation.roc_auc_binned(spark, odd_dir).first()
    assert (binned["positives"], binned["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(binned["auc_approx"] - exact["auc"]) <= 1e-3


def test_feature_vectors_have_the_encoded_width(spark, odd_dir):
    vocab = encoding.category_vocabulary(spark, odd_dir)
    width = 5 + sum(r["k"] for r in vocab.select("column_name", "k").distinct().collect())
    vectors = encoding.feature_vectors(spark, odd_dir)
    assert {r[0] for r in vectors.select(F.size("features")).distinct().collect()} == {width}
    dropped = encoding.encoding_dropped_rows(spark, odd_dir).first()
    assert vectors.count() == dropped["kept"]


def test_top_origins_on_odd_rows(spark, odd_dir):
    cleaned = cleaned_flights(spark, odd_dir)
    n = cleaned.count()
    exact = {r[0]: r[1] for r in cleaned.groupBy("ORIGIN_AIRPORT_ID").count().collect()}
    out = {r[0]: r[1] for r in estimates.approx_top_origins(spark, odd_dir).collect()}
    assert max(exact, key=exact.get) in out
    for value, est in out.items():
        assert abs(est - exact[value]) <= 0.005 * n


def test_approximate_column_profile_is_close_to_exact(spark, odd_dir):
    raw = flights(spark, odd_dir)
    exact = {r["column_name"]: r for r in column_profile(raw).collect()}
    approx = {r["column_name"]: r for r in column_profile(raw, exact=False).collect()}
    assert list(exact) == list(approx)
    for name, r in exact.items():
        a = approx[name]
        assert (a["rows"], a["nulls"], a["nans"]) == (r["rows"], r["nulls"], r["nans"])
        assert abs(a["distinct_values"] - r["distinct_values"]) <= 0.05 * r["distinct_values"] + 1
