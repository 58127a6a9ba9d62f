from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tarmac.functions.scores import threshold_prediction
from tarmac.operators import metrics

# Three positives and seven negatives; 0.6 and 0.4 are tied across classes.
POSITIVE_SCORES = [0.9, 0.6, 0.4]
NEGATIVE_SCORES = [0.7, 0.6, 0.4, 0.3, 0.2, 0.1, 0.1]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, s) for s in POSITIVE_SCORES] + [(0, s) for s in NEGATIVE_SCORES]
    return spark.createDataFrame(rows, "label int, score double").repartition(3)


def brute_force_auc(pos, neg):
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_exact_auc_counts_ties_half(scored):
    row = metrics.roc_auc(scored, "label", "score").first()
    assert (row["positives"], row["negatives"]) == (3, 7)
    assert row["auc"] == pytest.approx(17 / 21)
    assert row["auc"] == pytest.approx(brute_force_auc(POSITIVE_SCORES, NEGATIVE_SCORES))


def test_exact_auc_matches_mllib_without_binning(scored):
    mllib = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", numBins=0)
    ours = metrics.roc_auc(scored, "label", "score").first()["auc"]
    assert ours == pytest.approx(mllib.evaluate(scored.withColumn("label", F.col("label").cast("double"))))


def test_binned_auc_is_exact_with_few_distinct_scores(scored):
    row = metrics.roc_auc_binned(scored, "label", "score").first()
    assert row["auc_approx"] == pytest.approx(17 / 21)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], "label int, score double")
    assert metrics.roc_auc(df, "label", "score").first()["auc"] is None
    assert metrics.roc_auc_binned(df, "label", "score").first()["auc_approx"] is None


def test_auc_over_many_buckets_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(int(rng.random() < 0.3), round(rng.random(), 3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "label int, score double").repartition(5)
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    ours = metrics.roc_auc(df, "label", "score").first()["auc"]
    assert ours == pytest.approx(brute_force_auc(pos, neg), abs=1e-12)
    approx = metrics.roc_auc_binned(df, "label", "score").first()["auc_approx"]
    assert abs(approx - ours) <= 1e-3


@pytest.mark.parametrize("threshold, cells, accuracy, wprec, wf1, pprec, prec, pf1", [
    (0.5, (2, 5, 2, 1), 0.7, 0.733333, 0.709890, 0.5, 0.666667, 0.571429),
    (0.2, (3, 3, 4, 0), 0.6, 0.828571, 0.6, 0.428571, 1.0, 0.6),
])
def test_class_metrics(scored, threshold, cells, accuracy, wprec, wf1, pprec, prec, pf1):
    df = scored.withColumn("prediction", threshold_prediction("score", threshold))
    counts = metrics.confusion(df, "label", "prediction").first()
    assert (counts["tp"], counts["tn"], counts["fp"], counts["fn"]) == cells
    row = metrics.class_metrics(df, "label", "prediction").first()
    assert row["accuracy"] == pytest.approx(accuracy)
    assert row["weighted_recall"] == pytest.approx(accuracy)
    assert row["weighted_precision"] == pytest.approx(wprec, abs=1e-6)
    assert row["weighted_f1"] == pytest.approx(wf1, abs=1e-6)
    pos = metrics.positive_class_metrics(df, "label", "prediction").first()
    assert pos["positive_precision"] == pytest.approx(pprec, abs=1e-6)
    assert pos["positive_recall"] == pytest.approx(prec, abs=1e-6)
    assert pos["positive_f1"] == pytest.approx(pf1, abs=1e-6)
    for name, metric in [("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1")]:
        mllib = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert row[name] == pytest.approx(mllib.evaluate(df.withColumn("label", F.col("label").cast("double"))))


def test_always_zero_baseline(scored):
    df = scored.withColumn("prediction", F.lit(0.0))
    values = metrics.evaluate(df, "label", "prediction", digits=None)
    assert (values["tp"], values["tn"], values["fp"], values["fn"]) == (0, 7, 0, 3)
    assert values["accuracy"] == pytest.approx(0.7)
    assert values["weighted_precision"] == pytest.approx(0.49)
    assert values["weighted_f1"] == pytest.approx(0.576471, abs=1e-6)
    assert values["positive_precision"] == 0 and values["positive_f1"] == 0
    assert values["auc"] is None


def test_null_rows_fall_in_no_cell(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 1.0), (0, None), (0, 0.0)], "label int, prediction double")
    counts = metrics.confusion(df, "label", "prediction").first()
    assert (counts["tp"], counts["tn"], counts["fp"], counts["fn"]) == (1, 1, 0, 0)
    assert metrics.class_metrics(df, "label", "prediction").first()["rows"] == 2


def test_threshold_sweep_laws(scored):
    out = metrics.threshold_sweep(scored, "label", "score", [0.05 * i for i in range(1, 20)]).orderBy("t").collect()
    assert len(out) == 19
    for a, b in zip(out, out[1:]):
        assert b["tp"] <= a["tp"] and b["fp"] <= a["fp"]
    assert {r["tp"] + r["fn"] for r in out} == {3}


def test_roc_curve_reaches_one(scored):
    out = metrics.roc_curve(scored, "label", "score").orderBy("score").collect()
    assert out[0]["tpr"] == 1.0 and out[0]["fpr"] == 1.0
    assert [r["score"] for r in out] == sorted({*POSITIVE_SCORES, *NEGATIVE_SCORES})


def test_ranking_is_the_same_for_any_bucket_count(spark):
    import random

    rng = random.Random(11)
    rows = [(int(rng.random() < 0.4), round(rng.random(), 4)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "label int, score double").repartition(4)
    neg_scores = sorted(s for y, s in rows if y == 0)
    pos_scores = sorted(s for y, s in rows if y == 1)
    for buckets in (2, 64, 700):
        ranked, p, n = metrics.ranked_scores(df, "label", "score", buckets=buckets)
        assert (p, n) == (len(pos_scores), len(neg_scores))
        for r in ranked.collect():
            assert r["neg_below"] == sum(1 for s in neg_scores if s < r["score"])
            assert r["pos_below"] == sum(1 for s in pos_scores if s < r["score"])
