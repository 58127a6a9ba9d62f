from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.operators import features
from tarmac.plans import encoding
from tarmac.spec import TableSpec

SPEC = TableSpec(key="id", label="y", guard=None, calendar=(), categorical=("k",),
                 measures=("x", "z"), scaled=("x", "z"))


@pytest.fixture(scope="module")
def model(spark):
    fit = spark.createDataFrame([(1, "b", 1.0, 7.0), (2, "a", 2.0, 7.0), (3, "c", 3.0, 7.0), (4, "c", 6.0, 7.0)],
                                "id int, k string, x double, z double")
    return features.fit_features(fit, SPEC)


def test_vocabulary_by_falling_count_then_text(model):
    assert model.vocabularies == {"k": ["c", "a", "b"]}
    assert model.std["x"] == pytest.approx(2.1602, abs=1e-4)
    assert model.std["z"] == 0.0


def test_unseen_and_null_categories_set_no_slot(spark, model):
    rows = spark.createDataFrame([(10, "b", 1.0, 7.0), (11, "zz", 2.0, 7.0), (12, None, 2.0, 7.0)],
                                 "id int, k string, x double, z double")
    out = {r["id"]: r["f"] for r in model.transform(rows).select("id", vector_to_array("features").alias("f")).collect()}
    assert out[10] == pytest.approx([0.4629, 0.0, 0.0, 0.0, 1.0], abs=1e-4)
    assert out[11] == pytest.approx([0.9258, 0.0, 0.0, 0.0, 0.0], abs=1e-4)
    assert out[12] == pytest.approx([0.9258, 0.0, 0.0, 0.0, 0.0], abs=1e-4)
    entries = sorted((r["id"], r["position"]) for r in model.entries(rows, "id").collect())
    assert entries == [(10, 0), (10, 4), (11, 0), (12, 0)]


def test_entries_match_dense_vectors_on_flights(spark, sf001):
    dense = encoding.feature_vectors(spark, sf001).dropDuplicates(["flight_id"])
    from_dense = (dense.select("flight_id", F.posexplode("features").alias("position", "value"))
                       .where("value <> 0").select("flight_id", F.col("position").cast("int"), "value"))
    entries = encoding.feature_vector_entries(spark, sf001)
    a = sorted((r[0], r[1], round(r[2], 9)) for r in from_dense.collect())
    b = sorted((r[0], r[1], round(r[2], 9)) for r in entries.collect())
    assert a == b


def test_vocabulary_query_matches_indexer(spark, sf001):
    model, _ = encoding.fitted_encoding(spark, sf001)
    vocab = encoding.category_vocabulary(spark, sf001)
    for column, labels in model.vocabularies.items():
        got = [r["value"] for r in vocab.where(F.col("column_name") == column).orderBy("index").collect()]
        assert got == labels


def test_scale_stats_match_scaler(spark, sf001):
    model, _ = encoding.fitted_encoding(spark, sf001)
    stats = {r["feature"]: r["std"] for r in encoding.numeric_scaler_stats(spark, sf001).collect()}
    for name, std in model.std.items():
        assert stats[name] == pytest.approx(std, rel=1e-9)
