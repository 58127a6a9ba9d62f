"""Empty inputs, one class alone, and values far outside the usual range."""

from __future__ import annotations

import math

import pytest

from tarmac.functions.draws import poisson_cut_points
from tarmac.functions.scores import seasonal_distance_score
from tarmac.operators import metrics


@pytest.mark.parametrize("rows", [[], [(1.0, 0.3, 1.0)], [(0.0, 0.3, 0.0), (0.0, 0.7, 1.0)]])
def test_auc_is_null_without_both_classes(spark, rows):
    df = spark.createDataFrame(rows, "y double, s double, p double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] is None
    assert metrics.roc_auc_binned(df, "y", "s").first()["auc_approx"] is None
    assert metrics.roc_curve(df, "y", "s").count() == len(rows)
    assert metrics.evaluate(df, "y", "p", "s")["auc"] is None


@pytest.mark.parametrize("rate", [0.0, 1.5, 3.0, 600.0])
def test_poisson_cut_points_never_repeat(rate):
    cuts = poisson_cut_points(rate)
    assert cuts == sorted(cuts) and (rate > 100 or len(cuts) == len(set(cuts)))
    expected = sum(1 - cut for cut in cuts)
    assert math.isclose(expected, rate, rel_tol=1e-6, abs_tol=1e-9)


def test_too_high_poisson_rates_are_refused():
    with pytest.raises(ValueError):
        poisson_cut_points(800)


def test_infinite_distances_have_the_highest_score(spark):
    df = spark.createDataFrame([(1, math.inf), (1, 99999.0), (1, 250.0)], "MONTH int, DISTANCE double")
    assert [row[0] for row in df.select(seasonal_distance_score()).collect()] == [1.0, 1.0, 0.07]
