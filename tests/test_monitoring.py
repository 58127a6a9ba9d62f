"""Drift, importance of inputs, recent delays and differing snapshots."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tarmac.operators import drift, importance, snapshots
from tarmac.plans import monitoring
from tarmac.operators.features import calendar_complete
from tarmac.session import work_folder
from tarmac.sources.tables import write_table


def test_drift_of_values_in_many_ranges(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, 4]), rng.choice(["a", "A", " a", None]), rng.choice([None, round(rng.gauss(0, 3), 2)])) for _ in range(900)]
    df = spark.createDataFrame(rows, "period int, kind string, size double")
    # Without adaptive execution each of the eight ranges keeps a partition of its own.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = {(r["feature"], r["period"]): r for r in drift.drift_by_period(df, "period", [1, 2, 3, 4], ["kind"], ["size"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert set(found) == {(f, p) for f in ("kind", "size") for p in (2, 4)}
    for (feature, period), row in found.items():
        place = 1 if feature == "kind" else 2
        now, before = [r[place] for r in rows if r[0] == period], [r[place] for r in rows if r[0] < period]
        if feature == "kind":
            expected = sum(abs(now.count(v) / len(now) - before.count(v) / len(before)) for v in {*now, *before}) / 2
        else:
            now_, before_ = ([-1e9 if v is None else v for v in side] for side in (now, before))
            expected = max(abs(sum(v <= x for v in now_) / len(now) - sum(v <= x for v in before_) / len(before)) for x in {*now_, *before_})
        assert row["drift"] == pytest.approx(expected)
        assert row["unseen_share"] == pytest.approx(sum(v not in set(before) for v in now) / len(now))
        assert (row["period_rows"], row["earlier_rows"]) == (len(now), len(before))


def test_drift_without_earlier_rows(spark):
    df = spark.createDataFrame([(3, "a", 1.0)], "period int, kind string, size double")
    for rows in (df, df.limit(0)):
        assert drift.drift_by_period(rows, "period", [1, 2, 3], ["kind"], ["size"]).collect() == []


def test_recent_delays_cross_midnight_and_ignore_the_flight_itself(spark):
    day, after = date(2019, 3, 1), date(2019, 3, 2)
    rows = [
        (1, 2019, 7, day, 2330, 20.0, 1.0),    # leaves at 23:50
        (2, 2019, 7, day, 2400, -5.0, 0.0),    # due at midnight, leaves at 23:55
        (3, 2019, 7, after, 100, -2.0, 0.0),   # sees flights 1 and 2, not itself
        (3, 2019, 7, after, 100, -2.0, 0.0),   # delivered twice
        (4, 2019, 7, after, 250, None, None),  # 23:50 is three hours before: still counts
        (5, 2019, 7, after, 251, float("nan"), 0.0),
        (6, 2019, 7, after, 1275, 0.0, 0.0),   # no clock time
        (7, 2019, None, after, 100, 0.0, 0.0),
        (8, 2019, 8, after, 100, 0.0, None)]
    df = spark.createDataFrame(rows, "flight_id long, YEAR int, ORIGIN_AIRPORT_ID long, FL_DATE date, CRS_DEP_TIME int, DEP_DELAY double, DEP_DEL15 double")
    found = {r["flight_id"]: tuple(r)[1:] for r in monitoring.recent_delays(df).collect()}
    assert found == {1: (0, 0, None), 2: (1, 1, 1.0), 3: (2, 1, 0.5), 4: (3, 1, 1 / 3), 5: (2, 0, 0.0), 8: (0, 0, None)}


def test_snapshots_of_other_column_order_and_copies(spark):
    older = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "a int, b string")
    newer = spark.createDataFrame([(None, 1), ("b", 2), ("C", 3)], "b string, a int")
    paths = [write_table(df, work_folder(spark, "test-snapshot")) for df in (older, newer)]
    assert {tuple(r) for r in snapshots.compare_snapshots(spark, *paths).collect()} == {(1, None, 2, 1), (3, "c", 1, 0), (3, "C", 0, 1)}
    assert snapshots.compare_snapshots(spark, paths[0], paths[0]).count() == 0
