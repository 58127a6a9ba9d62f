"""Report operators on small hand-built rows, checked by brute force."""

from __future__ import annotations

import math
import random

from tarmac.operators import reports
from tarmac.operators.partitioning import dealt_by


def _nearest_rank(values: list[float], p: int) -> float:
    ordered = sorted(values)
    return ordered[math.ceil(len(ordered) * p / 100) - 1]


def test_nearest_rank_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # A hot group with many repeated values, a single-row group, a group of
    # ties only, a group whose values are all null, and negative values.
    rows += [("hub", "x", float(rng.randint(-30, 300))) for _ in range(2000)]
    rows += [("one", "x", 12.0)]
    rows += [("tie", "x", 5.0)] * 7
    rows += [("nul", "x", None)] * 3
    rows += [("neg", "y", float(v)) for v in range(-50, 0)]
    rows += [("neg", "y", None)]
    df = spark.createDataFrame(rows, "a string, b string, v double").repartition(5)
    got = {(r["a"], r["b"]): r for r in
           reports.nearest_rank_quantiles(df, ["a", "b"], "v", percents=(1, 50, 90, 99, 100)).collect()}
    groups: dict[tuple, list[float]] = {}
    for a, b, v in rows:
        if v is not None:
            groups.setdefault((a, b), []).append(v)
    assert set(got) == set(groups)
    for key, values in groups.items():
        r = got[key]
        assert r["n"] == len(values)
        assert math.isclose(r["mean"], sum(values) / len(values), rel_tol=1e-12, abs_tol=1e-12)
        for p in (1, 50, 90, 99, 100):
            assert r[f"p{p}"] == _nearest_rank(values, p), (key, p)


def test_hub_split_follows_the_share_of_rows(spark):
    # Airport 1 holds 60 of 100 rows and airport 2 exactly the 30% share,
    # which counts as a hub; airport 9 is missing from the lookup.
    rows = ([("1", 1)] * 30 + [("1", 0)] * 30 + [("2", 1)] * 5 + [("2", 0)] * 25
            + [("3", 0)] * 4 + [("9", 1)] * 6)
    df = spark.createDataFrame(rows, "origin string, label int")
    # Made-up airports; id 2 is listed twice with two states.
    airports = spark.createDataFrame(
        [(1, "TX"), (2, "CA"), (2, "AZ"), (3, "CA")], "airport_id bigint, state_code string")
    got = {(r["state_code"], r["is_hub"]): (r["airports"], r["flights"], r["delayed"])
           for r in reports.rates_by_lookup_state(df, airports, "label", "origin", hub_share_bp=3000).collect()}
    assert got == {("TX", True): (1, 60, 30), ("AZ", True): (1, 30, 5),
                   ("CA", False): (1, 4, 0), (None, False): (1, 6, 6)}


def test_aircraft_legs_on_odd_rows(spark, tmp_path):
    import datetime

    from tarmac.plans import reporting

    d1, d2 = datetime.date(2019, 3, 1), datetime.date(2019, 3, 2)
    nan = float("nan")
    # Made-up legs: tail A flies three legs on d1 (the second delivered twice,
    # the third with a NaN arrival delay) and one on d2; a cancelled leg, a
    # 2018 row, a null tail and a blank tail are left out.
    rows = [
        (1, 2019, "A", d1, 600, 0.0, 20.0, 0.0),
        (2, 2019, "A", d1, 900, 1.0, 5.0, 0.0),
        (2, 2019, "A", d1, 900, 1.0, 5.0, 0.0),
        (3, 2019, "A", d1, 1300, 1.0, nan, 0.0),
        (4, 2019, "A", d2, 700, 0.0, 30.0, 0.0),
        (5, 2019, "A", d1, 1000, None, None, 1.0),
        (6, 2018, "A", d1, 800, 1.0, 50.0, 0.0),
        (7, 2019, None, d1, 800, 1.0, 50.0, 0.0),
        (8, 2019, " ", d1, 800, 1.0, 50.0, 0.0),
    ]
    schema = ("flight_id bigint, YEAR int, TAIL_NUM string, FL_DATE date, CRS_DEP_TIME int, "
              "DEP_DEL15 double, ARR_DELAY double, CANCELLED double")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "flights.parquet"))

    days = {(r["TAIL_NUM"], r["FL_DATE"]): tuple(r)[2:]
            for r in reporting.aircraft_daily_utilization(spark, str(tmp_path)).collect()}
    assert days == {("A", d1): (3, 600, 1300, 2, 1), ("A", d2): (1, 700, 700, 0, 1)}

    chain = {r["previous_leg"]: (r["legs"], r["labelled"], r["delayed"])
             for r in reporting.delay_propagation(spark, str(tmp_path)).collect()}
    # Leg 2 follows a late arrival (20 min), leg 3 an on-time one (5 min).
    assert chain == {"first_leg": (2, 2, 0), "prev_late": (1, 1, 1), "prev_on_time": (1, 1, 1)}


def test_rows_dealt_by_keys_fill_more_partitions_as_they_grow(spark):
    rows = spark.range(4000).selectExpr("id % 1000 as key", "id")
    parts = dealt_by(rows, rows.count(), "key", rows=50).rdd.mapPartitions(lambda part: [[row.key for row in part]]).collect()
    assert len(parts) == 80 and max(map(len, parts)) < 150
    assert sum(len(set(part)) for part in parts) == 1000 and sum(map(len, parts)) == 4000
