from __future__ import annotations

import math

from pyspark.sql import functions as F

from tarmac.operators import sketches
from tarmac.plans import estimates
from tarmac.plans.common import cleaned_flights


def test_heavy_hitters_bounds_against_exact_counts(spark):
    # Value 0 holds a third of the rows, values 1..4 about 5% each, the rest are rare.
    rows = [(0,)] * 3000 + [(v,) for v in range(1, 5) for _ in range(450)] + [(v,) for v in range(5, 4205)]
    df = spark.createDataFrame(rows, "v int").repartition(6)
    n = len(rows)
    out = {r["value"]: r["count_approx"] for r in
           sketches.heavy_hitters(df, F.col("v"), 0.02, 200).collect()}
    exact = {}
    for (v,) in rows:
        exact[str(v)] = exact.get(str(v), 0) + 1
    for value, count in exact.items():
        if count >= 0.02 * n:
            assert value in out
        if count < 0.015 * n:
            assert value not in out
    for value, est in out.items():
        assert exact[value] - n / 201 <= est <= exact[value]


def test_top_origins_on_flights(spark, sf001):
    cleaned = cleaned_flights(spark, sf001)
    n = cleaned.count()
    exact = {r["ORIGIN_AIRPORT_ID"]: r["count"] for r in cleaned.groupBy("ORIGIN_AIRPORT_ID").count().collect()}
    out = {r["ORIGIN_AIRPORT_ID"]: r["count_approx"] for r in estimates.approx_top_origins(spark, sf001).collect()}
    hub = max(exact, key=exact.get)
    assert hub in out
    for value, count in exact.items():
        if count >= 0.02 * n:
            assert value in out
        if count < 0.015 * n:
            assert value not in out
    for value, est in out.items():
        assert abs(est - exact[value]) <= 0.005 * n


def test_distinct_estimates_within_five_percent(spark, sf001):
    row = estimates.approx_distinct_routes(spark, sf001).first()
    from tarmac.operators.cleaning import clean
    from tarmac.plans.common import flights
    from tarmac.spec import FLIGHTS

    cleaned = clean(flights(spark, sf001), FLIGHTS, extra=("TAIL_NUM",))
    routes = cleaned.select("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID").distinct().count()
    tails = cleaned.where(F.col("TAIL_NUM").isNotNull()).select("TAIL_NUM").distinct().count()
    assert abs(row["routes_approx"] - routes) <= 0.05 * routes
    assert abs(row["tails_approx"] - tails) <= 0.05 * tails


def test_quantiles_within_rank_error(spark, sf001):
    cleaned = cleaned_flights(spark, sf001)
    values = {}
    for r in cleaned.select("OP_UNIQUE_CARRIER", "DISTANCE").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in estimates.approx_distance_quantiles(spark, sf001).collect():
        xs = sorted(values[r["OP_UNIQUE_CARRIER"]])
        n = len(xs)
        lo = sum(1 for x in xs if x < r["distance_q"])
        hi = sum(1 for x in xs if x <= r["distance_q"])
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, n)
        assert not math.isnan(r["air_time_q"])
