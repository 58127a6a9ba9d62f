"""Approximate summaries of cleaned flights in bounded memory: distinct
routes and aircraft, distance and air-time quantiles per carrier, and the
origin airports that each hold a large share of flights.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import sketches
from tarmac.operators.cleaning import clean
from tarmac.plans.common import cleaned_flights, flights
from tarmac.spec import FLIGHTS

TOP_ORIGIN_SHARE = 0.02


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate numbers of distinct routes and distinct aircraft among cleaned flights."""
    cleaned = clean(flights(spark, tables_dir), FLIGHTS, extra=("TAIL_NUM",))
    out = sketches.approx_distinct(cleaned, {
        "routes_approx": F.struct("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"),
        "tails_approx": F.col("TAIL_NUM"),
    })
    return out.select(*[F.col(c).cast("bigint") for c in out.columns])


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distance and air time per carrier."""
    return sketches.approx_quantiles(cleaned_flights(spark, tables_dir), "OP_UNIQUE_CARRIER",
                                     {"distance_q": "DISTANCE", "air_time_q": "AIR_TIME"}, [0.5, 0.9, 0.99])


def approx_top_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin airports holding at least 2% of cleaned flights, with approximate counts."""
    out = sketches.heavy_hitters(cleaned_flights(spark, tables_dir), F.col("ORIGIN_AIRPORT_ID"), TOP_ORIGIN_SHARE)
    return out.select(F.col("value").alias("ORIGIN_AIRPORT_ID"), F.col("count_approx").cast("bigint"))
