"""Shared inputs of the flight jobs: the raw tables and the cleaned flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.cleaning import clean
from tarmac.sources.tables import read_named
from tarmac.spec import FLIGHTS

# DuckDB reference SQL for the cleaned flights, used as a common table
# expression by the other reference queries: the year guard, no null or NaN
# in the required columns, a 0/1 label and positive air time and distance.
CLEANED_FLIGHTS_SQL = """
cleaned AS (
  SELECT flight_id,
         CAST(MONTH AS INTEGER) AS MONTH,
         CAST(DAY_OF_MONTH AS INTEGER) AS DAY_OF_MONTH,
         CAST(DAY_OF_WEEK AS INTEGER) AS DAY_OF_WEEK,
         OP_UNIQUE_CARRIER,
         CAST(ORIGIN_AIRPORT_ID AS VARCHAR) AS ORIGIN_AIRPORT_ID,
         CAST(DEST_AIRPORT_ID AS VARCHAR) AS DEST_AIRPORT_ID,
         AIR_TIME, DISTANCE,
         CAST(DEP_DEL15 AS INTEGER) AS DEP_DEL15
  FROM flights
  WHERE YEAR = 2019
    AND DEP_DEL15 IS NOT NULL AND NOT isnan(DEP_DEL15)
    AND AIR_TIME IS NOT NULL AND NOT isnan(AIR_TIME)
    AND DISTANCE IS NOT NULL AND NOT isnan(DISTANCE)
    AND OP_UNIQUE_CARRIER IS NOT NULL
    AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL
    AND DEP_DEL15 IN (0, 1) AND AIR_TIME > 0 AND DISTANCE > 0
)"""


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "flights")


def cleaned_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights: flight_id plus the nine modelling columns."""
    return clean(flights(spark, tables_dir), FLIGHTS)
