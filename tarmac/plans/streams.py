"""Streaming jobs over the flight tables: continuous cleaning, running
monthly delay counts, deduplication of repeated deliveries, corrections
upserted into the current flights table, and windowed delay counts.

Each function streams a table of the folder (every Parquet file matching
the table's name, so files added later are picked up by the next run),
keeps its checkpoint and output in a new folder below the session's
checkpoint folder, processes everything available and returns the output.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.cleaning import dedup_by_key
from tarmac.plans.common import CLEANED_FLIGHTS_SQL
from tarmac.plans.corrections import CORRECTED, FLIGHT_UPDATES_MERGE_SQL
from tarmac.plans.preparation import CLEAN_TABLE_SQL, FLIGHT_DEDUP_SQL
from tarmac.session import checkpoint_root, work_folder
from tarmac.sources.tables import read_named, read_table, table_path
from tarmac.spec import FLIGHTS
from tarmac.streaming import flights as streams

KEY = "flight_id"


def table_files(tables_dir: str, name: str) -> str:
    """Glob of the Parquet files of one table, usable as a streaming source."""
    return table_path(tables_dir, name) + "*"


def streaming_flight_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean flight rows as they are loaded, appending to the cleaned table."""
    run = work_folder(spark, "streaming_flight_cleaning")
    schema = read_named(spark, tables_dir, "flights").schema
    streams.run_cleaning(spark, table_files(tables_dir, "flights"), schema, FLIGHTS, f"{run}/cleaned",
                         f"{run}/checkpoint").awaitTermination()
    return read_table(spark, f"{run}/cleaned")


STREAMING_FLIGHT_CLEANING_SQL = CLEAN_TABLE_SQL


def streaming_delay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of cleaned and delayed flights per month 1..12."""
    run = work_folder(spark, "streaming_delay_counts")
    schema = read_named(spark, tables_dir, "flights").schema
    streams.run_delay_counts(spark, table_files(tables_dir, "flights"), schema, FLIGHTS, f"{run}/counts",
                             f"{run}/checkpoint").awaitTermination()
    return streams.latest_counts(spark, f"{run}/counts")


STREAMING_DELAY_COUNTS_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT MONTH, count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed
FROM cleaned WHERE MONTH BETWEEN 1 AND 12 GROUP BY MONTH"""


def streaming_dedup_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit each flight once as rows are loaded, dropping repeated deliveries."""
    run = work_folder(spark, "streaming_dedup_flights")
    schema = read_named(spark, tables_dir, "flights").schema
    streams.run_dedup(spark, table_files(tables_dir, "flights"), schema, KEY, "ingested_at",
                      f"{run}/flights", f"{run}/checkpoint").awaitTermination()
    return streams.emitted(spark, f"{run}/flights", schema)


STREAMING_DEDUP_FLIGHTS_SQL = FLIGHT_DEDUP_SQL


def streaming_updates_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store flights as the current table, then apply corrections as they arrive."""
    run = work_folder(spark, "streaming_updates_upsert")
    checkpoint_root(spark)
    current = streams.init_current(dedup_by_key(read_named(spark, tables_dir, "flights"), KEY),
                                   f"{run}/current")
    schema = read_named(spark, tables_dir, "flight_updates").schema
    streams.run_upserts(spark, table_files(tables_dir, "flight_updates"), schema, current,
                        f"{run}/checkpoint", KEY).awaitTermination()
    return streams.read_current(spark, current, KEY, CORRECTED)


STREAMING_UPDATES_UPSERT_SQL = FLIGHT_UPDATES_MERGE_SQL


def streaming_windowed_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and delayed departures per origin airport in hourly windows of
    scheduled departure, rows later than a two-day watermark dropped."""
    run = work_folder(spark, "streaming_windowed_delays")
    schema = read_named(spark, tables_dir, "flights").schema
    streams.run_windowed_delays(spark, table_files(tables_dir, "flights"), schema, f"{run}/windows",
                                f"{run}/checkpoint").awaitTermination()
    return streams.latest_windows(spark, f"{run}/windows")


# A table read as one micro-batch has no late rows, so every row is in a window.
STREAMING_WINDOWED_DELAYS_SQL = """
WITH timed AS (
  SELECT ORIGIN_AIRPORT_ID, DEP_DEL15,
         CAST(FL_DATE AS TIMESTAMP) + to_hours(CAST(floor(CRS_DEP_TIME / 100) AS BIGINT))
           + to_minutes(CAST(CRS_DEP_TIME % 100 AS BIGINT)) AS departure
  FROM flights
  WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND FL_DATE IS NOT NULL AND CRS_DEP_TIME IS NOT NULL),
windows AS (
  SELECT ORIGIN_AIRPORT_ID, date_trunc('hour', departure) AS window_start,
         date_trunc('hour', departure) + INTERVAL 1 HOUR AS window_end,
         count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed
  FROM timed GROUP BY 1, 2, 3)
SELECT * FROM windows"""
