"""Applying the flight correction feed to the current flights table.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.rules import passes_cleaning
from tarmac.operators.cleaning import dedup_by_key
from tarmac.operators.history import version_history
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.merge import apply_changes, latest_changes
from tarmac.session import work_folder
from tarmac.sources.tables import bucketed, read_named, read_table, write_table
from tarmac.spec import FLIGHTS

KEY = "flight_id"
CHANGE_ORDER = ["changed_at", "update_id"]
CORRECTED = ["DEP_DELAY", "DEP_DEL15", "CANCELLED", "AIR_TIME"]


def merge_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The current flights after applying the latest change of each flight."""
    return apply_changes(current, latest_changes(updates, KEY, CHANGE_ORDER), KEY, CORRECTED)


def flight_updates_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store flights (copies collapsed) as the current table, merge the
    corrections into it as a new stored version and return that version."""
    store = work_folder(spark, "current_flights")
    flights = read_named(spark, tables_dir, "flights")
    with bucketed(flights, KEY, f"{store}/v0", lambda dealt: dedup_by_key(dealt, KEY)) as base:
        merged = merge_updates(base, read_named(spark, tables_dir, "flight_updates"))
        return read_table(spark, write_table(merged, f"{store}/v1"))


def flight_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each flight's record with the period it was valid, stored as a table.

    ``operators.history.as_of`` gives the flights valid at a moment from it.
    """
    history = version_history(read_named(spark, tables_dir, "flights"), read_named(spark, tables_dir, "flight_updates"), KEY, CORRECTED)
    return read_table(spark, write_table(history, work_folder(spark, "flight_version_history")))


def _monthly(flights: DataFrame) -> Column:
    """The flight's month if it counts in reports, else null."""
    counts = passes_cleaning(flights, FLIGHTS) & F.col("MONTH").between(1, 12)
    return F.when(counts, F.col("MONTH").cast("int"))


def delay_report(flights: DataFrame) -> DataFrame:
    """Flights and delayed flights per month, over flights that pass the cleaning rules."""
    return (flights.select(_monthly(flights).alias("MONTH"), FLIGHTS.label).where("MONTH is not null")
            .groupBy("MONTH").agg(F.count("*").alias("flights"), F.count_if(F.col(FLIGHTS.label) == 1).alias("delayed")))


def report_corrections(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """What corrections add to each month of ``delay_report``: signed ``flights`` and ``delayed``, and how many
    flights became or ceased to be delayed.

    Only corrected flights are looked at: their old values are subtracted and
    their new ones added, so a published report is brought up to date without
    counting all flights again. ``flights`` has one row for each flight.
    """
    latest = latest_changes(updates.select(KEY, *CHANGE_ORDER, "change_type", *CORRECTED), KEY, CHANGE_ORDER)
    changed = broadcast_if_small(latest.select(KEY), materialize=True)
    before = flights.join(changed, KEY, "left_semi")
    after = apply_changes(before, latest, KEY, CORRECTED)
    label = F.col(FLIGHTS.label) == 1
    signed = (before.select(KEY, _monthly(before).alias("MONTH"), label.alias("delayed"), F.lit(-1).alias("sign"))
              .union(after.select(KEY, _monthly(after).alias("MONTH"), label, F.lit(1))).where("MONTH is not null"))
    # A flight's month never changes, so both its counts meet in one group.
    flips = signed.groupBy(KEY, "MONTH").agg(
        F.sum("sign").alias("flights"), F.sum(F.col("sign") * F.col("delayed").cast("int")).alias("delayed"), F.count("*").alias("sides"))
    return flips.groupBy("MONTH").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
        F.count_if(F.expr("sides = 2 and delayed = 1")).alias("newly_delayed"), F.count_if(F.expr("sides = 2 and delayed = -1")).alias("no_longer_delayed"))


def corrected_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's delays as delivered and after corrections, to know which published reports no longer hold."""
    flights = dedup_by_key(read_named(spark, tables_dir, "flights"), KEY)
    change = report_corrections(flights, read_named(spark, tables_dir, "flight_updates")).select(
        "MONTH", F.col("flights").alias("more"), F.col("delayed").alias("more_delayed"), "newly_delayed", "no_longer_delayed")
    report = delay_report(flights).join(change, "MONTH", "full").na.fill(0)
    before, delayed_before = F.col("flights"), F.col("delayed")
    after, delayed_after = before + F.col("more"), delayed_before + F.col("more_delayed")
    return report.select(
        "MONTH", before.alias("flights_before"), delayed_before.alias("delayed_before"), F.try_divide(delayed_before, before).alias("rate_before"),
        after.alias("flights_after"), delayed_after.alias("delayed_after"), F.try_divide(delayed_after, after).alias("rate_after"),
        "newly_delayed", "no_longer_delayed")


FLIGHT_UPDATES_MERGE_SQL = """
WITH base AS (SELECT DISTINCT * FROM flights),
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM flight_updates)
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT b.flight_id, b.YEAR, b.MONTH, b.DAY_OF_MONTH, b.DAY_OF_WEEK, b.FL_DATE, b.OP_UNIQUE_CARRIER,
       b.OP_CARRIER_FL_NUM, b.TAIL_NUM, b.ORIGIN_AIRPORT_ID, b.ORIGIN, b.DEST_AIRPORT_ID, b.DEST,
       b.CRS_DEP_TIME, b.DEP_TIME,
       CASE WHEN l.change_type = 'update' THEN l.DEP_DELAY ELSE b.DEP_DELAY END AS DEP_DELAY,
       CASE WHEN l.change_type = 'update' THEN l.DEP_DEL15 ELSE b.DEP_DEL15 END AS DEP_DEL15,
       b.ARR_DELAY,
       CASE WHEN l.change_type = 'update' THEN l.CANCELLED ELSE b.CANCELLED END AS CANCELLED,
       b.CANCELLATION_CODE, b.DIVERTED,
       CASE WHEN l.change_type = 'update' THEN l.AIR_TIME ELSE b.AIR_TIME END AS AIR_TIME,
       b.DISTANCE, b.source_file, b.ingested_at
FROM base b LEFT JOIN latest l ON l.flight_id = b.flight_id
WHERE l.change_type IS NULL OR l.change_type <> 'delete'"""


FLIGHT_VERSION_HISTORY_SQL = """
WITH base AS (SELECT DISTINCT flight_id, DEP_DELAY, DEP_DEL15, CANCELLED, AIR_TIME FROM flights),
changes AS (
  SELECT * FROM (SELECT DISTINCT * FROM flight_updates) WHERE flight_id IN (SELECT flight_id FROM base)
  QUALIFY row_number() OVER (PARTITION BY flight_id, changed_at ORDER BY update_id DESC) = 1),
events AS (
  SELECT flight_id, NULL AS valid_from, NULL AS update_id, 'update' AS change_type, DEP_DELAY, DEP_DEL15, CANCELLED, AIR_TIME FROM base
  UNION ALL
  SELECT flight_id, changed_at, update_id, change_type, DEP_DELAY, DEP_DEL15, CANCELLED, AIR_TIME FROM changes),
ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY flight_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM events)
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY valid_from NULLS FIRST) AS version,
       valid_from, valid_to, update_id, DEP_DELAY, DEP_DEL15, CANCELLED, AIR_TIME
FROM ended WHERE change_type = 'update'"""

CORRECTED_DELAY_REPORT_SQL = f"""
WITH merged AS ({FLIGHT_UPDATES_MERGE_SQL}),
counted AS (
  SELECT 'before' AS side, * FROM (SELECT DISTINCT * FROM flights) UNION ALL SELECT 'after', * FROM merged),
kept AS (
  SELECT side, flight_id, MONTH, DEP_DEL15 FROM counted
  WHERE YEAR = 2019 AND MONTH BETWEEN 1 AND 12 AND OP_UNIQUE_CARRIER IS NOT NULL AND ORIGIN_AIRPORT_ID IS NOT NULL
    AND DEST_AIRPORT_ID IS NOT NULL AND DEP_DEL15 IN (0, 1) AND AIR_TIME > 0 AND NOT isnan(AIR_TIME)
    AND DISTANCE > 0 AND NOT isnan(DISTANCE)),
paired AS (
  SELECT coalesce(b.MONTH, a.MONTH) AS MONTH, b.DEP_DEL15 AS b, a.DEP_DEL15 AS a
  FROM (SELECT * FROM kept WHERE side = 'before') b FULL JOIN (SELECT * FROM kept WHERE side = 'after') a USING (flight_id))
SELECT MONTH, count(b) AS flights_before, count(*) FILTER (WHERE b = 1) AS delayed_before,
       count(*) FILTER (WHERE b = 1) / nullif(count(b), 0) AS rate_before,
       count(a) AS flights_after, count(*) FILTER (WHERE a = 1) AS delayed_after,
       count(*) FILTER (WHERE a = 1) / nullif(count(a), 0) AS rate_after,
       count(*) FILTER (WHERE b = 0 AND a = 1) AS newly_delayed, count(*) FILTER (WHERE b = 1 AND a = 0) AS no_longer_delayed
FROM paired GROUP BY MONTH"""
