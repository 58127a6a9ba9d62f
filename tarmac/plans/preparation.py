"""Preparation jobs over the raw flights table: year guard, profiles,
cleaning with quarantine and audit, reference-table checks, deduplication
and timestamped snapshots.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import cleaning, profiles, reports
from tarmac.plans.common import CLEANED_FLIGHTS_SQL, cleaned_flights, flights
from tarmac.session import work_folder
from tarmac.sources.tables import read_named, read_table, schema_listing, write_snapshot, write_table
from tarmac.spec import FLIGHTS

MODELLING_COLUMNS = list(FLIGHTS.modelling_columns)


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw flights, store them as Parquet and return the stored table."""
    path = write_table(cleaned_flights(spark, tables_dir), work_folder(spark, "clean_table"))
    return read_table(spark, path)


CLEAN_TABLE_SQL = f"WITH {CLEANED_FLIGHTS_SQL} SELECT * FROM cleaned"


def filter_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of the operating year only; all columns, repeats kept."""
    return cleaning.guard(flights(spark, tables_dir), FLIGHTS)


FILTER_YEAR_SQL = "SELECT * FROM flights WHERE YEAR = 2019"


def distinct_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct MONTH values after the year guard, null and 13 included."""
    return cleaning.distinct_values(cleaning.guard(flights(spark, tables_dir), FLIGHTS), "MONTH")


DISTINCT_MONTHS_SQL = "SELECT DISTINCT MONTH FROM flights WHERE YEAR = 2019"


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per modelling column after the year guard, before rows are dropped."""
    return cleaning.null_profile(cleaning.guard(flights(spark, tables_dir), FLIGHTS), MODELLING_COLUMNS)


NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in FLIGHTS.modelling_columns
) + " FROM flights WHERE YEAR = 2019"


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per label value."""
    return cleaned_flights(spark, tables_dir).groupBy(FLIGHTS.label).count()


CLASS_DISTRIBUTION_SQL = (f"WITH {CLEANED_FLIGHTS_SQL} "
                          "SELECT DEP_DEL15, count(*) AS count FROM cleaned GROUP BY DEP_DEL15")

REJECT_COLUMNS = ["YEAR", "MONTH", "OP_UNIQUE_CARRIER", "DEP_DEL15", "AIR_TIME", "DISTANCE"]


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the rows cleaning removes, each with the first rule it breaks.

    The quarantine is written as Parquet and returned as stored.
    """
    out = cleaning.rejects(flights(spark, tables_dir), FLIGHTS, REJECT_COLUMNS)
    path = write_table(out, work_folder(spark, "cleaning_rejects"))
    return read_table(spark, path)


_FIRST_RULE_SQL = """
CASE
  WHEN YEAR IS NULL OR YEAR <> 2019 THEN 'year'
  WHEN DEP_DEL15 IS NULL OR isnan(DEP_DEL15) OR AIR_TIME IS NULL OR isnan(AIR_TIME)
       OR DISTANCE IS NULL OR isnan(DISTANCE) OR OP_UNIQUE_CARRIER IS NULL
       OR ORIGIN_AIRPORT_ID IS NULL OR DEST_AIRPORT_ID IS NULL THEN 'missing'
  WHEN DEP_DEL15 NOT IN (0, 1) THEN 'label'
  WHEN NOT (AIR_TIME > 0 AND DISTANCE > 0) THEN 'not_positive'
END"""

CLEANING_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT flight_id, {_FIRST_RULE_SQL} AS rule, YEAR, MONTH, OP_UNIQUE_CARRIER, DEP_DEL15, AIR_TIME, DISTANCE
  FROM flights
) WHERE rule IS NOT NULL"""


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering cleaning, removed by each rule in order, and kept."""
    return cleaning.audit(flights(spark, tables_dir), FLIGHTS)


CLEANING_AUDIT_SQL = f"""
WITH tagged AS (SELECT {_FIRST_RULE_SQL} AS rule FROM flights)
SELECT 'input' AS stage, count(*) AS rows FROM tagged
UNION ALL SELECT 'year', count(*) FILTER (WHERE rule = 'year') FROM tagged
UNION ALL SELECT 'missing', count(*) FILTER (WHERE rule = 'missing') FROM tagged
UNION ALL SELECT 'label', count(*) FILTER (WHERE rule = 'label') FROM tagged
UNION ALL SELECT 'not_positive', count(*) FILTER (WHERE rule = 'not_positive') FROM tagged
UNION ALL SELECT 'kept', count(*) FILTER (WHERE rule IS NULL) FROM tagged"""


def unknown_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport ids and carrier codes of flights that no reference row matches."""
    airports = read_named(spark, tables_dir, "airports")
    carriers = read_named(spark, tables_dir, "carriers")
    out = cleaning.unknown_values(flights(spark, tables_dir), "flight_id", [
        ("ORIGIN_AIRPORT_ID", airports, "airport_id"),
        ("DEST_AIRPORT_ID", airports, "airport_id"),
        ("OP_UNIQUE_CARRIER", carriers, "carrier_code"),
    ])
    return out


UNKNOWN_CODE_CHECK_SQL = """
SELECT 'ORIGIN_AIRPORT_ID' AS column_name, CAST(ORIGIN_AIRPORT_ID AS VARCHAR) AS value,
       count(*) AS rows, min(flight_id) AS min_flight_id
FROM flights WHERE ORIGIN_AIRPORT_ID IS NOT NULL
  AND ORIGIN_AIRPORT_ID NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'DEST_AIRPORT_ID', CAST(DEST_AIRPORT_ID AS VARCHAR), count(*), min(flight_id)
FROM flights WHERE DEST_AIRPORT_ID IS NOT NULL
  AND DEST_AIRPORT_ID NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'OP_UNIQUE_CARRIER', OP_UNIQUE_CARRIER, count(*), min(flight_id)
FROM flights WHERE OP_UNIQUE_CARRIER IS NOT NULL
  AND OP_UNIQUE_CARRIER NOT IN (SELECT carrier_code FROM carriers WHERE carrier_code IS NOT NULL)
GROUP BY 2"""


def flight_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight_id, stored as Parquet and returned as stored."""
    out = cleaning.dedup_by_key(flights(spark, tables_dir), "flight_id")
    path = write_table(out, work_folder(spark, "flight_dedup"))
    return read_table(spark, path)


FLIGHT_DEDUP_SQL = "SELECT DISTINCT * FROM flights"


def year_filtered_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five year-guarded flights with the smallest flight_id, copies collapsed."""
    return cleaning.preview(cleaning.guard(flights(spark, tables_dir), FLIGHTS), "flight_id", 5)


YEAR_FILTERED_PREVIEW_SQL = """
SELECT DISTINCT * FROM flights WHERE YEAR = 2019 AND flight_id IN (
  SELECT DISTINCT flight_id FROM flights WHERE YEAR = 2019 ORDER BY flight_id LIMIT 5)"""


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, NaNs and distinct values of every raw flights column."""
    return cleaning.column_profile(flights(spark, tables_dir))


def snapshot_and_reload(spark: SparkSession, cleaned: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Write cleaned rows to a new timestamped snapshot below ``root`` (never
    replacing an earlier one), read it back, and store the reloaded column
    listing beside it. Returns the snapshot's path and the reloaded rows."""
    path = write_snapshot(cleaned, root, prefix="cleaned")
    reloaded = read_table(spark, path)
    write_table(schema_listing(reloaded), f"{path}_columns")
    return path, reloaded


def cleaned_snapshot_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned flights to a new timestamped snapshot and read it back."""
    root = work_folder(spark, "cleaned_snapshots", run_id="all")
    return snapshot_and_reload(spark, cleaned_flights(spark, tables_dir), root)[1]


CLEANED_SNAPSHOT_RELOAD_SQL = CLEAN_TABLE_SQL


def column_profile_sql(columns: list[tuple[str, str]]) -> str:
    """Reference SQL of :func:`column_profile` for (name, duckdb type) columns."""
    parts = []
    for i, (name, dtype) in enumerate(columns, start=1):
        nans = f"count(*) FILTER (WHERE isnan({name}))" if dtype == "DOUBLE" else "0"
        parts.append(
            f"SELECT {i} AS position, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, CAST({nans} AS BIGINT) AS nans, "
            f"count(DISTINCT {name}) AS distinct_values FROM flights")
    return "\nUNION ALL\n".join(parts)


FLIGHTS_COLUMNS = [
    ("flight_id", "BIGINT"), ("YEAR", "INTEGER"), ("MONTH", "INTEGER"), ("DAY_OF_MONTH", "INTEGER"),
    ("DAY_OF_WEEK", "INTEGER"), ("FL_DATE", "DATE"), ("OP_UNIQUE_CARRIER", "VARCHAR"),
    ("OP_CARRIER_FL_NUM", "INTEGER"), ("TAIL_NUM", "VARCHAR"), ("ORIGIN_AIRPORT_ID", "BIGINT"),
    ("ORIGIN", "VARCHAR"), ("DEST_AIRPORT_ID", "BIGINT"), ("DEST", "VARCHAR"),
    ("CRS_DEP_TIME", "INTEGER"), ("DEP_TIME", "INTEGER"), ("DEP_DELAY", "DOUBLE"),
    ("DEP_DEL15", "DOUBLE"), ("ARR_DELAY", "DOUBLE"), ("CANCELLED", "DOUBLE"),
    ("CANCELLATION_CODE", "VARCHAR"), ("DIVERTED", "DOUBLE"), ("AIR_TIME", "DOUBLE"),
    ("DISTANCE", "DOUBLE"), ("source_file", "VARCHAR"), ("ingested_at", "TIMESTAMP"),
]

COLUMN_PROFILE_SQL = column_profile_sql(FLIGHTS_COLUMNS)


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, rows loaded two or more months after their
    flight month, and the largest delivery lag in months."""
    return reports.delivery_lag(flights(spark, tables_dir))


LATE_DELIVERY_REPORT_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE (year(ingested_at) * 12 + month(ingested_at)) - (year(FL_DATE) * 12 + month(FL_DATE)) >= 2)
         AS late_rows,
       CAST(max((year(ingested_at) * 12 + month(ingested_at)) - (year(FL_DATE) * 12 + month(FL_DATE))) AS INTEGER)
         AS max_lag_months
FROM flights GROUP BY source_file"""


def delivered_file_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of each delivered file's columns, stored once, and one of all files merged from them."""
    table, folder = flights(spark, tables_dir), work_folder(spark, "delivered_file_profiles")
    profiles.add_profiles(table, folder, "source_file")
    return (profiles.merged_profile(spark, folder, "source_file", by_file=True)
            .union(profiles.merged_profile(spark, folder, "source_file")))
