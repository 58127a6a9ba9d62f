"""Watching the delay model and its inputs: what it relies on, whether its
inputs still look like those it learned from, and a further input to try.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import importance, models
from tarmac.operators.drift import drift_by_period
from tarmac.operators.recent import counts_before
from tarmac.plans.common import CLEANED_FLIGHTS_SQL, cleaned_flights, flights
from tarmac.plans.modelling import KEY, LABEL, TRAIN_RATES, encoded_splits
from tarmac.session import work_folder
from tarmac.sources.tables import materialized, read_table, write_table
from tarmac.spec import FLIGHTS

RECENT_MINUTES = 180


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model input's values in a month differ from those of all earlier months, to know when to retrain."""
    calendar = [c for c in FLIGHTS.calendar if c != "MONTH"]
    found = drift_by_period(cleaned_flights(spark, tables_dir), "MONTH", range(1, 13), [*calendar, *FLIGHTS.categorical], FLIGHTS.scaled)
    return found.withColumnRenamed("period_rows", "month_rows")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much worse the delay model ranks test flights when one of its inputs is rearranged among them."""
    encoding, encoded = encoded_splits(cleaned_flights(spark, tables_dir), {"train": TRAIN_RATES})
    with materialized(encoded) as rows:
        model = models.fit_logistic(rows.where("split = 'train'"), LABEL)
        return importance.permutation_importance(encoding, model, rows.where("split = 'test'").drop("features"), LABEL)


def scheduled_minute(date: Column, clock: Column) -> Column:
    """Minutes from 1970 to a local date and hhmm time, 2400 ending the day; null if that is no clock time."""
    valid = (clock.between(0, 2359) & (clock % 100 < 60)) | (clock == 2400)
    return F.when(valid, F.unix_date(date).cast("bigint") * 1440 + F.floor(clock / 100) * 60 + clock % 100)


def recent_delays(flights: DataFrame) -> DataFrame:
    """How many flights left each flight's origin in the three hours before its scheduled time, and how many of them late.

    Only what is known by then counts, so the result can be a model input. A
    flight that itself left early is not counted in its own row.
    """
    spark = flights.sparkSession
    delay = F.floor(F.when(~F.isnan("DEP_DELAY"), F.col("DEP_DELAY"))).try_cast("bigint")
    rows = (flights.where("YEAR = 2019 AND ORIGIN_AIRPORT_ID IS NOT NULL")
            .select(KEY, F.col("ORIGIN_AIRPORT_ID").alias("origin"), scheduled_minute(F.col("FL_DATE"), F.col("CRS_DEP_TIME")).alias("minute"),
                    F.when(F.col(LABEL).isin(0, 1), delay).alias("delay"), (F.col(LABEL) == 1).alias("late"))
            .where("minute IS NOT NULL").dropDuplicates([KEY]))
    rows = read_table(spark, write_table(rows, work_folder(spark, "scheduled-flights")))
    left = rows.where("delay IS NOT NULL").select("origin", (F.col("minute") + F.col("delay")).alias("minute"), "late")
    counts = counts_before(rows, left, "origin", "minute", "late", RECENT_MINUTES)
    own = F.coalesce(F.col("delay").between(-RECENT_MINUTES, -1), F.lit(False))
    departures = F.col("events") - own.cast("int")
    delayed = F.col("flagged") - (own & F.col("late")).cast("int")
    return rows.join(counts, ["origin", "minute"]).select(
        KEY, departures.alias("recent_departures"), F.coalesce(delayed, "flagged").alias("recent_delayed")).withColumn(
        "recent_delay_rate", F.try_divide("recent_delayed", "recent_departures"))


def recent_delay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each flight, how delayed its origin was running in the three hours before."""
    return recent_delays(flights(spark, tables_dir))


FEATURE_DRIFT_REPORT_SQL = f"""
WITH {CLEANED_FLIGHTS_SQL},
valued AS (
  SELECT 'DAY_OF_MONTH' AS feature, MONTH, DAY_OF_MONTH::VARCHAR AS text, NULL::DOUBLE AS number FROM cleaned
  UNION ALL SELECT 'DAY_OF_WEEK', MONTH, DAY_OF_WEEK::VARCHAR, NULL FROM cleaned
  UNION ALL SELECT 'OP_UNIQUE_CARRIER', MONTH, OP_UNIQUE_CARRIER, NULL FROM cleaned
  UNION ALL SELECT 'ORIGIN_AIRPORT_ID', MONTH, ORIGIN_AIRPORT_ID, NULL FROM cleaned
  UNION ALL SELECT 'DEST_AIRPORT_ID', MONTH, DEST_AIRPORT_ID, NULL FROM cleaned
  UNION ALL SELECT 'DISTANCE', MONTH, NULL, DISTANCE FROM cleaned
  UNION ALL SELECT 'AIR_TIME', MONTH, NULL, AIR_TIME FROM cleaned),
counted AS (SELECT feature, MONTH, text, number, count(*) AS n FROM valued WHERE MONTH BETWEEN 1 AND 12 GROUP BY ALL),
months AS (SELECT DISTINCT MONTH AS m FROM counted),
compared AS (
  SELECT feature, m, text, number, coalesce(sum(n) FILTER (WHERE MONTH = m), 0) AS now, coalesce(sum(n) FILTER (WHERE MONTH < m), 0) AS earlier
  FROM counted JOIN months ON MONTH <= m GROUP BY ALL),
shares AS (
  SELECT *, sum(now) OVER every AS all_now, sum(earlier) OVER every AS all_earlier,
         sum(now) OVER upto AS upto_now, sum(earlier) OVER upto AS upto_earlier
  FROM compared WINDOW every AS (PARTITION BY feature, m), upto AS (PARTITION BY feature, m ORDER BY number))
SELECT feature, m AS MONTH, any_value(all_now)::BIGINT AS month_rows, any_value(all_earlier)::BIGINT AS earlier_rows,
       CASE WHEN feature IN ('DISTANCE', 'AIR_TIME') THEN max(abs(upto_now / all_now - upto_earlier / all_earlier))
            ELSE sum(abs(now / all_now - earlier / all_earlier)) / 2 END AS drift,
       coalesce(sum(now) FILTER (WHERE earlier = 0), 0) / any_value(all_now) AS unseen_share
FROM shares WHERE all_earlier > 0 GROUP BY feature, m"""

RECENT_DELAY_FEATURES_SQL = """
WITH scheduled AS (
  SELECT DISTINCT flight_id, ORIGIN_AIRPORT_ID AS origin, DEP_DEL15,
         FL_DATE::TIMESTAMP + to_minutes((CRS_DEP_TIME // 100) * 60 + CRS_DEP_TIME % 100) AS t,
         CASE WHEN NOT isnan(DEP_DELAY) THEN DEP_DELAY END AS delay
  FROM flights
  WHERE YEAR = 2019 AND ORIGIN_AIRPORT_ID IS NOT NULL
    AND (CRS_DEP_TIME = 2400 OR CRS_DEP_TIME BETWEEN 0 AND 2359 AND CRS_DEP_TIME % 100 < 60)),
departed AS (
  SELECT flight_id, origin, DEP_DEL15, t + to_seconds(delay * 60) AS departure, date_trunc('day', t + to_seconds(delay * 60)) AS day
  FROM scheduled WHERE delay IS NOT NULL AND DEP_DEL15 IN (0, 1)),
days AS (SELECT flight_id, origin, t, unnest([date_trunc('day', t), date_trunc('day', t) - INTERVAL 1 DAY]) AS day FROM scheduled),
found AS (
  SELECT s.flight_id, count(*) AS n, count(*) FILTER (WHERE d.DEP_DEL15 = 1) AS late
  FROM days s JOIN departed d ON d.origin = s.origin AND d.day = s.day AND d.flight_id <> s.flight_id
   AND d.departure >= s.t - INTERVAL 180 MINUTE AND d.departure < s.t
  GROUP BY s.flight_id)
SELECT s.flight_id, coalesce(n, 0) AS recent_departures, coalesce(late, 0) AS recent_delayed, late / n AS recent_delay_rate
FROM scheduled s LEFT JOIN found USING (flight_id)"""
