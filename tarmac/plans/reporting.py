"""Delay reports over cleaned flights: by month, weekday, class, carrier,
origin airport, origin state and route, plus the combined reporting job;
and reports over the raw year-guarded legs that cleaning drops or does not
look at: cancellations, diversions and arrival delays.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import reports
from tarmac.operators.cleaning import clean, guard
from tarmac.operators.partitioning import dealt_by
from tarmac.plans.common import CLEANED_FLIGHTS_SQL, cleaned_flights, flights
from tarmac.sources.tables import read_named
from tarmac.spec import FLIGHTS

LABEL = "DEP_DEL15"


def _in_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.months_in_range(cleaned_flights(spark, tables_dir))


def rows_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights per month 1..12, ordered by month."""
    return reports.count_by(_in_months(spark, tables_dir), "MONTH")


ROWS_BY_MONTH_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT MONTH, count(*) AS count FROM cleaned WHERE MONTH BETWEEN 1 AND 12 GROUP BY MONTH ORDER BY MONTH"""


def delays_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed cleaned flights per month 1..12 (a count, not a rate), ordered by month."""
    return reports.positives_by(_in_months(spark, tables_dir), LABEL, "MONTH")


DELAYS_BY_MONTH_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT MONTH, count(*) AS count FROM cleaned
WHERE MONTH BETWEEN 1 AND 12 AND DEP_DEL15 = 1 GROUP BY MONTH ORDER BY MONTH"""


def delays_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed cleaned flights per weekday with day names; null weekday first."""
    return reports.delays_by_weekday(_in_months(spark, tables_dir), LABEL)


DELAYS_BY_WEEKDAY_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT DAY_OF_WEEK,
       CASE DAY_OF_WEEK WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed' WHEN 4 THEN 'Thu'
                        WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' WHEN 7 THEN 'Sun' END AS day_name,
       count(*) AS count
FROM cleaned WHERE MONTH BETWEEN 1 AND 12 AND DEP_DEL15 = 1
GROUP BY DAY_OF_WEEK ORDER BY DAY_OF_WEEK NULLS FIRST"""


def mean_distance_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance of delayed and on-time cleaned flights, with class names."""
    return reports.mean_distance_by_label(_in_months(spark, tables_dir), LABEL)


MEAN_DISTANCE_BY_LABEL_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT DEP_DEL15, CASE DEP_DEL15 WHEN 0 THEN 'No Delay' WHEN 1 THEN 'Delay' END AS class_name,
       avg(DISTANCE) AS avg_distance
FROM cleaned WHERE MONTH BETWEEN 1 AND 12 GROUP BY DEP_DEL15"""


def delay_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and delay rate per month 1..12."""
    return reports.rates_by(_in_months(spark, tables_dir), ["MONTH"], LABEL).orderBy("MONTH")


DELAY_RATE_BY_MONTH_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT MONTH, count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE / count(*) AS delay_rate
FROM cleaned WHERE MONTH BETWEEN 1 AND 12 GROUP BY MONTH"""


def delay_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and delay rate per carrier code as stored; all months."""
    return reports.rates_by(cleaned_flights(spark, tables_dir), ["OP_UNIQUE_CARRIER"], LABEL)


DELAY_RATE_BY_CARRIER_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT OP_UNIQUE_CARRIER, count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE / count(*) AS delay_rate
FROM cleaned GROUP BY OP_UNIQUE_CARRIER"""


def delays_by_origin_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and delay rate per origin airport id; all months."""
    return reports.rates_by(cleaned_flights(spark, tables_dir), ["ORIGIN_AIRPORT_ID"], LABEL)


DELAYS_BY_ORIGIN_AIRPORT_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT ORIGIN_AIRPORT_ID, count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE / count(*) AS delay_rate
FROM cleaned GROUP BY ORIGIN_AIRPORT_ID"""


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed route: flights, delays, delay rate, mean distance and airport codes."""
    airports = read_named(spark, tables_dir, "airports")
    return reports.route_summary(cleaned_flights(spark, tables_dir), airports, LABEL,
                                 "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID")


ROUTE_DELAY_SUMMARY_SQL = f"""WITH {CLEANED_FLIGHTS_SQL},
routes AS (
  SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, count(*) AS flights,
         count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed, avg(DISTANCE) AS avg_distance
  FROM cleaned GROUP BY ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID)
SELECT r.ORIGIN_AIRPORT_ID, r.DEST_AIRPORT_ID, o.code AS origin_code, d.code AS dest_code,
       r.flights, r.delayed, r.delayed::DOUBLE / r.flights AS delay_rate, r.avg_distance
FROM routes r
LEFT JOIN airports o ON CAST(o.airport_id AS VARCHAR) = r.ORIGIN_AIRPORT_ID
LEFT JOIN airports d ON CAST(d.airport_id AS VARCHAR) = r.DEST_AIRPORT_ID"""


def delay_rate_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay counts and rate per (carrier, month 1..12)."""
    return reports.rates_by(_in_months(spark, tables_dir), ["OP_UNIQUE_CARRIER", "MONTH"], LABEL)


DELAY_RATE_BY_CARRIER_MONTH_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT OP_UNIQUE_CARRIER, MONTH, count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE / count(*) AS delay_rate
FROM cleaned WHERE MONTH BETWEEN 1 AND 12 GROUP BY OP_UNIQUE_CARRIER, MONTH"""


def top_delayed_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 routes with the most delayed cleaned flights, ranked."""
    return reports.top_delayed_routes(cleaned_flights(spark, tables_dir), LABEL,
                                      "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", k=20)


TOP_DELAYED_ROUTES_SQL = f"""WITH {CLEANED_FLIGHTS_SQL},
routes AS (
  SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
         count(*) AS flights
  FROM cleaned GROUP BY ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY delayed DESC, CAST(ORIGIN_AIRPORT_ID AS HUGEINT),
                                 CAST(DEST_AIRPORT_ID AS HUGEINT)) AS INTEGER) AS rank,
         ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, delayed, flights
  FROM routes WHERE delayed > 0)
WHERE rank <= 20 ORDER BY rank"""


def flight_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports (flights and delays per month, delays per weekday,
    mean distance per class) over cleaned flights of months 1..12, in one table."""
    return reports.flight_report(_in_months(spark, tables_dir), LABEL)


FLIGHT_REPORT_JOB_SQL = f"""WITH {CLEANED_FLIGHTS_SQL},
m AS (SELECT * FROM cleaned WHERE MONTH BETWEEN 1 AND 12)
SELECT 'rows_by_month' AS report, MONTH AS key_value, CAST(NULL AS VARCHAR) AS label,
       CAST(count(*) AS DOUBLE) AS value FROM m GROUP BY MONTH
UNION ALL
SELECT 'delays_by_month', MONTH, NULL, CAST(count(*) AS DOUBLE) FROM m WHERE DEP_DEL15 = 1 GROUP BY MONTH
UNION ALL
SELECT 'delays_by_weekday', DAY_OF_WEEK,
       CASE DAY_OF_WEEK WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed' WHEN 4 THEN 'Thu'
                        WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' WHEN 7 THEN 'Sun' END,
       CAST(count(*) AS DOUBLE) FROM m WHERE DEP_DEL15 = 1 GROUP BY DAY_OF_WEEK
UNION ALL
SELECT 'mean_distance_by_label', DEP_DEL15, CASE DEP_DEL15 WHEN 0 THEN 'No Delay' ELSE 'Delay' END,
       avg(DISTANCE) FROM m GROUP BY DEP_DEL15"""


def delay_rate_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and delay rate per scheduled departure hour 0..23."""
    df = clean(flights(spark, tables_dir), FLIGHTS, extra=("CRS_DEP_TIME",))
    return reports.rates_by(df, [reports.departure_hour().alias("hour")], LABEL)


DELAY_RATE_BY_DEPARTURE_HOUR_SQL = """
WITH c AS (SELECT CRS_DEP_TIME, DEP_DEL15 FROM flights
  WHERE YEAR = 2019 AND DEP_DEL15 IS NOT NULL AND NOT isnan(DEP_DEL15) AND AIR_TIME IS NOT NULL
    AND NOT isnan(AIR_TIME) AND DISTANCE IS NOT NULL AND NOT isnan(DISTANCE) AND OP_UNIQUE_CARRIER IS NOT NULL
    AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL
    AND DEP_DEL15 IN (0, 1) AND AIR_TIME > 0 AND DISTANCE > 0)
SELECT CAST(floor(CRS_DEP_TIME / 100) % 24 AS INTEGER) AS hour, count(*) AS flights,
       count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE / count(*) AS delay_rate
FROM c GROUP BY 1"""


def carrier_name_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and delay rate per carrier code under the carrier
    name valid on the flight date; codes matching no carrier keep a null name."""
    df = clean(flights(spark, tables_dir), FLIGHTS, extra=("FL_DATE",))
    carriers = read_named(spark, tables_dir, "carriers")
    return reports.named_by_period(df, carriers, "OP_UNIQUE_CARRIER", "FL_DATE", LABEL)


CARRIER_NAME_DELAYS_SQL = """
WITH c AS (SELECT OP_UNIQUE_CARRIER, FL_DATE, DEP_DEL15 FROM flights
  WHERE YEAR = 2019 AND DEP_DEL15 IS NOT NULL AND NOT isnan(DEP_DEL15) AND AIR_TIME IS NOT NULL
    AND NOT isnan(AIR_TIME) AND DISTANCE IS NOT NULL AND NOT isnan(DISTANCE) AND OP_UNIQUE_CARRIER IS NOT NULL
    AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL
    AND DEP_DEL15 IN (0, 1) AND AIR_TIME > 0 AND DISTANCE > 0)
SELECT c.OP_UNIQUE_CARRIER, k.carrier_name, count(*) AS flights,
       count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE / count(*) AS delay_rate
FROM c LEFT JOIN carriers k ON k.carrier_code = c.OP_UNIQUE_CARRIER AND c.FL_DATE >= k.valid_from
  AND (k.valid_to IS NULL OR c.FL_DATE <= k.valid_to)
GROUP BY 1, 2"""


def delay_rate_by_origin_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and delay rate per origin state, split into hub and
    non-hub origins, over cleaned flights with repeated deliveries counted once.

    A hub is an origin airport with at least 5% of all such flights; the
    ``airports`` column counts the origin airports in each group. Origins
    missing from the airports table form the null-state group.
    """
    df = cleaned_flights(spark, tables_dir).select("flight_id", "ORIGIN_AIRPORT_ID", LABEL).distinct()
    airports = read_named(spark, tables_dir, "airports")
    return reports.rates_by_lookup_state(df, airports, LABEL, "ORIGIN_AIRPORT_ID", hub_share_bp=500)


DELAY_RATE_BY_ORIGIN_STATE_SQL = f"""WITH {CLEANED_FLIGHTS_SQL},
d AS (SELECT DISTINCT flight_id, ORIGIN_AIRPORT_ID, DEP_DEL15 FROM cleaned),
a AS (SELECT ORIGIN_AIRPORT_ID, count(*) AS flights, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed
      FROM d GROUP BY ORIGIN_AIRPORT_ID),
s AS (SELECT CAST(airport_id AS VARCHAR) AS id, min(state_code) AS state_code FROM airports GROUP BY 1)
SELECT s.state_code, a.flights * 10000 >= (SELECT sum(flights) FROM a) * 500 AS is_hub,
       count(*) AS airports, sum(a.flights) AS flights, sum(a.delayed) AS delayed,
       sum(a.delayed)::DOUBLE / sum(a.flights) AS delay_rate
FROM a LEFT JOIN s ON s.id = a.ORIGIN_AIRPORT_ID
GROUP BY 1, 2"""


def cancellation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled and diverted legs per carrier, with rates and cancellations per
    reason (carrier, weather, national air system, security).

    Cleaning drops cancelled and diverted legs because they have no label, so
    this report reads the year-guarded raw flights instead. Carrier codes are
    trimmed and upper-cased; repeated deliveries of a flight count once.
    """
    raw = guard(flights(spark, tables_dir), FLIGHTS)
    legs = raw.select("flight_id",
                      F.upper(F.trim("OP_UNIQUE_CARRIER")).alias("OP_UNIQUE_CARRIER"),
                      "CANCELLED", "DIVERTED", "CANCELLATION_CODE").distinct()
    return reports.cancellations_by(legs, "OP_UNIQUE_CARRIER")


CANCELLATION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT flight_id, upper(trim(OP_UNIQUE_CARRIER)) AS OP_UNIQUE_CARRIER,
                  CANCELLED, DIVERTED, CANCELLATION_CODE
           FROM flights WHERE YEAR = 2019)
SELECT OP_UNIQUE_CARRIER, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       count(*) FILTER (WHERE CANCELLED = 1 AND upper(trim(CANCELLATION_CODE)) = 'A') AS cancelled_carrier,
       count(*) FILTER (WHERE CANCELLED = 1 AND upper(trim(CANCELLATION_CODE)) = 'B') AS cancelled_weather,
       count(*) FILTER (WHERE CANCELLED = 1 AND upper(trim(CANCELLATION_CODE)) = 'C') AS cancelled_nas,
       count(*) FILTER (WHERE CANCELLED = 1 AND upper(trim(CANCELLATION_CODE)) = 'D') AS cancelled_security,
       (count(*) FILTER (WHERE CANCELLED = 1))::DOUBLE / count(*) AS cancel_rate,
       (count(*) FILTER (WHERE DIVERTED = 1))::DOUBLE / count(*) AS divert_rate
FROM d GROUP BY 1"""


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed route: flights that arrived, their mean arrival delay and the
    exact 50th, 90th and 99th percentile (nearest rank) of the arrival delay.

    A flight arrived when it was neither cancelled nor diverted and has an
    arrival delay; year-guarded rows only, repeated deliveries counted once.
    Shows how departure delays carry through to arrival on each route.
    """
    raw = guard(flights(spark, tables_dir), FLIGHTS)
    arrived = (raw.where((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)
                         & F.col("ARR_DELAY").isNotNull() & ~F.isnan("ARR_DELAY")
                         & F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("DEST_AIRPORT_ID").isNotNull())
                  .select("flight_id", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "ARR_DELAY")
                  .distinct())
    q = reports.nearest_rank_quantiles(arrived, ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"], "ARR_DELAY")
    return q.select("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", F.col("n").alias("arrived"),
                    F.col("mean").alias("mean_arr_delay"), F.col("p50").alias("p50_arr_delay"),
                    F.col("p90").alias("p90_arr_delay"), F.col("p99").alias("p99_arr_delay"))


ARRIVAL_DELAY_QUANTILES_SQL = """
WITH d AS (SELECT DISTINCT flight_id, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, ARR_DELAY FROM flights
           WHERE YEAR = 2019 AND CANCELLED = 0 AND DIVERTED = 0 AND ARR_DELAY IS NOT NULL
             AND NOT isnan(ARR_DELAY) AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID ORDER BY ARR_DELAY) AS rn,
             count(*) OVER (PARTITION BY ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID) AS n
      FROM d)
SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, count(*) AS arrived, avg(ARR_DELAY) AS mean_arr_delay,
       max(ARR_DELAY) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50_arr_delay,
       max(ARR_DELAY) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90_arr_delay,
       max(ARR_DELAY) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99_arr_delay
FROM r GROUP BY 1, 2"""


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay rate of flown legs by how the same aircraft's previous leg
    that day arrived: first leg of the day, previous leg 15 or more minutes
    late, on time, or without an arrival delay.

    Year-guarded legs that were not cancelled and have a tail number, date
    and scheduled departure; repeated deliveries count once. Legs of an
    aircraft-day are ordered by scheduled departure, then flight key.
    The rows are shuffled once by (tail number, date): the de-duplication and
    the window both use that partitioning.
    """
    table = flights(spark, tables_dir)
    legs = (guard(table, FLIGHTS)
               .where((F.col("CANCELLED") == 0) & F.col("TAIL_NUM").isNotNull()
                      & (F.trim("TAIL_NUM") != "") & F.col("FL_DATE").isNotNull()
                      & F.col("CRS_DEP_TIME").isNotNull())
               .select("flight_id", "TAIL_NUM", "FL_DATE", "CRS_DEP_TIME", LABEL, "ARR_DELAY"))
    legs = dealt_by(legs, table.count(), "TAIL_NUM", "FL_DATE").distinct()
    return reports.previous_leg_delays(legs, "TAIL_NUM", "FL_DATE",
                                       ["CRS_DEP_TIME", "flight_id", "ARR_DELAY", LABEL], "ARR_DELAY", LABEL)


DELAY_PROPAGATION_SQL = """
WITH d AS (SELECT DISTINCT flight_id, TAIL_NUM, FL_DATE, CRS_DEP_TIME, DEP_DEL15, ARR_DELAY FROM flights
           WHERE YEAR = 2019 AND CANCELLED = 0 AND TAIL_NUM IS NOT NULL AND trim(TAIL_NUM) <> ''
             AND FL_DATE IS NOT NULL AND CRS_DEP_TIME IS NOT NULL),
l AS (SELECT DEP_DEL15, lag(1) OVER w AS has_prev, lag(ARR_DELAY) OVER w AS prev_arr FROM d
      WINDOW w AS (PARTITION BY TAIL_NUM, FL_DATE
                   ORDER BY CRS_DEP_TIME NULLS FIRST, flight_id NULLS FIRST, ARR_DELAY NULLS FIRST,
                            DEP_DEL15 NULLS FIRST))
SELECT CASE WHEN has_prev IS NULL THEN 'first_leg'
            WHEN prev_arr IS NULL OR isnan(prev_arr) THEN 'prev_unknown'
            WHEN prev_arr >= 15 THEN 'prev_late' ELSE 'prev_on_time' END AS previous_leg,
       count(*) AS legs, count(*) FILTER (WHERE DEP_DEL15 IN (0, 1)) AS labelled,
       count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE
         / nullif(count(*) FILTER (WHERE DEP_DEL15 IN (0, 1)), 0) AS delay_rate
FROM l GROUP BY 1"""


def delay_rate_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and delay rate per 250-mile band of route distance
    over cleaned flights; ``band_start`` is the band's lower bound in miles."""
    df = cleaned_flights(spark, tables_dir)
    band = (F.floor(F.col("DISTANCE") / 250) * 250).cast("int").alias("band_start")
    return reports.rates_by(df, [band], LABEL)


DELAY_RATE_BY_DISTANCE_BAND_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT CAST(floor(DISTANCE / 250) * 250 AS INTEGER) AS band_start, count(*) AS flights,
       count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE / count(*) AS delay_rate
FROM cleaned GROUP BY 1"""


def aircraft_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft (tail number) and day: legs flown, the first and last scheduled
    departure (hhmm), legs with a delay label of 1 and legs that arrived 15 or
    more minutes late.

    Year-guarded legs that were not cancelled and have a tail number and
    date; repeated deliveries count once. The rows are shuffled once by
    (tail number, date); the de-duplication and the per-day aggregation both
    use that partitioning, and a key holds one aircraft's legs of one day.
    """
    table = flights(spark, tables_dir)
    legs = (guard(table, FLIGHTS)
               .where((F.col("CANCELLED") == 0) & F.col("TAIL_NUM").isNotNull()
                      & (F.trim("TAIL_NUM") != "") & F.col("FL_DATE").isNotNull())
               .select("flight_id", "TAIL_NUM", "FL_DATE", "CRS_DEP_TIME", LABEL, "ARR_DELAY"))
    legs = dealt_by(legs, table.count(), "TAIL_NUM", "FL_DATE").distinct()
    return (legs.groupBy("TAIL_NUM", "FL_DATE")
                .agg(F.count(F.lit(1)).alias("legs"),
                     F.min("CRS_DEP_TIME").alias("first_departure"),
                     F.max("CRS_DEP_TIME").alias("last_departure"),
                     F.count_if(F.col(LABEL) == 1).alias("delayed_departures"),
                     F.count_if((F.col("ARR_DELAY") >= 15) & ~F.isnan("ARR_DELAY")).alias("late_arrivals")))


AIRCRAFT_DAILY_UTILIZATION_SQL = """
WITH d AS (SELECT DISTINCT flight_id, TAIL_NUM, FL_DATE, CRS_DEP_TIME, DEP_DEL15, ARR_DELAY FROM flights
           WHERE YEAR = 2019 AND CANCELLED = 0 AND TAIL_NUM IS NOT NULL AND trim(TAIL_NUM) <> ''
             AND FL_DATE IS NOT NULL)
SELECT TAIL_NUM, FL_DATE, count(*) AS legs, min(CRS_DEP_TIME) AS first_departure,
       max(CRS_DEP_TIME) AS last_departure,
       count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed_departures,
       count(*) FILTER (WHERE ARR_DELAY >= 15 AND NOT isnan(ARR_DELAY)) AS late_arrivals
FROM d GROUP BY 1, 2"""


def carrier_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked by delay rate within each month 1..12 of cleaned flights
    (rank 1 is the most delayed); carrier codes trimmed and upper-cased."""
    df = _in_months(spark, tables_dir).withColumn(
        "OP_UNIQUE_CARRIER", F.upper(F.trim("OP_UNIQUE_CARRIER")))
    return reports.ranked_within(df, "MONTH", "OP_UNIQUE_CARRIER", LABEL)


CARRIER_MONTHLY_RANK_SQL = f"""WITH {CLEANED_FLIGHTS_SQL},
r AS (SELECT MONTH, upper(trim(OP_UNIQUE_CARRIER)) AS OP_UNIQUE_CARRIER, count(*) AS flights,
             count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
             (count(*) FILTER (WHERE DEP_DEL15 = 1))::DOUBLE / count(*) AS delay_rate
      FROM cleaned WHERE MONTH BETWEEN 1 AND 12 GROUP BY 1, 2)
SELECT MONTH,
       CAST(row_number() OVER (PARTITION BY MONTH ORDER BY delay_rate DESC, OP_UNIQUE_CARRIER ASC NULLS LAST)
            AS INTEGER) AS rank,
       OP_UNIQUE_CARRIER, flights, delayed, delay_rate
FROM r"""


def carrier_adjusted_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's delays against those expected from the airports and months it flies; a ratio above 1 is worse than expected."""
    carrier = F.upper(F.trim("OP_UNIQUE_CARRIER"))
    found = reports.adjusted_positives(_in_months(spark, tables_dir).withColumn("carrier", carrier), LABEL, "carrier", ["ORIGIN_AIRPORT_ID", "MONTH"])
    return found.select("carrier", F.col("rows").alias("flights"), F.col("positives").alias("delayed"), "expected",
                        F.try_divide("positives", "expected").alias("delay_ratio"))


CARRIER_ADJUSTED_DELAYS_SQL = f"""WITH {CLEANED_FLIGHTS_SQL},
rated AS (
  SELECT upper(trim(OP_UNIQUE_CARRIER)) AS carrier, DEP_DEL15,
         avg(DEP_DEL15) OVER (PARTITION BY ORIGIN_AIRPORT_ID, MONTH) AS share
  FROM cleaned WHERE MONTH BETWEEN 1 AND 12)
SELECT carrier, count(*) AS flights, sum(DEP_DEL15)::BIGINT AS delayed, sum(share) AS expected,
       sum(DEP_DEL15) / nullif(sum(share), 0) AS delay_ratio
FROM rated GROUP BY carrier"""


def route_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's delay rate per month and its change since the route's previous month with flights."""
    route = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]
    return reports.rate_trend(_in_months(spark, tables_dir), LABEL, route, "MONTH").select(
        *route, "MONTH", F.col("rows").alias("flights"), F.col("positives").alias("delayed"), F.col("rate").alias("delay_rate"),
        F.col("previous").alias("previous_month"), F.col("change").alias("rate_change"))


ROUTE_MONTH_TREND_SQL = f"""WITH {CLEANED_FLIGHTS_SQL},
monthly AS (
  SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, MONTH, count(*) AS flights, sum(DEP_DEL15)::BIGINT AS delayed, avg(DEP_DEL15) AS delay_rate
  FROM cleaned WHERE MONTH BETWEEN 1 AND 12 GROUP BY ALL)
SELECT *, lag(MONTH) OVER route AS previous_month, delay_rate - lag(delay_rate) OVER route AS rate_change
FROM monthly WINDOW route AS (PARTITION BY ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID ORDER BY MONTH)"""


def diversion_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, diverted legs and their share per origin airport, unknown and missing airports included."""
    legs = (guard(flights(spark, tables_dir), FLIGHTS).where("CANCELLED <> 1")
            .select("flight_id", F.col("ORIGIN_AIRPORT_ID").cast("string").alias("ORIGIN_AIRPORT_ID"), "DIVERTED").dropDuplicates(["flight_id"]))
    found = legs.groupBy("ORIGIN_AIRPORT_ID").agg(F.count("*").alias("departures"), F.count_if(F.col("DIVERTED") == 1).alias("diverted"))
    return found.withColumn("diverted_share", F.col("diverted") / F.col("departures"))


DIVERSION_DESTINATIONS_SQL = """
SELECT ORIGIN_AIRPORT_ID::VARCHAR AS ORIGIN_AIRPORT_ID, count(*) AS departures, count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       count(*) FILTER (WHERE DIVERTED = 1) / count(*) AS diverted_share
FROM (SELECT DISTINCT flight_id, ORIGIN_AIRPORT_ID, DIVERTED FROM flights WHERE YEAR = 2019 AND CANCELLED <> 1) GROUP BY ALL"""
