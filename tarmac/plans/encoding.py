"""Encoding jobs over cleaned flights: category vocabularies, one-hot slots,
scale statistics, feature vectors and their sparse entries, rows dropped
for missing calendar values, and categories unseen at fit time.

Fit rows are the cleaned flights of months 1 to 6; the fitted state is
applied to all cleaned flights, so later months show how the encoding
treats categories it never saw.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.rules import passes_cleaning
from tarmac.operators import features, hashing
from tarmac.plans.common import CLEANED_FLIGHTS_SQL, cleaned_flights, flights
from tarmac.session import work_folder
from tarmac.sources.tables import write_table
from tarmac.spec import FLIGHTS

KEY = "flight_id"
LABEL = "DEP_DEL15"


def fit_rows(cleaned: DataFrame) -> DataFrame:
    """The rows the encoding learns from: months 1 to 6."""
    return cleaned.where(F.col("MONTH").between(1, 6))


_FIT_SQL = f"""{CLEANED_FLIGHTS_SQL},
fit AS (SELECT * FROM cleaned WHERE MONTH BETWEEN 1 AND 6),
stacked AS (
  SELECT 'OP_UNIQUE_CARRIER' AS column_name, OP_UNIQUE_CARRIER AS value FROM fit
  UNION ALL SELECT 'ORIGIN_AIRPORT_ID', ORIGIN_AIRPORT_ID FROM fit
  UNION ALL SELECT 'DEST_AIRPORT_ID', DEST_AIRPORT_ID FROM fit),
vocab AS (
  SELECT column_name, value, count(*) AS count,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS index,
         CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS k
  FROM stacked GROUP BY column_name, value)"""


def fitted_encoding(spark: SparkSession, tables_dir: str) -> tuple[features.FeatureModel, DataFrame]:
    cleaned = cleaned_flights(spark, tables_dir)
    return features.fit_features(fit_rows(cleaned), FLIGHTS), cleaned


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier, origin and destination numbering learned from fit rows, with counts and k."""
    return features.vocabulary(fit_rows(cleaned_flights(spark, tables_dir)), FLIGHTS)


CATEGORY_VOCABULARY_SQL = f"WITH {_FIT_SQL} SELECT column_name, value, count, index, k FROM vocab"


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct flight and categorical column: block width k and the slot set (null if none)."""
    model, cleaned = fitted_encoding(spark, tables_dir)
    vocab = model.vocabularies
    indexed = model.indexed(cleaned.dropDuplicates([KEY]))
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(len(vocab[c])).alias("width"),
                 F.when(F.col(f"{c}__index") < len(vocab[c]), F.col(f"{c}__index").cast("int")).alias("slot"))
        for c in FLIGHTS.categorical])
    return indexed.select(KEY, F.inline(items))


ONE_HOT_ENCODE_SQL = f"""WITH {_FIT_SQL},
flights1 AS (SELECT DISTINCT flight_id, OP_UNIQUE_CARRIER, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID FROM cleaned),
stacked_applied AS (
  SELECT flight_id, 'OP_UNIQUE_CARRIER' AS column_name, OP_UNIQUE_CARRIER AS value FROM flights1
  UNION ALL SELECT flight_id, 'ORIGIN_AIRPORT_ID', ORIGIN_AIRPORT_ID FROM flights1
  UNION ALL SELECT flight_id, 'DEST_AIRPORT_ID', DEST_AIRPORT_ID FROM flights1),
widths AS (SELECT DISTINCT column_name, k FROM vocab)
SELECT a.flight_id, a.column_name, w.k AS width, v.index AS slot
FROM stacked_applied a JOIN widths w USING (column_name)
LEFT JOIN vocab v ON v.column_name = a.column_name AND v.value = a.value"""


def numeric_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit rows, sample standard deviation and scale of DISTANCE and AIR_TIME."""
    return features.scale_stats(fit_rows(cleaned_flights(spark, tables_dir)), FLIGHTS)


NUMERIC_SCALER_STATS_SQL = f"""WITH {_FIT_SQL}
SELECT 'DISTANCE' AS feature, count(*) AS rows, stddev_samp(DISTANCE) AS std,
       CASE WHEN stddev_samp(DISTANCE) <> 0 THEN 1 / stddev_samp(DISTANCE) ELSE 0 END AS scale FROM fit
UNION ALL
SELECT 'AIR_TIME', count(*), stddev_samp(AIR_TIME),
       CASE WHEN stddev_samp(AIR_TIME) <> 0 THEN 1 / stddev_samp(AIR_TIME) ELSE 0 END FROM fit"""


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned flight with complete calendar values and its dense feature vector."""
    model, cleaned = fitted_encoding(spark, tables_dir)
    model.save(f"{work_folder(spark, 'feature_vectors')}/encoding")
    applied = features.calendar_complete(cleaned, FLIGHTS)
    return model.transform(applied).select(KEY, vector_to_array(F.col("features")).alias("features"), LABEL)


def feature_vector_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero (position, value) entries of each distinct flight's feature vector."""
    model, cleaned = fitted_encoding(spark, tables_dir)
    applied = features.calendar_complete(cleaned.dropDuplicates([KEY]), FLIGHTS)
    return model.entries(applied, KEY)


FEATURE_VECTOR_ENTRIES_SQL = f"""WITH {_FIT_SQL},
s AS (SELECT stddev_samp(DISTANCE) AS sd, stddev_samp(AIR_TIME) AS sa FROM fit),
ks AS (SELECT max(k) FILTER (WHERE column_name = 'OP_UNIQUE_CARRIER') AS kc,
              max(k) FILTER (WHERE column_name = 'ORIGIN_AIRPORT_ID') AS ko FROM vocab),
applied AS (SELECT DISTINCT * EXCLUDE (DEP_DEL15) FROM cleaned
            WHERE MONTH IS NOT NULL AND DAY_OF_MONTH IS NOT NULL AND DAY_OF_WEEK IS NOT NULL),
entries AS (
  SELECT flight_id, 0 AS position, CAST(MONTH AS DOUBLE) AS value FROM applied
  UNION ALL SELECT flight_id, 1, CAST(DAY_OF_MONTH AS DOUBLE) FROM applied
  UNION ALL SELECT flight_id, 2, CAST(DAY_OF_WEEK AS DOUBLE) FROM applied
  UNION ALL SELECT flight_id, 3, CASE WHEN sd <> 0 THEN DISTANCE * (1 / sd) ELSE 0 END FROM applied, s
  UNION ALL SELECT flight_id, 4, CASE WHEN sa <> 0 THEN AIR_TIME * (1 / sa) ELSE 0 END FROM applied, s
  UNION ALL SELECT a.flight_id, 5 + v.index, 1.0 FROM applied a
    JOIN vocab v ON v.column_name = 'OP_UNIQUE_CARRIER' AND v.value = a.OP_UNIQUE_CARRIER
  UNION ALL SELECT a.flight_id, 5 + ks.kc + v.index, 1.0 FROM applied a, ks
    JOIN vocab v ON v.column_name = 'ORIGIN_AIRPORT_ID' AND v.value = a.ORIGIN_AIRPORT_ID
  UNION ALL SELECT a.flight_id, 5 + ks.kc + ks.ko + v.index, 1.0 FROM applied a, ks
    JOIN vocab v ON v.column_name = 'DEST_AIRPORT_ID' AND v.value = a.DEST_AIRPORT_ID)
SELECT flight_id, CAST(position AS INTEGER) AS position, value FROM entries WHERE value <> 0"""


def encoding_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows, nulls per calendar column, rows dropped before encoding and kept."""
    return features.calendar_nulls(cleaned_flights(spark, tables_dir), FLIGHTS)


ENCODING_DROPPED_ROWS_SQL = f"""WITH {CLEANED_FLIGHTS_SQL}
SELECT count(*) AS cleaned, count(*) FILTER (WHERE MONTH IS NULL) AS month_null,
       count(*) FILTER (WHERE DAY_OF_MONTH IS NULL) AS day_null,
       count(*) FILTER (WHERE DAY_OF_WEEK IS NULL) AS weekday_null,
       count(*) FILTER (WHERE MONTH IS NULL OR DAY_OF_MONTH IS NULL OR DAY_OF_WEEK IS NULL) AS dropped,
       count(*) FILTER (WHERE MONTH IS NOT NULL AND DAY_OF_MONTH IS NOT NULL AND DAY_OF_WEEK IS NOT NULL) AS kept
FROM cleaned"""


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values of cleaned flights that the fit rows never saw, with row counts."""
    cleaned = cleaned_flights(spark, tables_dir)
    return features.unseen_values(cleaned, fit_rows(cleaned), FLIGHTS)


UNSEEN_CATEGORIES_SQL = f"""WITH {_FIT_SQL},
applied AS (
  SELECT 'OP_UNIQUE_CARRIER' AS column_name, OP_UNIQUE_CARRIER AS value FROM cleaned
  UNION ALL SELECT 'ORIGIN_AIRPORT_ID', ORIGIN_AIRPORT_ID FROM cleaned
  UNION ALL SELECT 'DEST_AIRPORT_ID', DEST_AIRPORT_ID FROM cleaned)
SELECT column_name, value, count(*) AS rows FROM applied a
WHERE NOT EXISTS (SELECT 1 FROM vocab v WHERE v.column_name = a.column_name AND v.value = a.value)
GROUP BY column_name, value"""


def wide_category_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position of each category of every cleaned flight, aircraft and routes included, in a vector of fixed width.

    The flights' vectors are stored beside it, ready to train on.
    """
    raw = flights(spark, tables_dir)
    rows = raw.where(passes_cleaning(raw, FLIGHTS)).dropDuplicates(["flight_id"])
    inputs = {c: F.col(c) for c in ("OP_UNIQUE_CARRIER", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "TAIL_NUM")}
    inputs["route"] = F.concat(F.col("ORIGIN_AIRPORT_ID").cast("string"), F.lit(">"), F.col("DEST_AIRPORT_ID").cast("string"))
    inputs["flight_number"] = F.concat(F.col("OP_CARRIER_FL_NUM").cast("string"), F.lit(" "), F.col("OP_UNIQUE_CARRIER"))
    vectors = hashing.category_vectors(rows, inputs).select("flight_id", FLIGHTS.label, "features")
    write_table(vectors, f"{work_folder(spark, 'wide_category_vectors')}/vectors")
    return hashing.category_positions(rows, ["flight_id"], inputs)
