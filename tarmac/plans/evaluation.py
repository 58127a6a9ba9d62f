"""Evaluation jobs over cleaned flights scored by the fixed seasonal-distance
delay score: class metrics, confusion counts, ROC AUC (exact and binned),
the ROC curve, a threshold sweep and the always-on-time baseline.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.scores import seasonal_distance_score, threshold_prediction
from tarmac.operators import intervals, metrics
from tarmac.plans.common import CLEANED_FLIGHTS_SQL, cleaned_flights

LABEL = "DEP_DEL15"
THRESHOLD = 0.5
# Decision thresholds of the sweep: 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def scored_flights(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Cleaned flights with the delay score and the thresholded prediction."""
    df = cleaned_flights(spark, tables_dir).withColumn("score", seasonal_distance_score())
    return df.withColumn("prediction", threshold_prediction("score", threshold))


_SCORED_SQL = f"""{CLEANED_FLIGHTS_SQL},
scored AS (
  SELECT *, least(1.0, (5 + CASE WHEN MONTH IN (6, 7, 12) THEN 30 ELSE 0 END
                        + floor(DISTANCE / 100)) / 100.0) AS score
  FROM cleaned),
predicted AS (SELECT *, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM scored),
cells AS (
  SELECT count(*) FILTER (WHERE DEP_DEL15 = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE DEP_DEL15 = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE DEP_DEL15 = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE DEP_DEL15 = 1 AND prediction = 0) AS fn
  FROM predicted)"""

# Class-weighted metrics of a binary confusion table (tp, tn, fp, fn).
_WEIGHTED_SQL = """
  CAST(tp + tn + fp + fn AS BIGINT) AS rows,
  (tp + tn)::DOUBLE / (tp + tn + fp + fn) AS accuracy,
  ((tn + fp) * (CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0 END)
   + (tp + fn) * (CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END))
   / (tp + tn + fp + fn) AS weighted_precision,
  ((tn + fp) * (CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0 END)
   + (tp + fn) * (CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END))
   / (tp + tn + fp + fn) AS weighted_recall,
  ((tn + fp) * (CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0 END)
   + (tp + fn) * (CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END))
   / (tp + tn + fp + fn) AS weighted_f1"""


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 of score > 0.5."""
    return metrics.class_metrics(scored_flights(spark, tables_dir), LABEL, "prediction")


CLASSIFICATION_METRICS_SQL = f"WITH {_SCORED_SQL} SELECT {_WEIGHTED_SQL} FROM cells"


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, tn, fp, fn of score > 0.5 with delayed as positive."""
    return metrics.confusion(scored_flights(spark, tables_dir), LABEL, "prediction")


CONFUSION_COUNTS_SQL = f"WITH {_SCORED_SQL} SELECT tp, tn, fp, fn FROM cells"


def positive_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed-class precision, recall and F1 of score > 0.5."""
    return metrics.positive_class_metrics(scored_flights(spark, tables_dir), LABEL, "prediction")


POSITIVE_CLASS_METRICS_SQL = f"""WITH {_SCORED_SQL}
SELECT CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS positive_precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS positive_recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS positive_f1
FROM cells"""


def baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and confusion counts of always predicting 'on time' (0)."""
    df = cleaned_flights(spark, tables_dir)
    df = df.withColumn("prediction", F.when(F.col(LABEL).isNotNull(), F.lit(0.0)))
    values = metrics.evaluate(df, LABEL, "prediction", score=None, digits=None)
    return metrics.metrics_row(spark, values, [*metrics.CLASS_METRIC_COLUMNS, "auc", *metrics.CONFUSION_COLUMNS])


BASELINE_METRICS_SQL = f"""WITH {CLEANED_FLIGHTS_SQL},
cells AS (
  SELECT 0 AS tp, count(*) FILTER (WHERE DEP_DEL15 = 0) AS tn, 0 AS fp,
         count(*) FILTER (WHERE DEP_DEL15 = 1) AS fn FROM cleaned)
SELECT {_WEIGHTED_SQL}, CAST(NULL AS DOUBLE) AS auc,
       CAST(tp AS BIGINT) AS tp, tn, CAST(fp AS BIGINT) AS fp, fn FROM cells"""


def roc_auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the delay score, ties counting half."""
    return metrics.roc_auc(scored_flights(spark, tables_dir), LABEL, "score")


_HIST_SQL = f"""{_SCORED_SQL},
hist AS (SELECT score, count(*) FILTER (WHERE DEP_DEL15 = 1) AS pos,
                count(*) FILTER (WHERE DEP_DEL15 = 0) AS neg FROM scored GROUP BY score),
ranked AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                     AS neg_below,
                     coalesce(sum(pos) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                     AS pos_below
           FROM hist)"""

ROC_AUC_EXACT_SQL = f"""WITH {_HIST_SQL}
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM ranked"""


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of the delay score from at most 1000 curve points."""
    return metrics.roc_auc_binned(scored_flights(spark, tables_dir), LABEL, "score")


def metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted metrics and AUC of score > 0.5, rounded to four decimals."""
    values = metrics.evaluate(scored_flights(spark, tables_dir), LABEL, "prediction", score="score", digits=4)
    return metrics.metrics_row(spark, values, ["accuracy", "weighted_precision", "weighted_recall",
                                               "weighted_f1", "auc"])


METRIC_REPORT_SQL = f"""WITH {_HIST_SQL},
w AS (SELECT {_WEIGHTED_SQL} FROM cells),
a AS (SELECT sum(pos * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) AS auc FROM ranked)
SELECT round(accuracy, 4) AS accuracy, round(weighted_precision, 4) AS weighted_precision,
       round(weighted_recall, 4) AS weighted_recall, round(weighted_f1, 4) AS weighted_f1,
       round(auc, 4) AS auc
FROM w, a"""


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and delayed-class precision and recall at thresholds 0.05..0.95."""
    return metrics.threshold_sweep(scored_flights(spark, tables_dir), LABEL, "score", SWEEP_THRESHOLDS)


THRESHOLD_SWEEP_SQL = f"""WITH {_SCORED_SQL},
ts AS (SELECT round(0.05 * i, 2) AS t FROM range(1, 20) r(i)),
c AS (
  SELECT t, count(*) FILTER (WHERE DEP_DEL15 = 1 AND score > t) AS tp,
            count(*) FILTER (WHERE DEP_DEL15 = 0 AND score > t) AS fp,
            count(*) FILTER (WHERE DEP_DEL15 = 0 AND score <= t) AS tn,
            count(*) FILTER (WHERE DEP_DEL15 = 1 AND score <= t) AS fn
  FROM ts, scored GROUP BY t)
SELECT CAST(t AS DOUBLE) AS t, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall
FROM c"""


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positive rates at every distinct score."""
    return metrics.roc_curve(scored_flights(spark, tables_dir), LABEL, "score")


ROC_CURVE_POINTS_SQL = f"""WITH {_HIST_SQL},
totals AS (SELECT sum(pos) AS p, sum(neg) AS n FROM hist)
SELECT score, CAST(p - pos_below AS BIGINT) AS tp, CAST(n - neg_below AS BIGINT) AS fp,
       (p - pos_below)::DOUBLE / p AS tpr, (n - neg_below)::DOUBLE / n AS fpr
FROM ranked, totals"""


def decision_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned flight's score and its class at the strict threshold 0.2."""
    df = scored_flights(spark, tables_dir, threshold=0.2)
    return df.select("flight_id", LABEL, "score", "prediction")


DECISION_THRESHOLD_SQL = f"""WITH {_SCORED_SQL}
SELECT flight_id, DEP_DEL15, score, CASE WHEN score > 0.2 THEN 1.0 ELSE 0.0 END AS prediction FROM scored"""


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric of the delay score with its 95% interval, to tell real differences between models from chance."""
    return intervals.metric_intervals(scored_flights(spark, tables_dir), "flight_id", LABEL, "score", THRESHOLD)
