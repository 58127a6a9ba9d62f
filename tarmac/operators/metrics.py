"""Evaluation of binary predictions and scores, returned as DataFrames.

Class metrics all follow from one grouped count of (label, prediction)
pairs, so all metrics of a model take a single pass over its scored rows.
ROC statistics follow from a per-score histogram of positives and
negatives. The exact AUC ranks the distinct scores with running sums
inside score-range buckets plus per-bucket offsets, so no step needs a
single-partition window over the data.

For class c, with n_c rows labelled c, q_c rows predicted c and t_c both:
P_c = t_c / q_c, R_c = t_c / n_c, F_c = 2 P_c R_c / (P_c + R_c), each 0 when
undefined; weighted metrics sum them times n_c / N.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root

# Fewest score-range buckets the exact AUC spreads its running sums over,
# and about how many distinct scores each bucket holds at most.
RANK_BUCKETS = 64
SCORES_PER_BUCKET = 2_000_000
# Largest number of cut points of the binned ROC curve.
MAX_CURVE_POINTS = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """tp, tn, fp, fn with 1 as the positive class; nulls and other values fall in no cell."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def pair_counts(df: DataFrame, label: str, prediction: str) -> dict[tuple[float, float], int]:
    """Rows per (label, prediction) pair; rows with a null in either go.

    One aggregation with map-side partial counts; the result has at most
    (number of classes) squared entries, so it is safe to bring to the driver.
    """
    pairs = (df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
               .groupBy(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p"))
               .agg(F.count(F.lit(1)).alias("k")))
    return {(r["y"], r["p"]): int(r["k"]) for r in pairs.collect()}


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def summarize(pairs: dict[tuple[float, float], int]) -> dict[str, float | int | None]:
    """All class metrics and confusion counts from (label, prediction) pair counts."""
    classes = sorted({y for y, _ in pairs} | {p for _, p in pairs})
    total = sum(pairs.values())
    out: dict[str, float | int | None] = {"rows": total}
    wp = wr = wf = correct = 0.0
    for c in classes:
        n = sum(k for (y, _), k in pairs.items() if y == c)
        q = sum(k for (_, p), k in pairs.items() if p == c)
        t = pairs.get((c, c), 0)
        precision, recall = _div(t, q), _div(t, n)
        f1 = _div(2 * precision * recall, precision + recall)
        wp += n * precision
        wr += n * recall
        wf += n * f1
        correct += t
    out["accuracy"] = _div(correct, total) if total else None
    out["weighted_precision"] = _div(wp, total) if total else None
    out["weighted_recall"] = _div(wr, total) if total else None
    out["weighted_f1"] = _div(wf, total) if total else None
    tp, tn = pairs.get((1.0, 1.0), 0), pairs.get((0.0, 0.0), 0)
    fp, fn = pairs.get((0.0, 1.0), 0), pairs.get((1.0, 0.0), 0)
    out.update(tp=tp, tn=tn, fp=fp, fn=fn,
               positive_precision=_div(tp, tp + fp), positive_recall=_div(tp, tp + fn),
               positive_f1=_div(2 * tp, 2 * tp + fp + fn))
    return out


CLASS_METRIC_COLUMNS = ["rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]
POSITIVE_METRIC_COLUMNS = ["positive_precision", "positive_recall", "positive_f1"]
CONFUSION_COLUMNS = ["tp", "tn", "fp", "fn"]
_TYPES = {"rows": "bigint", "tp": "bigint", "tn": "bigint", "fp": "bigint", "fn": "bigint"}


def metrics_row(spark, values: dict, columns: list[str], leading: dict | None = None) -> DataFrame:
    """A one-row DataFrame of the chosen metric columns (bigint counts, double rates)."""
    leading = leading or {}
    names = [*leading, *columns]
    types = [leading[k][1] for k in leading] + [_TYPES.get(c, "double") for c in columns]
    row = tuple([leading[k][0] for k in leading] + [values.get(c) for c in columns])
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    return spark.createDataFrame([row], schema)


def class_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, accuracy, weighted_precision, weighted_recall, weighted_f1."""
    return metrics_row(df.sparkSession, summarize(pair_counts(df, label, prediction)), CLASS_METRIC_COLUMNS)


def positive_class_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Delayed-class precision, recall and F1; each 0 when its denominator is 0."""
    return metrics_row(df.sparkSession, summarize(pair_counts(df, label, prediction)),
                       POSITIVE_METRIC_COLUMNS)


def score_histogram(df: DataFrame, label: str, score: Column | str, weight: str | None = None) -> DataFrame:
    """Per distinct score: pos (label 1) and neg (label 0) rows. Null scores and labels go.

    ``weight`` names a column that says how many rows each row stands for.
    """
    n = F.col(weight) if weight else F.lit(1).cast("bigint")
    s = _col(score).cast("double")
    y = F.col(label)
    return (df.where(s.isNotNull() & y.isin(0, 1))
              .groupBy(s.alias("score"))
              .agg(F.sum(F.when(y == 1, n).otherwise(0)).alias("pos"), F.sum(F.when(y == 0, n).otherwise(0)).alias("neg")))


def ranked_scores(df: DataFrame, label: str, score: Column | str,
                  buckets: int | None = None, weight: str | None = None) -> tuple[DataFrame, int, int]:
    """Per distinct score: pos, neg, and pos_below / neg_below (rows with a lower score).

    Returns (table, total positives, total negatives). The histogram is
    checkpointed and cut into score-range buckets at approximate quantiles,
    about ``SCORES_PER_BUCKET`` distinct scores each (at least
    ``RANK_BUCKETS`` buckets), so no window task grows with the data. Inside a
    bucket a running sum ranks the scores; each bucket's offset is a running
    sum over the per-bucket totals, joined back by broadcast (one row per
    bucket). Only the cut points and the two totals reach the driver.
    """
    checkpoint_root(df.sparkSession)
    hist = score_histogram(df, label, score, weight).checkpoint()
    if buckets is None:
        buckets = max(RANK_BUCKETS, math.ceil(hist.count() / SCORES_PER_BUCKET))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({c for c in hist.approxQuantile("score", probs, 1.0 / (4 * buckets))
                   if c == c and c not in (float("inf"), float("-inf"))})
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bucket",
                          handleInvalid="keep").transform(hist)
    totals = bucketed.groupBy("bucket").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("bucket",
                            F.coalesce(F.sum("p").over(before), F.lit(0)).alias("pos_offset"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("neg_offset"))
    grand = totals.agg(F.sum("p"), F.sum("n")).first()
    p, n = int(grand[0] or 0), int(grand[1] or 0)
    w = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.join(F.broadcast(offsets), on="bucket")
              .withColumn("pos_below", F.col("pos_offset") + F.coalesce(F.sum("pos").over(w), F.lit(0)))
              .withColumn("neg_below", F.col("neg_offset") + F.coalesce(F.sum("neg").over(w), F.lit(0)))
              .select("score", "pos", "neg", "pos_below", "neg_below"))
    return ranked, p, n


def roc_auc(df: DataFrame, label: str, score: Column | str, weight: str | None = None) -> DataFrame:
    """One row: positives, negatives and the exact ROC AUC, ties counting half.

    AUC is the share of (delayed, on-time) pairs where the delayed row scores
    higher; null when a class is absent.
    """
    ranked, p, n = ranked_scores(df, label, score, weight=weight)
    spark = df.sparkSession
    if p == 0 or n == 0:
        return spark.createDataFrame([(p, n, None)], "positives bigint, negatives bigint, auc double")
    credit = F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg") / 2.0))
    return ranked.agg((credit / F.lit(float(p) * float(n))).alias("auc")).select(
        F.lit(p).cast("bigint").alias("positives"), F.lit(n).cast("bigint").alias("negatives"), "auc")


def roc_curve(df: DataFrame, label: str, score: Column | str) -> DataFrame:
    """One row per distinct score s: tp and fp (rows with score >= s), tpr and fpr."""
    ranked, p, n = ranked_scores(df, label, score)
    tp = F.lit(p) - F.col("pos_below")
    fp = F.lit(n) - F.col("neg_below")
    return ranked.select(
        "score", tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        (tp / F.lit(p) if p else F.lit(None).cast("double")).alias("tpr"),
        (fp / F.lit(n) if n else F.lit(None).cast("double")).alias("fpr"),
    ).orderBy(F.col("score").desc())


def roc_auc_binned(df: DataFrame, label: str, score: Column | str,
                   max_points: int = MAX_CURVE_POINTS) -> DataFrame:
    """One row: positives, negatives and the AUC of the ROC curve taken at no more
    than ``max_points`` cut points (approximate score quantiles).

    Scores between two cut points count as tied, so the error is at most
    sum over bins of pos_b * neg_b / (2 P N); a score holding many rows gets
    a bin of its own. Only one pass over the rows and one over the bins.
    """
    s = _col(score).cast("double")
    scored = df.where(s.isNotNull() & F.col(label).isin(0, 1)).select(s.alias("score"), F.col(label).alias("y"))
    probs = [i / max_points for i in range(1, max_points)]
    cuts = sorted({c for c in scored.approxQuantile("score", probs, 1.0 / (10 * max_points))
                   if c == c and c not in (float("inf"), float("-inf"))})
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    bins = (Bucketizer(splits=splits, inputCol="score", outputCol="bin", handleInvalid="keep")
            .transform(scored)
            .groupBy("bin").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")))
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = bins.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    p, n = F.sum("pos"), F.sum("neg")
    credit = F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0))
    return below.agg(
        F.coalesce(p, F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("negatives"),
        F.when((p > 0) & (n > 0), credit / (p.cast("double") * n.cast("double"))).alias("auc_approx"),
    )


def threshold_sweep(df: DataFrame, label: str, score: Column | str, thresholds: list[float]) -> DataFrame:
    """Confusion counts and delayed-class precision and recall at each threshold.

    A row is predicted delayed when its score is strictly above the threshold.
    Computed from the per-score histogram in one aggregation.
    """
    hist = score_histogram(df, label, score)
    aggs = []
    for i, t in enumerate(thresholds):
        above = F.col("score") > F.lit(float(t))
        aggs += [
            F.sum(F.when(above, F.col("pos")).otherwise(0)).alias(f"tp{i}"),
            F.sum(F.when(above, F.col("neg")).otherwise(0)).alias(f"fp{i}"),
            F.sum(F.when(~above, F.col("neg")).otherwise(0)).alias(f"tn{i}"),
            F.sum(F.when(~above, F.col("pos")).otherwise(0)).alias(f"fn{i}"),
        ]
    sums = hist.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("t"),
                 F.coalesce(F.col(f"tp{i}"), F.lit(0)).cast("bigint").alias("tp"),
                 F.coalesce(F.col(f"fp{i}"), F.lit(0)).cast("bigint").alias("fp"),
                 F.coalesce(F.col(f"tn{i}"), F.lit(0)).cast("bigint").alias("tn"),
                 F.coalesce(F.col(f"fn{i}"), F.lit(0)).cast("bigint").alias("fn"))
        for i, t in enumerate(thresholds)
    ])
    out = sums.select(F.inline(rows))
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return out.select("t", "tp", "fp", "tn", "fn",
                      _safe_div(tp, tp + fp).alias("precision"),
                      _safe_div(tp, tp + fn).alias("recall"))


def auc_value(df: DataFrame, label: str, score: Column | str, weight: str | None = None) -> float | None:
    """The exact ROC AUC as a number (None when a class is absent)."""
    return roc_auc(df, label, score, weight).first()["auc"]


def evaluate(df: DataFrame, label: str, prediction: str, score: Column | str | None = None,
             digits: int | None = 4) -> dict[str, float | int | None]:
    """Class-weighted metrics, confusion counts, delayed-class metrics and AUC.

    AUC is computed only when a score is given, otherwise it is None. Rates
    are rounded to ``digits`` decimals unless ``digits`` is None. The rows are
    scored once: all metrics follow from the count of each label, prediction and
    score, which is checkpointed.
    """
    if score is None:
        values = summarize(pair_counts(df, label, prediction))
        values["auc"] = None
    else:
        checkpoint_root(df.sparkSession)
        counts = (df.groupBy(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p"), _col(score).cast("double").alias("score"))
                    .agg(F.count("*").alias("k")).checkpoint())
        pairs = counts.where("y is not null and p is not null").groupBy("y", "p").agg(F.sum("k").alias("k")).collect()
        values = summarize({(r["y"], r["p"]): int(r["k"]) for r in pairs})
        values["auc"] = auc_value(counts, "y", "score", "k")
    if digits is not None:
        for k in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "auc",
                  *POSITIVE_METRIC_COLUMNS):
            if values.get(k) is not None:
                values[k] = round(values[k], digits)
    return values
