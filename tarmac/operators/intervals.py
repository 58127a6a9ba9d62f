"""Intervals for evaluation metrics by the bootstrap.

Rows are drawn anew as often as there are keys, each key with all its copies. All
metrics depend only on how many keys have each label, score and number of copies,
and so does a new draw: it is one multinomial draw over those few counts. So the
rows are read once, whatever the number of draws.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores between 0 and 1 are told apart up to this many points, which bounds the counts.
POINTS = 10_000
DRAWS = 2000
_TOGETHER = 1 << 22


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(len(part)), where=whole != 0)


def binary_metrics(counts: np.ndarray, label: np.ndarray, point: np.ndarray, predicted: np.ndarray) -> dict[str, np.ndarray]:
    """Each metric for each row of ``counts``, which say how many rows every (label, score, prediction) has."""
    counts = counts.astype(np.float64)
    tp, fp, fn, tn = (counts[:, (label == y) & (predicted == p)].sum(axis=1) for y, p in ((1, 1), (0, 1), (1, 0), (0, 0)))
    rows, found = tp + fp + fn + tn, {}
    found["accuracy"] = _share(tp + tn, rows)
    for name, one, zero in (("precision", _share(tp, tp + fp), _share(tn, tn + fn)), ("recall", _share(tp, tp + fn), _share(tn, tn + fp)),
                            ("f1", _share(2 * tp, 2 * tp + fp + fn), _share(2 * tn, 2 * tn + fp + fn))):
        found[name] = one
        found[f"weighted_{name}"] = _share((tp + fn) * one + (tn + fp) * zero, rows)
    points, place = np.unique(point, return_inverse=True)
    sides = []
    for y in (1, 0):
        side = np.zeros((len(points), len(counts)))
        np.add.at(side, place[label == y], counts[:, label == y].T)
        sides.append(side)
    positives, negatives = sides
    below = np.cumsum(negatives, axis=0) - negatives
    pairs = (tp + fn) * (tn + fp)
    found["auc"] = np.where(pairs > 0, _share((positives * (below + negatives / 2)).sum(axis=0), pairs), np.nan)
    return found


def metric_intervals(df: DataFrame, key: str, label: str, score: str, threshold: float = 0.5, draws: int = DRAWS,
                     level: float = 0.95, seed: int = 42) -> DataFrame:
    """Per metric its ``value`` over all rows and the ``lower`` and ``upper`` end of its interval.

    A row is predicted 1 if its score is above ``threshold``. Rows need a label of 0
    or 1 and a score. AUC is null without both classes; other metrics are 0 where
    a denominator is 0. Without rows, nothing is returned.
    """
    spark = df.sparkSession
    schema = "metric string, value double, lower double, upper double"
    keyed = (df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
             .groupBy(key, F.col(label).cast("int").alias("y"), F.round(F.col(score) * POINTS).cast("long").alias("point"),
                      (F.col(score) > threshold).cast("int").alias("p")).agg(F.count("*").alias("copies")))
    cells = keyed.groupBy("y", "point", "p", "copies").count().orderBy("y", "point", "p", "copies").collect()
    if not cells:
        return spark.createDataFrame([], schema)
    y, point, predicted, copies, keys = np.array([tuple(cell) for cell in cells], dtype=np.int64).T
    value = {name: found[0] for name, found in binary_metrics((keys * copies)[None, :], y, point, predicted).items()}
    rng, drawn = np.random.default_rng(seed), []
    step = max(1, _TOGETHER // len(cells))
    for start in range(0, draws, step):
        sample = rng.multinomial(keys.sum(), keys / keys.sum(), size=min(step, draws - start)) * copies
        drawn.append(binary_metrics(sample, y, point, predicted))
    rows = []
    for name, exact in value.items():
        sample = np.concatenate([part[name] for part in drawn])
        ends = np.nanquantile(sample, [(1 - level) / 2, (1 + level) / 2]) if not np.isnan(exact) else [np.nan] * 2
        rows.append((name, *(None if np.isnan(x) else float(x) for x in (exact, *ends))))
    return spark.createDataFrame(rows, schema)
