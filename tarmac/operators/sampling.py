"""Splitting, sampling and rebalancing keyed by row content.

Every draw is a hash of the row key with a purpose-specific salt (see
:mod:`tarmac.functions.draws`), so the same input and seed give the same
rows however the data is partitioned, and a retried task redraws nothing.
Copies of a row (rows sharing a key) share their draws: they land in the
same split and fold, and are sampled together.

Rebalancing happens in one scan: each row gets a number of copies (a
Poisson count for classes that are oversampled, 0 or 1 for classes that
are undersampled) and is expanded with ``explode``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.draws import bernoulli, categorical, poisson_count, uniform

SPLITS = ("train", "validation", "test")
# Halving steps of the capped sample's threshold ladder (2**-60 of the fraction at the finest).
LADDER_STEPS = 61


@dataclass(frozen=True)
class Rates:
    """Rebalancing rates: expected copies of each positive and each negative row.

    A rate above 1, or any rate with ``replace`` set, draws a Poisson number of
    copies (sampling with replacement); otherwise each row is kept once with
    probability equal to the rate.
    """

    positive: float
    negative: float
    replace_positive: bool = True
    replace_negative: bool = False


def _keys(key: str | list[str]) -> list[Column]:
    return [F.col(k) for k in ([key] if isinstance(key, str) else key)]


def assign_split(df: DataFrame, key: str | list[str], weights: dict[str, float] | None = None,
                 seed: int = 42, column: str = "split") -> DataFrame:
    """Add a split name drawn per key with the given weights (70/15/15 by default)."""
    weights = weights or {"train": 0.70, "validation": 0.15, "test": 0.15}
    u = uniform("split", seed, *_keys(key))
    return df.withColumn(column, categorical(u, list(weights), list(weights.values())))


def assign_fold(df: DataFrame, key: str | list[str], folds: int, seed: int = 12345,
                column: str = "fold") -> DataFrame:
    """Add a fold number 0..folds-1, each with probability 1/folds, drawn per key."""
    u = uniform("fold", seed, *_keys(key))
    return df.withColumn(column, F.least(F.floor(u * folds), F.lit(folds - 1)).cast("int"))


def sample_keys(df: DataFrame, key: str | list[str], fraction: float, seed: int = 42,
                purpose: str = "sample") -> DataFrame:
    """Keep each key with probability ``fraction``; all rows of a key go together."""
    return df.where(bernoulli(uniform(purpose, seed, *_keys(key)), fraction))


def copies(label: Column, u: Column, rates: Rates) -> Column:
    """Number of copies of a row: by class, a Poisson count or a 0/1 draw."""
    def count(rate: float, replace: bool) -> Column:
        if replace or rate > 1:
            return poisson_count(u, rate)
        return bernoulli(u, rate).cast("int")

    return (F.when(label == 1, count(rates.positive, rates.replace_positive))
             .when(label == 0, count(rates.negative, rates.replace_negative))
             .otherwise(F.lit(0)))


def rebalance(df: DataFrame, label: str, key: str | list[str], rates: Rates, seed: int = 42,
              copy_column: str = "copy_no", only: Column | None = None) -> DataFrame:
    """Repeat each row a drawn number of times, numbering copies from 1.

    Positives (label 1) and negatives (label 0) get their own rates; other
    labels are dropped. Rows where ``only`` is false are kept once, unchanged,
    with copy number 1 (used to leave the test split untouched).
    """
    u = uniform("copies", seed, *_keys(key))
    n = copies(F.col(label), u, rates)
    if only is not None:
        n = F.when(only, n).otherwise(F.lit(1))
    return (df.withColumn("__copies", n)
              .where(F.col("__copies") > 0)
              .withColumn(copy_column, F.explode(F.sequence(F.lit(1), F.col("__copies"))))
              .drop("__copies"))


def oversample(df: DataFrame, key: str | list[str], rate: float, seed: int = 42,
               copy_column: str = "copy_no") -> DataFrame:
    """Repeat each row a Poisson(rate) number of times, possibly zero."""
    u = uniform("copies", seed, *_keys(key))
    return (df.withColumn("__copies", poisson_count(u, rate))
              .where(F.col("__copies") > 0)
              .withColumn(copy_column, F.explode(F.sequence(F.lit(1), F.col("__copies"))))
              .drop("__copies"))


def undersample(df: DataFrame, key: str | list[str], fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row once with probability ``fraction``."""
    return df.where(bernoulli(uniform("copies", seed, *_keys(key)), fraction))


def prepare_splits(df: DataFrame, label: str, key: str, rates: dict[str, Rates],
                   weights: dict[str, float] | None = None, seed: int = 42,
                   split_column: str = "split", copy_column: str = "copy_no") -> DataFrame:
    """Split by key, then rebalance the splits named in ``rates``; others stay as they are.

    The split is drawn before any copy is made, so all copies of a row stay in
    its split. Unrebalanced rows get copy number 1.
    """
    split = assign_split(df, key, weights, seed, split_column)
    u = uniform("copies", seed, F.col(key))
    n = F.lit(1)
    for name, r in rates.items():
        n = F.when(F.col(split_column) == name, copies(F.col(label), u, r)).otherwise(n)
    return (split.withColumn("__copies", n)
                 .where(F.col("__copies") > 0)
                 .withColumn(copy_column, F.explode(F.sequence(F.lit(1), F.col("__copies"))))
                 .drop("__copies"))


def capped_sample(df: DataFrame, key: str | list[str], fraction: float, cap: int, seed: int = 42,
                  purpose: str = "sample") -> DataFrame:
    """Keep each row with probability ``fraction``; if more than ``cap`` remain,
    keep exactly the ``cap`` with the smallest draws.

    The draw orders rows pseudo-randomly, regardless of class or input order.
    One aggregation counts the rows under a ladder of halving draw thresholds
    (``fraction``, ``fraction``/2, ...); the final top-``cap`` then only sorts
    the rows under the smallest threshold that still holds ``cap`` rows,
    about twice the cap at most, so the work outside the two scans stays
    bounded by the cap rather than by the input.
    """
    keys = _keys(key)
    drawn = df.withColumn("__u", uniform(purpose, seed, *keys))
    ladder = [fraction / (2 ** i) for i in range(LADDER_STEPS)]
    counts = drawn.agg(*[F.count_if(F.col("__u") < F.lit(t)).alias(f"c{i}") for i, t in enumerate(ladder)]).first()
    if counts["c0"] <= cap:
        return drawn.where(F.col("__u") < F.lit(fraction)).drop("__u")
    level = max(i for i in range(LADDER_STEPS) if counts[f"c{i}"] >= cap)
    narrowed = drawn.where(F.col("__u") < F.lit(ladder[level]))
    return narrowed.orderBy(F.col("__u"), *keys).limit(cap).drop("__u")
