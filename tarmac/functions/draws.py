"""Repeatable pseudo-random draws keyed by row content.

Spark's seeded ``rand``, ``sample`` and ``randomSplit`` depend on how rows
are partitioned, so the same seed can pick different rows after a
repartition or a retried task. Here every draw is a hash of a purpose-specific
salt and the row key, computed inside the JVM with ``xxhash64``. The result is
a uniform number in [0, 1) that depends only on the key, the purpose and the
seed, so a draw survives repartitioning, executor loss and reruns.

Give each purpose its own salt: a shared salt would correlate, for example, a
25% sample with the training split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)

# exp(-rate), where the cumulative probabilities start, is zero in floating point not far above it.
MAX_POISSON_RATE = 700


def uniform(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Uniform double in [0, 1) determined by (purpose, seed, keys)."""
    h = F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def bernoulli(u: Column, probability: float) -> Column:
    """True with the given probability for a uniform draw ``u``."""
    return u < F.lit(float(probability))


def poisson_cut_points(rate: float) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) for k = 0, 1, ... until they reach 1."""
    if rate < 0:
        raise ValueError("a Poisson rate cannot be negative")
    if rate > MAX_POISSON_RATE:
        raise ValueError(f"a Poisson rate cannot exceed {MAX_POISSON_RATE}")
    cuts: list[float] = []
    term = math.exp(-rate)
    total = term
    k = 0
    # Beyond the rate the terms only shrink, so a sum that no longer grows never will.
    while total < 1.0 and (k < rate or total + term * rate / (k + 1) > total):
        cuts.append(total)
        k += 1
        term *= rate / k
        total += term
    return cuts


def poisson_count(u: Column, rate: float) -> Column:
    """Inverse-CDF Poisson draw: the number of copies for a uniform draw ``u``."""
    cuts = poisson_cut_points(rate)
    if not cuts:
        return F.lit(0)
    expr = F.when(u < F.lit(cuts[0]), F.lit(0))
    for k, cut in enumerate(cuts[1:], start=1):
        expr = expr.when(u < F.lit(cut), F.lit(k))
    return expr.otherwise(F.lit(len(cuts)))


def categorical(u: Column, labels: list[str], weights: list[float]) -> Column:
    """Pick one label per draw with the given weights (normalised to sum to 1)."""
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    bound = 0.0
    expr = None
    for label, weight in zip(labels[:-1], weights[:-1]):
        bound += weight / total
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)
