"""A fixed rule-of-thumb delay score.

Evaluation operators need a score to rank flights by. This one needs no
training, so metric reports can be checked against plain SQL: summer and
December flights and longer routes are more often late.

    score = min(1, (5 + 30 * [MONTH in 6, 7, 12] + floor(DISTANCE / 100)) / 100)

A null month adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months with the highest delay rates: June, July and December.
PEAK_MONTHS = (6, 7, 12)


def seasonal_distance_score(month: str = "MONTH", distance: str = "DISTANCE") -> Column:
    peak = F.when(F.col(month).isin(*PEAK_MONTHS), F.lit(30)).otherwise(F.lit(0))
    # Far beyond the distance that gives the highest score; an infinite one has no whole part.
    capped = F.when(F.isnan(distance) | (F.col(distance) <= 1e6), F.col(distance)).when(F.col(distance) > 1e6, F.lit(1e6))
    raw = (F.lit(5) + peak + F.floor(capped / 100)).cast("double") / 100.0
    return F.least(raw, F.lit(1.0))


def peak_season_flag(month: str = "MONTH") -> Column:
    """1 for a peak-season month, 0 otherwise (null month gives 0)."""
    return F.when(F.col(month).isin(*PEAK_MONTHS), F.lit(1)).otherwise(F.lit(0))


def threshold_prediction(score: Column | str, threshold: float) -> Column:
    """1.0 when the score is strictly above the threshold, else 0.0; null stays null."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNull(), F.lit(None).cast("double")).otherwise((s > F.lit(threshold)).cast("double"))
