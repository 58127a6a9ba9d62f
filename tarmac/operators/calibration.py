"""Turning scores into real probabilities, and checking how real they are.

A model trained on rebalanced rows ranks rows well but overstates chances.
Isotonic regression learns the non-decreasing map from its scores to the
observed rates of rows that weren't rebalanced.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores between 0 and 1 are gathered at this many points, each weighted by its rows, so
# that the regression's last step, on the driver, has as many points whatever the data.
POINTS = 10_000


def fit_calibration(scored: DataFrame, label: str, score: str = "score", points: int = POINTS) -> IsotonicRegressionModel | None:
    """The map from scores to rates; None without rows."""
    gathered = (scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
                .groupBy(F.floor(F.col(score) * points).alias("point"))
                .agg(F.avg(score).alias("score"), F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("rows")))
    if gathered.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows").fit(gathered)


def calibrate(model: IsotonicRegressionModel | None, scored: DataFrame, score: str = "score", output: str = "calibrated") -> DataFrame:
    """Add each row's calibrated probability; between two learned points it is interpolated. Without a model it is the score."""
    if model is None:
        return scored.withColumn(output, F.col(score))
    return model.setFeaturesCol(score).setPredictionCol(output).transform(scored)


def reliability(scored: DataFrame, label: str, raw: str = "score", calibrated: str = "calibrated", bands: int = 20) -> DataFrame:
    """Per band of calibrated probability: rows, positives, mean raw and calibrated probability, and the observed rate.

    Band b reaches from b / ``bands`` to below the next one; 1 is in the last band.
    """
    place = F.floor(F.col(calibrated) * bands)
    # The product may have been rounded up to the next band's start.
    band = F.least(place - (F.col(calibrated) < place / bands).cast("int"), F.lit(bands - 1)).cast("int")
    # So may a mean of equal values, to just outside them.
    mean = F.greatest(F.min(calibrated), F.least(F.max(calibrated), F.avg(calibrated)))
    return (scored.groupBy(band.alias("band"))
            .agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives"),
                 F.avg(raw).alias("mean_raw"), mean.alias("mean_calibrated"))
            .withColumn("observed_rate", F.col("positives") / F.col("rows")))
