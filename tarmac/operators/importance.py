"""How much a fitted logistic model relies on each of its inputs."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import metrics
from tarmac.operators.features import FeatureModel
from tarmac.session import work_folder
from tarmac.sources.tables import read_table, write_table

ROWS_PER_GROUP = 100_000
# Probabilities of rearranged rows that agree to this many parts count as tied.
SCORE_PARTS = 100_000


def permutation_importance(encoding: FeatureModel, model: LogisticRegressionModel, rows: DataFrame, label: str,
                           repeats: int = 5, seed: int = 42) -> DataFrame:
    """The ROC AUC on ``rows``, and what is left of it with one input's values rearranged among them.

    Returns ``feature``, ``auc``, ``shuffled_auc`` (the mean of ``repeats``
    rearrangements) and ``importance``, their difference; all null if one class
    is absent. A logistic model adds up its inputs, so a row takes over the
    other row's share for one input and is not encoded again. Rows are dealt at
    random into groups of about ``ROWS_PER_GROUP``, put in random order, and
    each takes the values of the next one.
    """
    spark = rows.sparkSession
    names = [*encoding.spec.calendar, *encoding.spec.scaled, *encoding.spec.categorical]
    effects = encoding.effects(rows, model.coefficients.toArray().tolist()).select(F.col(label).cast("int").alias("label"), "effects")
    effects = effects.withColumn("margin", F.aggregate("effects", F.lit(float(model.intercept)), lambda total, x: total + x))
    effects = read_table(spark, write_table(effects, work_folder(spark, "input-effects")))
    auc = metrics.auc_value(effects, "label", "margin")
    schema = "feature string, auc double, shuffled_auc double, importance double"
    if auc is None:
        return spark.createDataFrame([(name, None, None, None) for name in names], schema)

    groups = math.ceil(effects.count() / ROWS_PER_GROUP)
    dealt = (effects.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
             .withColumn("group", F.floor(F.rand(seed) * groups)).withColumn("place", F.rand(seed + 1)))
    order = Window.partitionBy("repeat", "group").orderBy("place")
    first = F.first("effects").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    taken = dealt.withColumn("other", F.coalesce(F.lead("effects").over(order), first))
    margins = F.array(*[F.struct(F.lit(i).alias("input"), (F.col("margin") - F.col("effects")[i] + F.col("other")[i]).alias("changed"))
                        for i in range(len(names))])
    scores = taken.select("repeat", "label", F.inline(margins)).withColumn("score", F.floor(SCORE_PARTS / (1 + F.exp(-F.col("changed")))))
    counts = scores.groupBy("input", "repeat", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    below = Window.partitionBy("input", "repeat").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    credit = F.sum(F.col("pos").cast("double") * (F.coalesce("neg_below", F.lit(0)) + F.col("neg") / 2))
    aucs = (counts.withColumn("neg_below", F.sum("neg").over(below)).groupBy("input", "repeat")
            .agg((credit / F.sum("pos") / F.sum("neg")).alias("auc")).groupBy("input").agg(F.avg("auc").alias("auc")))
    found = {r["input"]: r["auc"] for r in aucs.collect()}
    return spark.createDataFrame([(name, auc, found[i], auc - found[i]) for i, name in enumerate(names)], schema)
