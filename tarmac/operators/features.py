"""Feature encoding with stock ``pyspark.ml`` stages.

The model input of a row is, in order: the calendar values, each measure
divided by its sample standard deviation over the fit rows (no centring; a
constant measure scales to 0), then one one-hot block per categorical column.
A block has one slot per category seen in the fit rows, numbered by falling
row count with ties in code-point order; an unseen or null category sets no
slot. Blocks are k wide, not k - 1: the indexer sends unseen values to index
k, which the encoder's dropped last slot absorbs.

Fitting is one multi-column ``StringIndexer`` pass and one ``StandardScaler``
pass. The fitted state (vocabularies and deviations) is small and lives on
the driver, as in any MLlib model; applying it is a per-row projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small
from tarmac.spec import TableSpec


def _index_col(c: str) -> str:
    return f"{c}__index"


def _vec_col(c: str) -> str:
    return f"{c}__onehot"


def feature_pipeline(spec: TableSpec, output: str = "features") -> Pipeline:
    """The unfitted encoding pipeline for a table spec."""
    categorical = list(spec.categorical)
    indexer = StringIndexer(inputCols=categorical, outputCols=[_index_col(c) for c in categorical],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[_index_col(c) for c in categorical],
                            outputCols=[_vec_col(c) for c in categorical], dropLast=True)
    numeric = VectorAssembler(inputCols=list(spec.scaled), outputCol="__measures", handleInvalid="error")
    scaler = StandardScaler(inputCol="__measures", outputCol="__scaled", withMean=False, withStd=True)
    assembler = VectorAssembler(
        inputCols=[*spec.calendar, "__scaled", *[_vec_col(c) for c in categorical]],
        outputCol=output, handleInvalid="error")
    return Pipeline(stages=[indexer, encoder, numeric, scaler, assembler])


@dataclass
class FeatureModel:
    """A fitted encoding with its vocabularies and deviations."""

    spec: TableSpec
    pipeline: PipelineModel
    output: str = "features"

    @property
    def vocabularies(self) -> dict[str, list[str]]:
        labels = self.pipeline.stages[0].labelsArray
        return dict(zip(self.spec.categorical, [list(x) for x in labels]))

    @property
    def std(self) -> dict[str, float]:
        return dict(zip(self.spec.scaled, self.pipeline.stages[3].std.toArray().tolist()))

    @property
    def width(self) -> int:
        return len(self.spec.calendar) + len(self.spec.scaled) + sum(len(v) for v in self.vocabularies.values())

    def slot_names(self) -> list[str]:
        """Name of every slot of the feature vector, e.g. 'DISTANCE' or 'carrier=QX'."""
        names = [*self.spec.calendar, *self.spec.scaled]
        for column, labels in self.vocabularies.items():
            names += [f"{self.spec.slot_prefix(column)}={v}" for v in labels]
        return names

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector; helper columns of the stages are dropped."""
        out = self.pipeline.transform(df)
        helpers = [_index_col(c) for c in self.spec.categorical] + [_vec_col(c) for c in self.spec.categorical]
        return out.drop(*helpers, "__measures", "__scaled")

    def save(self, path: str) -> str:
        """Store the fitted stages so other jobs can apply the same encoding."""
        self.pipeline.write().save(path)
        return path

    @classmethod
    def load(cls, spec: TableSpec, path: str, output: str = "features") -> "FeatureModel":
        return cls(spec, PipelineModel.load(path), output)

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add each categorical column's index (k for unseen or null)."""
        return self.pipeline.stages[0].transform(df)

    def entries(self, df: DataFrame, key: str) -> DataFrame:
        """Non-zero entries of each row's vector as (key, position, value) rows.

        Computed from the indices and deviations directly: at most one entry
        per input column, so no dense vector is ever built.
        """
        spec = self.spec
        std = self.std
        vocab = self.vocabularies
        items: list[Column] = []
        pos = 0
        for c in spec.calendar:
            items.append(F.struct(F.lit(pos).alias("position"), F.col(c).cast("double").alias("value")))
            pos += 1
        for c in spec.scaled:
            scale = 1.0 / std[c] if std[c] else 0.0
            items.append(F.struct(F.lit(pos).alias("position"), (F.col(c) * F.lit(scale)).alias("value")))
            pos += 1
        for c in spec.categorical:
            k = len(vocab[c])
            index = F.col(_index_col(c))
            items.append(F.struct(F.when(index < k, F.lit(pos) + index.cast("int")).alias("position"),
                                  F.lit(1.0).alias("value")))
            pos += k
        return (self.indexed(df)
                .select(key, F.inline(F.array(*items)))
                .where(F.col("position").isNotNull() & (F.col("value") != 0))
                .select(key, F.col("position").cast("int"), "value"))

    def effects(self, df: DataFrame, weights: list[float]) -> DataFrame:
        """Add ``effects``: what each input column adds to a linear model with these slot ``weights``.

        One value per calendar, scaled and categorical column, in this order;
        together with the intercept they make up the model's margin. A category
        without a slot adds 0.
        """
        spec, std, found = self.spec, self.std, []
        for pos, c in enumerate((*spec.calendar, *spec.scaled)):
            scale = 1.0 if c in spec.calendar else 1.0 / std[c] if std[c] else 0.0
            found.append(F.col(c) * F.lit(weights[pos] * scale))
        pos = len(found)
        for c, labels in self.vocabularies.items():
            own = F.array(*[F.lit(w) for w in (*weights[pos:pos + len(labels)], 0.0)])
            found.append(F.get(own, F.col(_index_col(c)).cast("int")))
            pos += len(labels)
        return self.indexed(df).withColumn("effects", F.array(*found)).drop(*[_index_col(c) for c in spec.categorical])


def fit_features(train: DataFrame, spec: TableSpec, output: str = "features") -> FeatureModel:
    """Fit the encoding on training rows only."""
    return FeatureModel(spec, feature_pipeline(spec, output).fit(train), output)


def calendar_complete(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose calendar values are all present (the assembler rejects nulls)."""
    cond = F.lit(True)
    for c in spec.calendar:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _stacked_categories(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(column_name, value) per row and categorical column; nulls go."""
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in spec.categorical])
    return df.select(F.inline(items)).where(F.col("value").isNotNull())


def vocabulary(fit_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per categorical column: each value seen in fit rows with count, index and k.

    Index 0 is the most frequent value, ties in code-point order. Counting is
    one aggregation; the ranking window sees one row per distinct value.
    """
    counts = _stacked_categories(fit_rows, spec).groupBy("column_name", "value").count()
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
                  .withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int")))


def unseen_values(applied: DataFrame, fit_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Category values of applied rows never seen in fit rows, with their row counts."""
    seen = _stacked_categories(fit_rows, spec).distinct()
    counts = _stacked_categories(applied, spec).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.join(broadcast_if_small(seen, materialize=True), on=["column_name", "value"], how="left_anti")


def scale_stats(fit_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per scaled measure: fit rows, sample standard deviation and scale = 1 / std (0 if std is 0)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(spec.scaled)]
    totals = fit_rows.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("__rows").alias("rows"), F.col(f"s{i}").alias("std"),
                 F.when(F.col(f"s{i}") != 0, 1.0 / F.col(f"s{i}")).otherwise(F.lit(0.0)).alias("scale"))
        for i, c in enumerate(spec.scaled)])
    return totals.select(F.inline(items))


def calendar_nulls(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows, nulls per calendar column, rows with any null (dropped) and rows kept."""
    any_null = F.lit(False)
    for c in spec.calendar:
        any_null = any_null | F.col(c).isNull()
    names = {"MONTH": "month_null", "DAY_OF_MONTH": "day_null", "DAY_OF_WEEK": "weekday_null"}
    aggs = [F.count(F.lit(1)).alias("cleaned")]
    aggs += [F.count_if(F.col(c).isNull()).alias(names.get(c, f"{c}_null")) for c in spec.calendar]
    aggs.append(F.count_if(any_null).alias("dropped"))
    return df.agg(*aggs).withColumn("kept", F.col("cleaned") - F.col("dropped"))
