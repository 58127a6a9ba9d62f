"""Sampling jobs over cleaned flights: the 70/15/15 split, folds, the 25%
sample, oversampling, undersampling, rebalancing and capped samples.

Draws are keyed by flight_id (plus the copy number once copies exist), so
results repeat exactly across runs and partitionings.

Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import sampling
from tarmac.plans.common import cleaned_flights

KEY = "flight_id"
LABEL = "DEP_DEL15"
SEED = 42
FOLD_SEED = 12345
# Rebalancing rates of the training split: Poisson(3.0) copies of each
# delayed row, each on-time row kept with probability 0.3.
TRAIN_RATES = sampling.Rates(positive=3.0, negative=0.3)


def bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 25% of cleaned flights, all copies of a flight together."""
    return sampling.sample_keys(cleaned_flights(spark, tables_dir), KEY, 0.25, SEED)


def three_way_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct flight_id with its split: train 70%, validation 15%, test 15%."""
    keys = cleaned_flights(spark, tables_dir).select(KEY).distinct()
    return sampling.assign_split(keys, KEY, seed=SEED)


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per split, repeats counting."""
    return sampling.assign_split(cleaned_flights(spark, tables_dir), KEY, seed=SEED).groupBy("split").count()


def fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct flight_id with a fold 0..4 (seed 12345)."""
    keys = cleaned_flights(spark, tables_dir).select(KEY).distinct()
    return sampling.assign_fold(keys, KEY, 5, FOLD_SEED)


def oversample_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delayed cleaned flight repeated Poisson(3.0) times, copies numbered from 1."""
    delayed = cleaned_flights(spark, tables_dir).where(f"{LABEL} = 1")
    return sampling.oversample(delayed, KEY, 3.0, SEED)


def undersample_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each on-time cleaned flight kept with probability 0.3."""
    on_time = cleaned_flights(spark, tables_dir).where(f"{LABEL} = 0")
    return sampling.undersample(on_time, KEY, 0.3, SEED)


def rebalance_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed rows oversampled (Poisson 3.0) and on-time rows undersampled (0.3), in one result."""
    return sampling.rebalance(cleaned_flights(spark, tables_dir), LABEL, KEY, TRAIN_RATES, SEED)


def prepare_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split 70/15/15 by flight_id, then rebalance train and validation, never test."""
    return sampling.prepare_splits(cleaned_flights(spark, tables_dir), LABEL, KEY,
                                   {"train": TRAIN_RATES, "validation": TRAIN_RATES}, seed=SEED)


def split_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (split, label) after splitting and rebalancing."""
    return prepare_splits(spark, tables_dir).groupBy("split", LABEL).count()


def capped_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 2% sample of cleaned flights, capped at 50,000 rows."""
    return sampling.capped_sample(cleaned_flights(spark, tables_dir), KEY, 0.02, 50_000, SEED)
