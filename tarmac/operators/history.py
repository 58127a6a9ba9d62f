"""Every version of a keyed table's rows, with the period each was valid.

A row's first version is the delivered one. Each change ends the version then
valid; an update also starts the next one, a delete starts none. The history is
worked out in one shuffle by key: removing repeated deliveries, choosing
among changes of one instant and finding each version's end all use it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(base: DataFrame, changes: DataFrame, key: str, values: list[str], changed_at: str = "changed_at",
                    change_id: str = "update_id", kind: str = "change_type", update: str = "update") -> DataFrame:
    """One row per version: key, ``version`` (from 1), ``valid_from``, ``valid_to``, the change's id and ``values``.

    The first version has no ``valid_from`` and no change id; a version that still
    holds has no ``valid_to``. Of a key's changes at one instant the one with the
    greatest id counts. Repeated deliveries of rows and changes, changes of unknown
    keys and changes without a time have no effect.
    """
    delivered = base.select(key, F.lit(None).cast(changes.schema[changed_at].dataType).alias("valid_from"),
                            F.lit(None).cast(changes.schema[change_id].dataType).alias(change_id), F.lit(True).alias("__starts"), *values)
    changed = changes.where(F.col(changed_at).isNotNull()).select(
        key, F.col(changed_at).alias("valid_from"), change_id, (F.col(kind) == update).alias("__starts"), *values)
    events = delivered.where(F.col(key).isNotNull()).unionByName(changed).repartition(key)
    by_key = Window.partitionBy(key)
    instant = Window.partitionBy(key, "valid_from").orderBy(F.desc(change_id))
    in_time = by_key.orderBy(F.asc_nulls_first("valid_from"))
    return (events.withColumn("__place", F.row_number().over(instant)).where("__place = 1")
            .withColumn("valid_to", F.lead("valid_from").over(in_time))
            .withColumn("__known", F.first("valid_from").over(in_time).isNull())
            .where("__known and __starts").withColumn("version", F.row_number().over(in_time))
            .select(key, "version", "valid_from", "valid_to", change_id, *values))


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The versions valid at ``moment``. One that starts at that very moment is valid, one that ends then isn't."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
