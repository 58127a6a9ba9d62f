"""Applying a correction feed to a keyed table: upserts and deletes.

For each key the latest change wins, ordered by (changed_at, change key);
the time a change was received plays no part, so late deliveries never
override newer changes. Finding the latest change is one aggregation with
``max_by`` and map-side partial aggregation, so a key with many changes does
not land whole in one task. Repeated deliveries of a change are identical
and pick the same winner, so they need no separate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small


def latest_changes(changes: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the change with the greatest ``order`` values."""
    cols = [c for c in changes.columns if c != key]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return changes.groupBy(key).agg(winner.alias("__c")).select(key, "__c.*")


def apply_changes(base: DataFrame, latest: DataFrame, key: str, values: list[str],
                  kind: str = "change_type", update: str = "update", delete: str = "delete") -> DataFrame:
    """Upsert the latest change of each key into ``base`` and drop deleted keys.

    Updated keys take the change's ``values`` (nulls included); all other
    columns, and keys without a change, keep their base values. Changes for
    keys missing from ``base`` are ignored. Running it again with the same
    changes gives the same table. The change table is broadcast when a size
    check allows, so the base is not shuffled for the join.
    """
    changes = latest.select(F.col(key), F.col(kind).alias("__kind"),
                            *[F.col(v).alias(f"__new_{v}") for v in values])
    joined = base.join(broadcast_if_small(changes, materialize=True), on=key, how="left")
    is_update = F.col("__kind") == F.lit(update)
    out = []
    for c in base.columns:
        if c in values:
            out.append(F.when(is_update, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    kept = joined.where(F.col("__kind").isNull() | (F.col("__kind") != F.lit(delete)))
    return kept.select(*out)
