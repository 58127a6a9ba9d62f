"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root

# Largest number of rows a lookup table may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large table. Beyond the bound the table is left as it is and Spark picks
    a shuffle join, with adaptive execution splitting skewed partitions.
    With ``materialize`` the rows are checkpointed first, so an aggregate
    feeding the join is computed once for both the check and the join.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    size = df.limit(max_rows + 1).count()
    return F.broadcast(df) if size <= max_rows else df
