"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension table is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the table has at most ``limit`` rows, else leave the
    join to the planner (sort-merge with adaptive skew splitting).

    The check runs a count over the (small, dimension-sized) input.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
