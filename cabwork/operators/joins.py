"""Join helpers that choose a broadcast only after checking a side's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit below which a per-file side table (one row per landed file) is
# broadcast; above it the join falls back to a shuffle join, where adaptive
# execution splits skewed partitions.
PER_FILE_BROADCAST_ROWS = 100_000


def broadcast_if_small(side: DataFrame, max_rows: int = PER_FILE_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(side)`` when it has at most ``max_rows`` rows, else ``side``.

    The check runs a count of ``side``, which must therefore be cheap to
    compute (a filtered scan or a small aggregate).
    """
    n = side.count()
    return F.broadcast(side) if n <= max_rows else side
