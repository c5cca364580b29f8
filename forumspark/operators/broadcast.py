"""Broadcasting behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table sent whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    Callers pass a ``max_rows`` that bounds the table's bytes at its row width.
    Beyond it the frame is returned unmarked, so Spark falls back to a shuffle
    join.  The count is one small job over a lookup table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
