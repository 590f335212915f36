"""Join helpers: broadcast a side only when its size is proven small.

``small_side`` allows as many rows as fit in ``max_bytes`` at the width of the side's schema,
counts at most one row more (a bounded scan that stops early) and marks the side for broadcast only
when it fits; otherwise the side is returned
unchanged and Spark plans a shuffle join, which AQE may still turn into a broadcast once it
has seen the real shuffle sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes, that this library broadcasts on its own initiative.
BROADCAST_MAX_BYTES = 128 * 2 ** 20


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_bytes``, else ``df`` itself."""
    max_rows = max_bytes // max(8, df._jdf.schema().defaultSize())
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
