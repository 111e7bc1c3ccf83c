"""Event-time window aggregates.

``window()`` assigns each row to its tumbling or sliding windows, aligned to
the epoch in UTC microseconds, so the result does not depend on the session
time zone. The grouped count is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_counts(df: DataFrame, time_col: str, keys: Sequence[str], size: str,
                  slide: str | None = None, count: str = "count") -> DataFrame:
    """Rows per window and key: window_start, window_end, keys..., count."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.groupBy(win.alias("w"), *keys)
              .agg(F.count(F.lit(1)).alias(count))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, count))
