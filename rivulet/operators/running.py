"""Running counts in source order that survive hot keys.

A plain ``row_number()`` over ``partitionBy(key)`` sends every row of a key to
one task; when one word holds a third of the rows that task holds a third of
the data. Here the order is cut into coarse buckets that rise with the order
(for example ``seq div 65536``):

1. count rows per (key, bucket) -- a map-side combined aggregate;
2. for each (key, bucket) add the counts of the key's earlier buckets -- a
   window over the small per-bucket table;
3. rank rows within (key, bucket) and add that offset.

A hot key is spread over as many tasks as it has buckets, and the result is
exactly the global running count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def _bucketed(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    # the not-null filters the join below would infer, stated once on the shared
    # input so both uses of it plan identically and Spark reuses its shuffle
    cond = F.col("_bucket").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.withColumn("_bucket", bucket).filter(cond)


def order_bucket(order_value: Column | str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """A bucket id that rises with an integer order value."""
    c = F.col(order_value) if isinstance(order_value, str) else order_value
    return F.floor(c / F.lit(width)).cast("bigint")


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column, count: str = "count") -> DataFrame:
    """Add ``count``: how many rows with the same ``keys`` come at or before
    this row in ``order``. ``bucket`` must never fall as ``order`` rises.

    Keys must be non-null (filter null keys first). The join on
    (keys, bucket) reuses the window's partitioning, so the row side is
    shuffled once.
    """
    keys = list(keys)
    b = _bucketed(df, keys, bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    ranked = b.withColumn("_rank", F.row_number().over(within))
    # per-bucket totals come from the ranked rows, so the input is computed
    # once and its shuffle is reused by both sides of the join below
    per_bucket = ranked.groupBy(*keys, "_bucket").agg(F.max("_rank").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    offsets = per_bucket.select(*renamed, F.col("_bucket").alias("_obucket"),
                                F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = [F.col(k) == F.col(f"_key{i}") for i, k in enumerate(keys)] + \
           [F.col("_bucket") == F.col("_obucket")]
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(*df.columns,
                         (F.col("_before") + F.col("_rank")).cast("bigint").alias(count))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows with the same ``keys`` at or
    before this row in ``order`` (a ROWS frame, so ties count in row order).

    Same bucketing as :func:`running_count`: per-bucket totals are combined
    map-side, earlier buckets give an offset, and the running sum within a
    bucket is a window over (keys, bucket) only.
    """
    keys = list(keys)
    b = _bucketed(df, keys, bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order) \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = b.withColumn("_within", F.sum(value).over(within))
    per_bucket = ranked.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    offsets = per_bucket.select(*renamed, F.col("_bucket").alias("_obucket"),
                                F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = [F.col(k) == F.col(f"_key{i}") for i, k in enumerate(keys)] + \
           [F.col("_bucket") == F.col("_obucket")]
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("_before") + F.col("_within")).alias(out))


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows with the same ``keys``
    strictly before this row in ``order`` (null for the first row).

    Bucketed like :func:`running_count`, so a key holding most rows is still
    spread over one task per bucket.
    """
    keys = list(keys)
    b = _bucketed(df, keys, bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    ranked = b.withColumn("_within", F.max(value).over(within))
    per_bucket = ranked.groupBy(*keys, "_bucket").agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    offsets = per_bucket.select(*renamed, F.col("_bucket").alias("_obucket"),
                                F.max("_m").over(earlier).alias("_before"))
    cond = [F.col(k) == F.col(f"_key{i}") for i, k in enumerate(keys)] + \
           [F.col("_bucket") == F.col("_obucket")]
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(*df.columns, F.greatest("_before", "_within").alias(out))
