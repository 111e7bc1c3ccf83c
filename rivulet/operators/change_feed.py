"""Which keys each transaction batch of a change log changed, from which value to which.

A batch leaves each key it touches with one step: a new start (the key's last ``put``
or ``remove`` with the adds after it) or an amount to add. A key's value after a batch is
the sum of its steps since the last new start. That sum is taken in two levels, first
within ranges of batches and then over the ranges, so a key that most batches
touch is spread over as many tasks as there are ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.keyed_state import distinct_ops
from rivulet.operators.running import order_bucket

BATCHES_PER_RANGE = 4096
BEFORE_ALL = -(1 << 63)


def _total(a: str, b: str) -> F.Column:
    """The sum of two values of which either may be absent (null)."""
    return F.coalesce(F.col(a) + F.col(b), a, b)


def _steps(ops: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(key, batch_id, starts, amount): one row per key and batch that touches it."""
    in_batch = Window.partitionBy("key", "batch_id")
    counted = distinct_ops(ops).where("op in ('put', 'remove') or (op = 'add' and value is not null)")
    held = F.when(F.col("op") != "remove", F.col("value"))
    marked = counted.select(F.struct(*keys).alias("key"), "batch_id", "op_seq", "op", held.alias("value")).withColumn(
        "start", F.max(F.when(F.col("op") != "add", F.col("op_seq"))).over(in_batch))
    return marked.where("start is null or op_seq >= start").groupBy("key", "batch_id").agg(
        F.count("start").cast("boolean").cast("int").alias("starts"), F.sum("value").alias("amount"))


def _sum_since_start(rows: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """``rows`` with ``started`` (how many new starts up to here) and ``since`` (the amounts since the last)."""
    rows = rows.withColumn("started", F.sum("starts").over(Window.partitionBy(*within).orderBy(order)))
    return rows.withColumn("since", F.sum("amount").over(Window.partitionBy(*within, "started").orderBy(order)))


def change_feed(ops: DataFrame, keys: Sequence[str], base: DataFrame | None = None) -> DataFrame:
    """(batch_id, keys..., old_value, new_value) for each batch and key whose value after the
    batch differs from the one before it; null stands for an absent key.

    ``base`` (keys..., value) holds the values before the first batch. Repeated
    operations count once, null key parts are equal to each other, and changes that
    cancel out within a batch give no row.
    """
    steps = _steps(ops, keys)
    if base is not None:
        steps = steps.unionByName(base.select(
            F.struct(*keys).alias("key"), F.lit(BEFORE_ALL).alias("batch_id"), F.lit(1).alias("starts"),
            F.col("value").alias("amount")))
    part = ["key", "range"]
    rows = _sum_since_start(steps.withColumn("range", order_bucket("batch_id", BATCHES_PER_RANGE)), part, "batch_id")
    ranges = rows.groupBy(*part).agg(
        F.max("started").cast("boolean").cast("int").alias("starts"), F.max_by("since", "batch_id").alias("amount"))
    entered = _sum_since_start(ranges, ["key"], "range").select(
        F.col("key").alias("entered_key"), F.col("range").alias("entered_range"),
        F.lag("since").over(Window.partitionBy("key").orderBy("range")).alias("entry"))
    both = rows.join(entered, (F.col("key") == F.col("entered_key")) & (F.col("range") == F.col("entered_range")))
    in_order = Window.partitionBy(*part).orderBy("batch_id")
    values = both.withColumn("new_value", F.when(F.col("started") > 0, F.col("since")).otherwise(
        _total("since", "entry"))).withColumn(
        "old_value", F.when(F.row_number().over(in_order) == 1, F.col("entry")).otherwise(
            F.lag("new_value").over(in_order)))
    return values.where((F.col("batch_id") > BEFORE_ALL) & ~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "batch_id", *[F.col(f"key.{k}").alias(k) for k in keys], "old_value", "new_value")
