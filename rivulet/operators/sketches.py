"""Approximate aggregates with bounded memory.

* Distinct counts use Spark's HyperLogLog sketches, combined map-side, so a
  shuffle carries one sketch per group and task.
* Frequency estimates use a count-min sketch built as a grouped count over
  (hash row, bucket) -- at most ``depth * width`` counters however large the
  input, combined map-side. A key's estimate is the minimum of its counters:
  never below the true count, and above it by at most ``epsilon * N`` except
  with probability ``(1 / (width * epsilon)) ** depth`` per key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hll_precision(relative_error: float) -> int:
    """Register bits ``p`` such that ``relative_error`` is at least five standard
    errors (1.04 / sqrt(2**p)) of the estimate."""
    p = max(4, math.ceil(2 * math.log2(5 * 1.04 / relative_error)))
    if p > 21:
        raise ValueError(f"a relative error of {relative_error} needs an exact count")
    return p


def approx_distinct(df: DataFrame, keys: list, value: str, relative_error: float,
                    out: str) -> DataFrame:
    """Per group of ``keys``: an estimate of the distinct non-null ``value``s,
    within ``relative_error`` at five standard errors."""
    sketch = F.hll_sketch_agg(value, hll_precision(relative_error))
    return df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.hll_sketch_estimate(sketch).alias(out))


def sketch_shape(epsilon: float, depth: int = 8, slack: float = 8.0) -> tuple[int, int]:
    """(depth, width) of a count-min sketch whose error bound is ``epsilon * N``.

    ``width = slack / epsilon`` makes one row exceed the bound with probability
    at most ``1 / slack`` (Markov), so all ``depth`` rows do with ``slack ** -depth``.
    """
    return depth, int(math.ceil(slack / epsilon))


def _cells(word: str, depth: int, width: int) -> F.Column:
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("_row"),
                 F.pmod(F.xxhash64(F.lit(i), F.col(word)), F.lit(width)).alias("_cell"))
        for i in range(depth)]))


def count_min_sketch(df: DataFrame, word: str, depth: int, width: int) -> DataFrame:
    """The sketch as a table (_row, _cell, _count): at most depth * width rows."""
    cells = df.filter(F.col(word).isNotNull()).select(_cells(word, depth, width).alias("c"))
    return cells.groupBy(F.col("c._row").alias("_row"), F.col("c._cell").alias("_cell")) \
                .agg(F.count(F.lit(1)).alias("_count"))


def sketch_estimates(keys: DataFrame, sketch: DataFrame, word: str, depth: int, width: int,
                     out: str = "est") -> DataFrame:
    """Per distinct ``word`` of ``keys``: the minimum of its sketch counters.

    The sketch has at most depth * width rows, a size fixed by the error bound
    and not by the data, so it is broadcast.
    """
    cells = keys.select(word, _cells(word, depth, width).alias("c")) \
        .select(word, F.col("c._row").alias("_row"), F.col("c._cell").alias("_cell"))
    joined = cells.join(F.broadcast(sketch), ["_row", "_cell"], "left")
    return joined.groupBy(word).agg(F.min(F.coalesce(F.col("_count"), F.lit(0)))
                                    .cast("bigint").alias(out))
