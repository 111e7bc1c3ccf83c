"""Find the rows of a wide table whose id is in a set, without shuffling the others.

Ids are hashed to ``BITS`` bits, and the bits of the set are sent to every task: 16 MB
of them at most, however large the set is. A row whose bit isn't set is certainly
not in the set. The others are few, and an exact join decides on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def _place(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS))


def _marked(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` with the bits at their id's place, and the condition that the id's bit is set."""
    place = _place(F.col(ids.columns[0]))
    words = ids.select(F.shiftrightunsigned(place, 6).alias("_word"),
                       F.expr("1L").alias("_one"), (place % 64).cast("int").alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits"))
    mine = _place(F.col(f"`{column}`"))
    joined = rows.join(F.broadcast(words), F.shiftrightunsigned(mine, 6) == F.col("_word"), "left")
    return joined, F.coalesce(F.getbit("_bits", (mine % 64).cast("int")) == 1, F.lit(False))


def with_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id may be in ``ids`` (one column): all that are, and a few others."""
    joined, likely = _marked(rows, column, ids)
    return joined.where(likely).select(*[F.col(f"`{c}`") for c in rows.columns])


def without_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id isn't in ``ids`` (one column); rows with a null id stay."""
    joined, likely = _marked(rows, column, ids)
    kept = [F.col(f"`{c}`") for c in rows.columns]
    gone = ids.select(F.col(ids.columns[0]).alias("_gone")).distinct()
    decided = joined.where(likely).select(*kept).join(gone, F.col(f"`{column}`") == F.col("_gone"), "left_anti")
    return joined.where(~likely).select(*kept).union(decided)
