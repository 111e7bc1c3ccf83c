"""Delivery clean-up: collapse redelivered and replayed rows.

Sources redeliver failed messages and replay whole batches. Counting each
message once means keeping one row per logical key. Both forms below are
plain aggregations, so Spark combines map-side before the shuffle and a key
delivered a huge number of times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is smallest by ``order`` (nulls last),
    then by its remaining columns, so the choice never depends on the cluster.

    Works as ``min(struct(order..., rest...))`` per key: a partial aggregate
    on the map side and a final one after the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    parts = []
    for i, c in enumerate(order):
        parts += [F.col(c).isNull().alias(f"_null{i}"), F.col(c)]
    parts += [F.col(c) for c in rest]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]]) \
                 .select(*df.columns)


def distinct_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per ``key`` where rows equal in ``key`` are known to be exact copies.

    On a stream this keeps the seen keys in the state store.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
