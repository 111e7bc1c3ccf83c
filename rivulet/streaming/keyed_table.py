"""A published table with one value per key, kept in hash buckets.

An update writes only the buckets that hold changed keys. A small index names, for
each bucket, the version that wrote it last. The index is published as a whole after the
buckets, so readers always see the table after one complete update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources import fs
from rivulet.streaming import published

BUCKETS = 64    # for a new table; choose it so that a bucket stays within some 100 MB


def _index(spark: SparkSession, path: str) -> dict[int, int]:
    """The version that holds each bucket: at most one entry per bucket."""
    rows = published.read_latest(spark, f"{path}/index", "bucket int, written bigint").collect()
    return {r["bucket"]: r["written"] for r in rows}


def _read(spark: SparkSession, path: str, schema: str, index: dict[int, int]) -> DataFrame:
    folders = [f"{path}/data/v{written}/bucket={bucket}" for bucket, written in sorted(index.items())]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_values(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version of the table (empty before the first one)."""
    return _read(spark, path, schema, _index(spark, path))


def read_meta(spark: SparkSession, path: str) -> dict:
    return published.read_meta(spark, f"{path}/index") or {}


def change_values(spark: SparkSession, path: str, schema: str, version: int, changes: DataFrame, keys: Sequence[str],
                  meta: dict | None = None, buckets: int = BUCKETS) -> None:
    """Publish ``version`` of the table: each key of ``changes`` (keys..., value; a key once) gets its new
    value, or goes if that is null. A version that is complete is left as it is."""
    if published.is_published(spark, f"{path}/index", version):
        return
    buckets = read_meta(spark, path).get("buckets", buckets)
    index = _index(spark, path)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = {r["bucket"] for r in changes.select(bucket.alias("bucket")).distinct().collect()}
    known = _read(spark, path, schema, {b: written for b, written in index.items() if b in touched})
    rows = known.withColumn("age", F.lit(0)).unionByName(changes.select(*keys, "value", F.lit(1).alias("age")))
    left = rows.groupBy(*keys).agg(F.max_by("value", "age").alias("value")).where("value is not null")
    folder = f"{path}/data/v{version}"
    left.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    written = {int(name.split("=")[1]): version for name in fs.child_names(spark, folder) if name.startswith("bucket=")}
    index = {b: v for b, v in index.items() if b not in touched} | written
    published.publish(spark, f"{path}/index", version, spark.createDataFrame(
        sorted(index.items()), "bucket int, written bigint").coalesce(1), {"buckets": buckets, **(meta or {})})
