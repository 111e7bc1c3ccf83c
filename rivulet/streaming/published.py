"""A table published by a stream, one complete version per micro-batch.

``foreachBatch`` writes version ``<batch_id>`` as ``<path>/v<batch_id>/data``
and then a one-row ``meta`` folder; a version counts once its ``meta`` is
complete. Readers always take the newest complete version, so the table can
be read while the stream runs. When Spark runs a batch id again after a
failure, a complete version of that id is kept as it is, which makes the
publish step idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources import fs

_PREFIX = "v"


def _version_path(path: str, version: int) -> str:
    return f"{path}/{_PREFIX}{version:020d}"


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    versions = []
    for name in fs.child_names(spark, path):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            v = int(name[len(_PREFIX):])
            if fs.exists(spark, f"{_version_path(path, v)}/meta/_SUCCESS"):
                versions.append(v)
    return sorted(versions)


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = complete_versions(spark, path)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version (None when nothing is published yet)."""
    v = latest_version(spark, path)
    if v is None:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{_version_path(path, v)}/data")


def read_meta(spark: SparkSession, path: str) -> dict | None:
    v = latest_version(spark, path)
    if v is None:
        return None
    row = spark.read.parquet(f"{_version_path(path, v)}/meta").first()
    return row.asDict() if row else None


def is_published(spark: SparkSession, path: str, version: int) -> bool:
    return fs.exists(spark, f"{_version_path(path, version)}/meta/_SUCCESS")


def publish(spark: SparkSession, path: str, version: int, data: DataFrame,
            meta: dict | None = None) -> bool:
    """Write ``data`` as ``version`` unless that version is already complete.
    Returns False when it was skipped."""
    if is_published(spark, path, version):
        return False
    target = _version_path(path, version)
    data.write.mode("overwrite").parquet(f"{target}/data")
    fields = {"version": version, **(meta or {})}
    spark.createDataFrame([tuple(fields.values())], list(fields.keys())) \
        .write.mode("overwrite").parquet(f"{target}/meta")
    return True
