"""Batch and stream readers for the tables of one data folder.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of
part files). Batch reads use the declared schema, so column pruning and
filters reach the Parquet scan. Stream reads watch the folder and pick up the
table's files by name, which is how a file-based source grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources import fs
from rivulet.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream with its declared schema.

    The table may be a folder of part files (``<folder>/<name>`` or
    ``<folder>/<name>.parquet``), in which case new files arriving there become
    new micro-batches, or a single file ``<folder>/<name>.parquet``, which the
    source picks out of ``folder`` by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}", f"{base}/{name}.parquet"):
        if fs.is_dir(spark, candidate):
            return reader.parquet(candidate)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
