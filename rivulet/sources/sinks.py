"""Writers for job outputs: Parquet tables, text reports and reject outputs.

Every writer goes through Spark's distributed writers, so outputs land in
shared storage and a job can be re-run after a lost executor. Reading a
written table back also cuts the lineage for later steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from rivulet.functions.text import _col


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text_report(df: DataFrame, line: Column | str, path: str,
                      partition_by: list[str] | None = None) -> None:
    """Write one text line per row (``partition_by`` gives one folder per label)."""
    cols = [_col(line).alias("value")] + [_col(c) for c in (partition_by or [])]
    writer = df.select(*cols).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
