"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = 32


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` folds, by the crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def sample_per_class(rows: DataFrame, doc_id: str, label: str, size: int) -> DataFrame:
    """At most ``size`` rows of each label, in the order of a hash of the id.

    Adds ``sample_rank`` (from 1 within a label). The labels are first cut to
    ``size`` rows in each of ``SHARES`` parts, so the task that ranks a label
    reads at most ``SHARES * size`` rows, however many partitions the table has.
    """
    hashed, order = F.xxhash64(doc_id), [F.xxhash64(doc_id), F.col(doc_id)]
    in_part = Window.partitionBy(label, F.pmod(hashed, F.lit(SHARES))).orderBy(*order)
    in_label = Window.partitionBy(label).orderBy(*order)
    usable = rows.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    return usable.withColumn("sample_rank", F.row_number().over(in_part)).where(
        F.col("sample_rank") <= size).withColumn("sample_rank", F.row_number().over(in_label)).where(
        F.col("sample_rank") <= size)
