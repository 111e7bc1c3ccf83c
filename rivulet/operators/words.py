"""Word operators: split sentences into tokens, drop blocked words, count.

All steps are built-in expressions: ``posexplode`` of the split rule,
a negated ``isin`` and a grouped count, which Spark plans as a partial
aggregate before the shuffle and a final one after it, so the hot word is
combined on the map side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import BLOCKED_WORDS, is_blocked, tokenize


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as a single large Parquet row group is read by one task;
    exploding its text there leaves the rest of the cluster idle. At scale the
    scan already has many partitions and this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def split_words(df: DataFrame, text: str, keep: Sequence[str] = (),
                pos: str | None = "pos", word: str = "word") -> DataFrame:
    """One row per token of ``text``: the ``keep`` columns, its 0-based position and the token.

    Null and blank text give no row; empty text gives one empty token.
    """
    if pos is None:
        return df.select(*keep, F.explode(tokenize(text)).alias(word))
    return df.select(*keep, F.posexplode(tokenize(text)).alias(pos, word))


def drop_blocked(df: DataFrame, word: str = "word",
                 blocked: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """Drop rows whose ``word`` exactly equals a blocked word; null words pass."""
    return df.filter(~is_blocked(word, blocked))


def word_count(df: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """``(word, count)``: the number of rows per word (null words skipped)."""
    return (df.filter(F.col(word).isNotNull())
              .groupBy(word).agg(F.count(F.lit(1)).alias(count)))


def drop_nulls(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``fields`` is null."""
    return df.dropna(subset=list(fields))


def keyed_sum(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """(key, total): the 64-bit sum of ``value`` per key, for example of the
    running counts a per-row counter emitted."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(out))


def running_total_of_counts(counts: DataFrame, count: str = "count",
                            total: str = "running_total") -> DataFrame:
    """Add ``1 + 2 + ... + count``, the sum of the running counts a per-row
    counter emits for a word, as a 64-bit number."""
    c = F.col(count).cast("bigint")
    # halve the even factor first: exact, and no overflow while the result fits
    return counts.withColumn(total, F.when(c % 2 == 0, F.shiftright(c, 1) * (c + 1))
                             .otherwise(c * F.shiftright(c + 1, 1)))


def kept_words(sentences: DataFrame, text: str = "sentence", keep: Sequence[str] = (),
               blocked: Iterable[str] | None = BLOCKED_WORDS, pos: str | None = None) -> DataFrame:
    """Tokens of ``text`` with blocked words removed (no filter when ``blocked`` is None)."""
    tokens = split_words(sentences, text, keep=keep, pos=pos)
    return tokens if blocked is None else drop_blocked(tokens, "word", blocked)
