"""Known words that are one edit away from unknown ones.

Two words are one edit apart if they agree after a letter is left out at the same place of
both (a replacement), or if one is the other with a letter left out. So words meet in
equality joins on hashes of what is left, never by comparing all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(word: str, kind: Column | None = None) -> Column:
    """For each place of ``word``, a hash of the word without its letter there and of ``kind`` (or else the place)."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda at: F.xxhash64(
        F.concat(F.substring(F.col(word), F.lit(1), at - 1), F.substring(F.col(word), at + 1, F.length(word))),
        at if kind is None else kind))


def suggest_words(unknown: DataFrame, counts: DataFrame) -> DataFrame:
    """(word, suggestion, suggestion_count) for each ``word`` of ``unknown`` that has a known word one
    edit away: the one with the highest count, ties to the smallest in code-point order.

    ``counts`` holds the known words (word, count), none of which is in ``unknown``. A word takes
    work in proportion to the square of its length.
    """
    longer, shorter = F.lit(-1), F.lit(-2)     # which side of an insertion a hash belongs to
    lengths = unknown.select(F.explode(F.sequence(F.length("word") - 1, F.length("word") + 1)).alias("size")).distinct()
    near = counts.where("word <> ''").join(lengths, F.length("word") == F.col("size"), "left_semi")
    known = near.select(F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"), F.explode(F.concat(
        _shortened("word"), _shortened("word", longer), F.array(F.xxhash64("word", shorter)))).alias("hash"))
    asked = unknown.select("word", F.explode(F.concat(
        _shortened("word"), _shortened("word", shorter), F.array(F.xxhash64("word", longer)))).alias("hash"))
    found = asked.join(known, "hash").where(F.levenshtein("word", "suggestion", 1) == 1)
    top = found.groupBy("word").agg(F.min(F.struct((-F.col("suggestion_count")).alias("rank"), "suggestion")).alias("best"))
    return top.select("word", "best.suggestion", (-F.col("best.rank")).alias("suggestion_count"))
