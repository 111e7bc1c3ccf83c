"""Pairs of neighbouring words, and how much more often they occur than chance would have it.

A pair is held as one text, its two words with a space between them: words have no white space,
and one short text takes less room than two in the tables that count and join the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import WHITESPACE, is_blocked

FIRST_WORD = "substring_index(phrase, ' ', 1)"
SECOND_WORD = "substring_index(phrase, ' ', -1)"
# Nearly every pair of a text is a new one: a task's table of pairs is many times the size of its texts.
BYTES_PER_TASK = 8_000_000


def in_small_parts(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` in as many partitions as their length asks for, however large the stored parts are."""
    parts = -(-(texts.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BYTES_PER_TASK)
    return texts.repartition(parts) if texts.rdd.getNumPartitions() < parts else texts


def count_pairs(texts: DataFrame, text: str) -> DataFrame:
    """(phrase, pairs) over all texts. Words stand between ASCII white space;
    a pair with a blocked word is left out, and its neighbours don't move together."""
    words = F.split(F.trim(text, F.lit(" \t\n\x0B\f\r")), WHITESPACE)
    pairs = in_small_parts(texts, text).select(words.alias("words")).select(F.explode(F.arrays_zip(
        F.expr("slice(words, 1, greatest(size(words) - 1, 0))").alias("first_word"),
        F.expr("slice(words, 2, greatest(size(words) - 1, 0))").alias("second_word"))).alias("pair")).select("pair.*")
    return pairs.where(~is_blocked("first_word") & ~is_blocked("second_word")).groupBy(
        F.concat("first_word", F.lit(" "), "second_word").alias("phrase")).agg(F.count("*").alias("pairs"))


def add_lift(pairs: DataFrame) -> DataFrame:
    """(first_word, second_word, pairs, lift), with ``lift`` = pairs * N / (F * S), for N pairs in all,
    F with this first and S with this second word.

    ``pairs`` is read four times, so it should be a written table. Its rows are not sorted for
    the joins: the tables looked up hold each word once, so a task's part of them is small.
    """
    first_word, second_word = F.expr(FIRST_WORD), F.expr(SECOND_WORD)
    firsts = pairs.groupBy(first_word.alias("first_word")).agg(F.sum("pairs").alias("firsts"))
    seconds = pairs.groupBy(second_word.alias("second_word")).agg(F.sum("pairs").alias("seconds"))
    total = pairs.agg(F.sum("pairs")).first()[0] or 0
    lift = F.col("pairs").cast("double") * F.lit(float(total)) / (F.col("firsts").cast("double") * F.col("seconds"))
    return pairs.join(firsts.hint("shuffle_hash"), first_word == F.col("first_word")).join(
        seconds.hint("shuffle_hash"), second_word == F.col("second_word")).select(
        first_word.alias("first_word"), second_word.alias("second_word"), "pairs", lift.alias("lift"))
