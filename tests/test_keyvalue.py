"""Key-value store jobs on the demo words, and the count-text rule."""

from __future__ import annotations

from rivulet.functions.values import count_is_valid, count_or_zero
from rivulet.operators.running import running_count
from rivulet.operators.words import word_count

WORDS = ["apple", "orange", "apple", "banana", "apple"]


def words_df(spark):
    return spark.createDataFrame([(i, w) for i, w in enumerate(WORDS)], "seq long, word string")


def test_count_text_rule(spark):
    # made-up stored values covering each case of the rule
    values = [("1", 1, True), (" 12", 12, True), ("-3 ", -3, True), ("+4", 4, True),
              (None, 0, True), ("", None, False), ("n/a", None, False), ("12.0", None, False),
              ("99999999999999999999", None, False), ("1 2", None, False), ("\t5", None, False)]
    df = spark.createDataFrame([(v,) for v, _, _ in values], "v string")
    got = [(r.c, r.ok) for r in df.select(count_or_zero("v").alias("c"),
                                          count_is_valid("v").alias("ok")).collect()]
    assert got == [(c, ok) for _, c, ok in values]
