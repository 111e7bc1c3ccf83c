"""Neighbouring words: odd texts, and how the work is divided."""

from __future__ import annotations

import pytest

from rivulet.operators import phrases

# Made up for the test: the blocked word, repeats and odd white space are there on purpose.
TEXTS = ["a a a", " a\tb ", "\n\x0b a \r\n b\f", "b sb a", "sb a b", "one", "", " \t", None, "a b a"]


def table(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)


@pytest.mark.parametrize("bytes_per_task", [8, 8_000_000])
def test_pairs_and_lift_of_odd_texts(spark, monkeypatch, tmp_path, bytes_per_task):
    monkeypatch.setattr(phrases, "BYTES_PER_TASK", bytes_per_task)
    found = phrases.add_lift(phrases.count_pairs(table(spark, TEXTS), "text")).collect()
    assert {tuple(r)[:3]: r.lift for r in found} == pytest.approx({
        ("a", "a", 2): 2 * 6 / (5 * 3), ("a", "b", 3): 3 * 6 / (5 * 3), ("a b", "a", 1): 1 * 6 / (1 * 3)})


def test_no_texts_have_no_pairs(spark):
    assert phrases.add_lift(phrases.count_pairs(table(spark, []), "text")).collect() == []
    assert phrases.add_lift(phrases.count_pairs(table(spark, [None, " "]), "text")).collect() == []


def test_long_texts_of_one_part_are_divided(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BYTES_PER_TASK", 10)
    texts = table(spark, ["a b c d e"] * 10)
    assert phrases.in_small_parts(texts, "text").rdd.getNumPartitions() == 9
    monkeypatch.setattr(phrases, "BYTES_PER_TASK", 1000)
    assert phrases.in_small_parts(texts, "text").rdd.getNumPartitions() == 1


def test_pairs_are_joined_without_sorting_them(spark, tmp_path):
    phrases.count_pairs(table(spark, TEXTS), "text").write.parquet(f"{tmp_path}/pairs")
    plan = phrases.add_lift(spark.read.parquet(f"{tmp_path}/pairs"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
