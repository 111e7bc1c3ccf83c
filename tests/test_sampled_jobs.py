"""Sampled jobs: every returned row is exact and the sample size lies within
four standard deviations of 9%."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from rivulet.plans import keyvalue


def within_four_sd(n_sampled, n_total, p=0.09):
    sd = math.sqrt(n_total * p * (1 - p))
    return abs(n_sampled - p * n_total) <= 4 * sd


def test_sample_rows(spark, sf01):
    words = spark.read.parquet(os.path.join(sf01, "word_stream.parquet"))
    sample = keyvalue.sample_rows(spark, sf01)
    assert within_four_sd(sample.count(), words.count())
    assert sample.exceptAll(words).count() == 0


def test_allowlist_count_report_counts_are_exact(spark, odd):
    sample = keyvalue.allowlist_count_report(spark, odd)
    words = keyvalue.distinct_words(spark, odd)
    members = keyvalue.kv.set_members(keyvalue._store(spark, odd), "whitelist")
    kept = keyvalue.keep_members(words, "word", members).select("seq", "word")
    assert within_four_sd(sample.count(), kept.count())
    a, b = sample.alias("a"), kept.alias("b")
    exact = a.join(b, F.col("a.word") == F.col("b.word")) \
        .filter(F.col("b.seq") <= F.col("a.seq")).groupBy("a.seq", "a.count") \
        .agg(F.count(F.lit(1)).alias("n"))
    assert exact.filter(F.col("n") != F.col("count")).count() == 0
    assert exact.count() == sample.count()


def test_lookup_count_report_drops_bad_rows(spark, odd):
    sample = keyvalue.lookup_count_report(spark, odd)
    words = keyvalue.distinct_words(spark, odd).select("seq", "word")
    h = keyvalue.kv.hash_table(keyvalue._store(spark, odd), "wordCount")
    checked = keyvalue.lookup(words, h, "word", "field", {"value": "stored"}) \
        .withColumn("n", keyvalue.count_or_zero("stored"))
    good = checked.filter(keyvalue.count_is_valid("stored"))
    assert within_four_sd(sample.count(), good.count())
    assert sample.join(good, "seq").filter(F.col("count") != F.col("n")).count() == 0
    assert sample.join(good, "seq", "left_anti").count() == 0
