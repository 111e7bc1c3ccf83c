"""Word counts, running counts and their totals on the demo sentences."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rivulet.operators.running import order_bucket, running_count, running_sum
from rivulet.operators.words import kept_words, running_total_of_counts, split_words, word_count

# Made up for these tests.
SENTENCES = [
    "rain fell on a roof and a cat slept under it",
    "the cat woke when rain stopped and ran to a tree",
    "seven boats left before dawn",
    "a boat came back after noon",
]


def sentences_df(spark):
    return spark.createDataFrame(list(enumerate(SENTENCES)), "msg_id long, sentence string")


def test_word_count_fixture(spark):
    counts = {r.word: r["count"] for r in
              word_count(split_words(sentences_df(spark), "sentence", pos=None)).collect()}
    assert counts == Counter(w for s in SENTENCES for w in s.split(" "))
    assert (sum(counts.values()), counts["a"], counts["cat"], counts["dawn"]) == (33, 4, 2, 1)


def test_running_counts_and_totals_fixture(spark):
    tokens = split_words(sentences_df(spark), "sentence", keep=["msg_id"])
    counted = running_count(tokens, ["word"], ["msg_id", "pos"], order_bucket("msg_id", 2))
    per_word = {}
    for r in counted.orderBy("msg_id", "pos").collect():
        per_word.setdefault(r.word, []).append(r["count"])
    assert per_word["a"] == [1, 2, 3, 4]
    assert per_word["rain"] == [1, 2]
    # summing the emitted running counts equals n(n+1)/2
    summed = counted.groupBy("word").agg(F.sum("count").alias("s"))
    totals = running_total_of_counts(word_count(tokens))
    joined = summed.join(totals, "word").filter(F.col("s") != F.col("running_total"))
    assert joined.count() == 0
    assert {r.word: r.running_total for r in totals.collect()}["a"] == 10


def test_blocklisted_batches(spark):
    rows = ["bad1 two birds sat on two wires", "bad2 one of the birds sang", "bad3 the wires hummed"]
    df = spark.createDataFrame(list(enumerate(rows)), "msg_id long, sentence string")
    kept = kept_words(df, "sentence", blocked=("bad1", "bad2", "bad3"))
    counts = {r.word: r["count"] for r in word_count(kept).collect()}
    assert counts == {"two": 2, "birds": 2, "sat": 1, "on": 1, "wires": 2, "one": 1, "of": 1, "the": 2,
                      "sang": 1, "hummed": 1}


def test_running_totals_are_exact_up_to_64_bits(spark):
    counts = [134_217_729, 3_100_000_000, 4_294_967_295]
    got = running_total_of_counts(spark.createDataFrame([(c,) for c in counts], "count long")).collect()
    assert [r.running_total for r in got] == [c * (c + 1) // 2 for c in counts]


def test_bucketed_running_count_equals_global_order(spark):
    # a hot key spread over many small buckets still counts 1..n in order
    rows = [(i, "hot" if i % 3 else f"w{i % 7}") for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, word string")
    got = running_count(df, ["word"], ["seq"], order_bucket("seq", 16)).collect()
    seen = Counter()
    expected = {}
    for seq, word in rows:
        seen[word] += 1
        expected[seq] = seen[word]
    assert {r.seq: r["count"] for r in got} == expected


def test_bucketed_running_sum(spark):
    rows = [(i, "k" if i % 2 else "j", i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = {r.seq: r.s for r in running_sum(df, ["key"], ["seq"], order_bucket("seq", 7), "v", "s").collect()}
    acc = Counter()
    for seq, key, v in rows:
        acc[key] += v
        assert got[seq] == acc[key]


def test_keyed_sum_of_running_counts_and_drop_nulls(spark):
    from rivulet.operators.words import drop_nulls, keyed_sum
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 5)], "word string, count long")
    kept = drop_nulls(df, ["word"])
    assert {r.word: r.total for r in keyed_sum(kept, "word", "count").collect()} == {"a": 3, "b": 1}


def test_hot_word_is_ranked_in_many_tasks(spark):
    # one word holds a third of the rows; its running counts must come from many tasks
    rows = [(i, "hot" if i % 3 == 0 else f"w{i % 97}") for i in range(30_000)]
    df = spark.createDataFrame(rows, "seq long, word string")
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counted = running_count(df, ["word"], ["seq"], order_bucket("seq", 500)) \
            .withColumn("task", F.spark_partition_id())
        hot = counted.filter(F.col("word") == "hot")
        assert hot.select("task").distinct().count() > 4
        top = hot.agg(F.max("count"), F.count(F.lit(1))).first()
        assert top[0] == top[1] == 10_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
