"""Topic jobs: publishing laws, routing, resuming and batch replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.topics import route_by_topic, route_outputs
from rivulet.plans import topics
from rivulet.sources import topic_log as tl

LOG_SCHEMA = ("topic string, kafka_partition int, kafka_offset long, record_key string, "
              "record_value string, record_ts timestamp")


def dense_offsets(df) -> bool:
    w = Window.partitionBy("topic", "kafka_partition")
    bad = df.withColumn("n", F.count(F.lit(1)).over(w)).withColumn("mx", F.max("kafka_offset").over(w)) \
            .withColumn("mn", F.min("kafka_offset").over(w)) \
            .filter((F.col("mn") != 0) | (F.col("mx") != F.col("n") - 1))
    distinct = df.select("topic", "kafka_partition", "kafka_offset").distinct().count() == df.count()
    return bad.count() == 0 and distinct


def test_publish_messages_laws(spark, odd):
    out = topics.publish_messages(spark, odd)
    words = spark.read.parquet(os.path.join(odd, "word_stream.parquet"))
    assert out.select("record_key", "record_value").exceptAll(
        words.select("word", "msg_id")).count() == 0
    assert out.count() == words.count()
    assert out.filter(~F.col("kafka_partition").between(0, 7)).count() == 0
    keys = out.filter(F.col("record_key").isNotNull()).groupBy("record_key") \
        .agg(F.countDistinct("kafka_partition").alias("p"))
    assert keys.filter(F.col("p") > 1).count() == 0
    assert dense_offsets(out)
    # offsets follow seq within a partition
    joined = out.join(words.select(F.col("msg_id").alias("record_value"), "seq").dropDuplicates(),
                      "record_value")
    w = Window.partitionBy("kafka_partition").orderBy("kafka_offset")
    assert joined.withColumn("prev", F.lag("seq").over(w)) \
                 .filter(F.col("prev") > F.col("seq")).count() == 0


def test_publish_word_batches_laws(spark, odd):
    out = topics.publish_word_batches(spark, odd)
    per_word = out.groupBy("record_key").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("kafka_partition").alias("p"),
        F.sort_array(F.collect_list(F.col("record_value").cast("long"))).alias("values"))
    assert per_word.filter(F.col("p") != 1).count() == 0
    assert per_word.filter(F.col("values") != F.sequence(F.lit(1).cast("long"),
                                                         F.col("n").cast("long"))).count() == 0
    assert dense_offsets(out)


def test_replayed_send_batch_is_not_published_twice(spark, tmp_path):
    records = spark.createDataFrame(
        [("word.counts", 0, i, "w", str(i + 1), i // 2) for i in range(6)],
        "topic string, kafka_partition int, kafka_offset long, record_key string, "
        "record_value string, send_batch long")
    path = str(tmp_path / "log")
    tl.write_log_batches(records, path, "send_batch")
    tl.write_log_batches(records.filter(F.col("send_batch") == 1), path, "send_batch")
    assert spark.read.parquet(path).count() == 6


def test_routing_fixture(spark):
    ts = dt.datetime(2026, 5, 4)
    rows = [("words", 0, i, w, c, ts) for i, (w, c) in
            enumerate([("alpha", "1"), ("beta", "2"), ("gamma", "3"), ("delta", "4")])]
    rows += [("requests", 0, 0, "r", "x", ts), ("other", 0, 0, "o", "y", ts)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    routed = route_by_topic(tl.subscribe(log, ["words", "requests"]), "words")
    outputs = route_outputs(routed)
    matched = outputs["STREAM_2"].orderBy("offset").collect()
    assert [r.offset for r in matched] == [0, 1, 2, 3] and matched[0].topic == "words"
    assert outputs["STREAM_2"].columns == ["offset", "topic", "key", "value"]
    assert [tuple(r) for r in outputs["STREAM_1"].collect()] == [("requests", "r", "x")]
    assert outputs["STREAM_1"].columns == ["topic", "key", "value"]


def test_resume_writes_next_offsets(spark, sf01):
    records = topics.topic_resume_offsets(spark, sf01)
    commits = tl.next_offsets(records, "route-consumer")
    ends = records.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("e"))
    assert commits.join(ends, ["topic", "kafka_partition"]) \
                  .filter(F.col("e") != F.col("committed_offset")).count() == 0


def test_retry_attempts(spark):
    df = spark.createDataFrame([(0, " 7"), (1, "n/a"), (2, None)], "kafka_offset long, record_value string")
    from rivulet.functions.values import parse_count
    from rivulet.operators.topics import retry_parse
    got = {r.kafka_offset: (r["count"], r.attempts, r.status) for r in
           retry_parse(df, parse_count, "record_value", "count", 3).collect()}
    assert got == {0: (7, 1, "done"), 1: (None, 3, "dead_letter"), 2: (None, 3, "dead_letter")}


def test_to_key_value_and_topic_choice(spark):
    from rivulet.operators.topics import select_topic, to_key_value
    df = spark.createDataFrame([(1, "words", "x"), (2, None, "y")], "id long, fn string, v string")
    assert [tuple(r) for r in to_key_value(df, "id", "v").collect()] == [("1", "x"), ("2", "y")]
    topics_ = [r.t for r in df.select(select_topic(df, "fn", "drpc.default", "drpc.").alias("t")).collect()]
    assert topics_ == ["drpc.words", "drpc.default"]
    missing = [r.t for r in df.select(select_topic(df, "absent", "drpc.default", "drpc.").alias("t")).collect()]
    assert missing == ["drpc.default", "drpc.default"]


def _interval_rows():
    base = dt.datetime(2026, 5, 4, 0, 0, 9, 999999)  # one microsecond before a bucket edge
    left = [(1, "hot", base), (2, "hot", base + dt.timedelta(seconds=30)), (3, "cold", base)]
    right = [(0, 0, "hot", base + dt.timedelta(seconds=10)),                  # exactly 10 s: joins
             (0, 1, "hot", base + dt.timedelta(seconds=10, microseconds=1)),  # just over: no
             (0, 2, "hot", base - dt.timedelta(seconds=10)),                  # exactly -10 s: joins
             (0, 3, "hot", base + dt.timedelta(seconds=20)),                  # 10 s before row 2: joins
             (0, 4, "cold", base + dt.timedelta(seconds=11))]
    expected = {(1, 0), (1, 2), (2, 3)}
    return left, right, expected


def test_interval_join_bounds(spark):
    from rivulet.operators.topics import interval_join
    left, right, expected = _interval_rows()
    l = spark.createDataFrame(left, "seq long, word string, emitted_at timestamp")
    r = spark.createDataFrame(right, "kafka_partition int, kafka_offset long, record_key string, record_ts timestamp")
    got = {(x.seq, x.kafka_offset) for x in
           interval_join(l, r, "word", "record_key", "emitted_at", "record_ts", 10).collect()}
    assert got == expected


def test_stream_interval_join_bounds(spark, tmp_path):
    from rivulet.streaming.joins import interval_join_stream
    left, right, expected = _interval_rows()
    lpath, rpath = str(tmp_path / "l"), str(tmp_path / "r")
    spark.createDataFrame(left, "seq long, word string, emitted_at timestamp").write.parquet(lpath)
    spark.createDataFrame(right, "kafka_partition int, kafka_offset long, record_key string, "
                                 "record_ts timestamp").write.parquet(rpath)
    l = spark.readStream.schema("seq long, word string, emitted_at timestamp").parquet(lpath)
    r = spark.readStream.schema("kafka_partition int, kafka_offset long, record_key string, "
                                "record_ts timestamp").parquet(rpath)
    joined = interval_join_stream(l, r, "word", "record_key", "emitted_at", "record_ts", 10, "1 hour")
    out = str(tmp_path / "out")
    query = (joined.select("seq", "kafka_offset").writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = {(x.seq, x.kafka_offset) for x in spark.read.schema("seq long, kafka_offset long").parquet(out).collect()}
    assert got == expected


def test_lateness_is_strictly_beyond_the_limit(spark):
    from rivulet.operators.topics import late_flags
    t = dt.datetime(2026, 5, 4, 12)
    rows = [("t", 0, 0, t), ("t", 0, 1, t - dt.timedelta(minutes=10)),
            ("t", 0, 2, t - dt.timedelta(minutes=10, microseconds=1)), ("t", 0, 3, t + dt.timedelta(hours=1)),
            ("t", 1, 0, t - dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, record_ts timestamp")
    got = {(r.kafka_partition, r.kafka_offset): r.late for r in late_flags(df, 600, bucket_width=2).collect()}
    assert got == {(0, 0): False, (0, 1): False, (0, 2): True, (0, 3): False, (1, 0): False}
