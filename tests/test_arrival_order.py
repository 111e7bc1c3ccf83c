"""Stream jobs fed with several files in any order neither lose nor double a row."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import tokenize
from rivulet.functions.values import parse_count
from rivulet.streaming.consumer import TopicConsumer, read_commits, read_consumed
from rivulet.streaming.state_log import ChangeLogApplier, read_state
from rivulet.streaming.topic_windows import WindowCounter, read_windows

RECORDS = ("topic string, kafka_partition int, kafka_offset long, record_key string, record_value string, "
           "record_ts timestamp, headers array<struct<key: string, value: string>>")
OPS = "batch_id long, op_seq int, op string, key_a string, key_b string, value long, committed_at timestamp"
START = dt.datetime(2026, 5, 4)


def records(spark, offsets):
    rows = [("t", 0, i, "k", str(i), START + dt.timedelta(seconds=i), None) for i in offsets]
    return spark.createDataFrame(rows, RECORDS)


def test_consumer_keeps_records_of_a_late_file(spark, tmp_path):
    consumer = TopicConsumer(str(tmp_path), "group")
    for batch_id, offsets in enumerate([range(5, 10), range(0, 5), range(3, 12)]):
        consumer(records(spark, offsets), batch_id)
    found = read_consumed(spark, str(tmp_path), "kafka_offset long")
    assert sorted(r.kafka_offset for r in found.collect()) == list(range(12))
    assert [r.committed_offset for r in read_commits(spark, str(tmp_path)).collect()] == [12]


def test_windows_count_rereads_once_and_refuse_gaps(spark, tmp_path):
    counter = WindowCounter(str(tmp_path))
    counter(records(spark, range(0, 6)), 0)
    counter(records(spark, range(4, 10)), 1)
    assert read_windows(spark, str(tmp_path)).agg(F.sum("records")).first()[0] == 10
    with pytest.raises(ValueError, match="offset order"):
        counter(records(spark, range(12, 14)), 2)


def ops(spark, *rows):
    return spark.createDataFrame([(b, s, "add", "k", None, 1, START) for b, s in rows], OPS)


def test_change_log_applies_a_batch_split_over_two_files(spark, tmp_path):
    path = str(tmp_path / "state")
    applier = ChangeLogApplier(path)
    applier(ops(spark, (1, 0), (1, 1)), 0)
    applier(ops(spark, (1, 1), (1, 2)), 1)
    assert [r.value for r in read_state(spark, path).collect()] == [3]
    with pytest.raises(ValueError, match="batch order"):
        applier(ops(spark, (0, 7)), 2)


def test_long_inner_white_space_splits_quickly(spark):
    text = "a" + " " * 1_000_000 + "b "
    began = time.time()
    row = spark.createDataFrame([(text,)], "t string").select(tokenize("t").alias("w")).first()
    assert row.w == ["a", "b"] and time.time() - began < 5


def test_a_final_newline_makes_a_count_invalid(spark):
    rows = spark.createDataFrame([("12\n",), (" 12 ",)], "t string").select(parse_count("t").alias("n")).collect()
    assert [r.n for r in rows] == [None, 12]
