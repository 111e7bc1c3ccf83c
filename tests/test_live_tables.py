"""Tables kept by streams: the sentence archive and the change feed with its state, on made-up rows."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from rivulet.operators import change_feed as feeds
from rivulet.plans import service
from rivulet.sources.schemas import SCHEMAS
from rivulet.streaming import archive, change_log_feed, keyed_table, published

START = dt.datetime(2026, 5, 4, 22)


def at(**after) -> dt.datetime:
    return START + dt.timedelta(**after)


def add(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_archive_keeps_each_message_once_across_runs(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    first = [(1, 1, 1, at(), "a b"), (1, 1, 1, at(minutes=5), "a b"), (2, 1, 1, at(hours=4), None), (3, 1, 2, at(hours=4), "")]
    add(spark, folder, "sentence_stream", first)
    assert {r.msg_id for r in service.archive_sentences(spark, folder, out).collect()} == {1, 2, 3}
    # The same rows again, a redelivery two days later, and a message that is four hours behind.
    add(spark, folder, "sentence_stream", [*first, (1, 1, 1, at(days=2), "a b"), (4, 2, 1, at(minutes=1), " "),
                                           (5, 2, 1, at(hours=5), "c")])
    rows = service.archive_sentences(spark, folder, out).collect()
    assert sorted((r.msg_id, r.sentence) for r in rows if r.sentence is not None) == [(1, "a b"), (3, ""), (4, " "), (5, "c")]
    assert len(rows) == 5 and all(r.day == r.emitted_at.date() for r in rows)
    assert [(r.msg_id, r.stored) for r in archive.read_late(spark, f"{out}/archive").collect()] == [(4, False)]


def test_archive_looks_up_forgotten_messages_and_its_memory_stays_small(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    kept = []
    for run in range(5):
        # Ten new messages and the first ten again, which the stream has forgotten from the third run on.
        ids = [*range(10), *range(run * 10, run * 10 + 10)] if run in (0, 3) else range(run * 10, run * 10 + 10)
        add(spark, folder, "sentence_stream", [(i, run, 1, at(hours=run), f"s{i}") for i in ids])
        query = archive.run_archive(spark, folder, out, str(tmp_path / "checkpoint"), memory="1 second")
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        time.sleep(1.5)
    assert sorted(r.msg_id for r in archive.read_archive(spark, out).collect()) == list(range(50))
    assert sorted(r.msg_id for r in archive.read_late(spark, out).where("stored").collect()) == list(range(10))
    assert max(kept) <= 30, kept


def test_repeated_micro_batch_of_the_archive_changes_nothing(spark, tmp_path):
    path, writer = str(tmp_path), archive.ArchiveWriter(str(tmp_path))
    rows = spark.createDataFrame([(1, 1, 1, at(), "a"), (2, 1, 1, at(), "b")], SCHEMAS["sentence_stream"])
    writer(rows, 0)
    writer(rows, 0)
    writer(rows.limit(0), 1)
    writer(rows, 2)
    assert archive.read_archive(spark, path).count() == 2


def ops(spark, *rows):
    return spark.createDataFrame([(*row, at()) for row in rows], SCHEMAS["state_ops"])


def changes(df):
    return sorted((r.batch_id, r.key_a, r.old_value, r.new_value) for r in df.fillna(-99, ["old_value", "new_value"]).collect())


@pytest.mark.parametrize("width", [1, 2, 4096])
def test_change_feed_across_ranges_of_batches(spark, monkeypatch, width):
    monkeypatch.setattr(feeds, "BATCHES_PER_RANGE", width)
    log = ops(spark, (0, 0, "add", "a", None, 0), (1, 0, "add", "a", None, 2), (1, 1, "add", "a", None, -2),
              (2, 0, "remove", "a", None, 7), (3, 0, "put", "a", None, 5), (3, 1, "remove", "a", None, None),
              (4, 0, "add", "a", None, 3), (4, 0, "add", "a", None, 3), (5, 0, "add", "a", None, None),
              (6, 0, "put", "a", None, 1), (6, 1, "add", "a", None, 2), (7, 0, "put", "a", None, None), (8, 0, "add", "b", "x", 4))
    found = changes(feeds.change_feed(log, ["key_a", "key_b"]))
    assert found == [(0, "a", -99, 0), (2, "a", 0, -99), (4, "a", -99, 3), (7, "a", 3, -99), (8, "b", -99, 4)]
    base = spark.createDataFrame([("a", None, 10), ("c", None, 1)], change_log_feed.STATE)
    found = changes(feeds.change_feed(log.where("batch_id in (1, 4, 8)"), ["key_a", "key_b"], base))
    assert found == [(4, "a", 10, 13), (8, "b", -99, 4)]


def test_feed_and_state_hold_whole_batches_only(spark, tmp_path):
    path, writer = str(tmp_path), change_log_feed.ChangeFeedWriter(str(tmp_path))
    writer(ops(spark, (1, 0, "put", "a", None, 1), (2, 0, "put", "a", None, 5)), 0)
    state = lambda: {r.key_a: r.value for r in change_log_feed.read_state(spark, path).collect()}
    assert state() == {"a": 1}                       # batch 2 may have more rows
    rest = ops(spark, (1, 0, "put", "a", None, 1), (2, 1, "add", "a", None, 2), (3, 0, "put", "b", None, 9))
    writer(rest, 1)
    writer(rest, 1)
    assert state() == {"a": 7}
    writer.finish(spark)
    writer.finish(spark)
    assert state() == {"a": 7, "b": 9}
    writer(rest, 2)                                  # batches that are delivered again
    assert changes(change_log_feed.read_feed(spark, path)) == [(1, "a", -99, 1), (2, "a", 1, 7), (3, "b", -99, 9)]
    with pytest.raises(ValueError, match="batch order"):
        writer(ops(spark, (2, 5, "add", "a", None, 1)), 3)


def test_an_update_writes_only_the_buckets_it_changes(spark, tmp_path):
    path, schema = str(tmp_path), "k string, value bigint"
    rows = spark.range(200).select(F.col("id").cast("string").alias("k"), F.col("id").alias("value"))
    keyed_table.change_values(spark, path, schema, 0, rows, ["k"], buckets=16)
    before = keyed_table.read_values(spark, path, schema)
    keyed_table.change_values(spark, path, schema, 1, spark.createDataFrame([("7", None), ("new", 1)], schema), ["k"])
    index = published.read_latest(spark, f"{path}/index")
    assert index.count() == 16 and index.where("written = 1").count() <= 2
    after = {r.k: r.value for r in keyed_table.read_values(spark, path, schema).collect()}
    assert after == {str(i): i for i in range(200) if i != 7} | {"new": 1}
    assert before.count() == 200                     # a reader of the older version isn't disturbed
    keyed_table.change_values(spark, path, schema, 2, rows.select("k", F.lit(None).cast("bigint").alias("value")), ["k"])
    assert [r.k for r in keyed_table.read_values(spark, path, schema).collect()] == ["new"]
