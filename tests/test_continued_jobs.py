"""Jobs that are run again on longer inputs, and their odd cases, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.operators.user_functions import aggregate_sorted
from rivulet.operators.users import department_periods
from rivulet.plans import keyvalue, service, signups, user_functions, words
from rivulet.sources.schemas import SCHEMAS
from rivulet.streaming.timed_commits import TimedCommitter, read_commit_log

START = dt.datetime(2026, 5, 4, 22)


def at(**after) -> dt.datetime:
    return START + dt.timedelta(**after)


def add(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_requests_are_answered_once_late_messages_are_in(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    add(spark, folder, "requests", [(1, "words", "a a b", None, at(hours=1)), (2, "words", "a", None, at(hours=6)),
                                    (3, "words", None, None, at(hours=9)), (4, "exclamation", "a", None, at(hours=1))])
    add(spark, folder, "sentence_stream", [(1, 1, 1, at(), "a b"), (2, 1, 1, at(hours=2), "a"), (3, 1, 1, at(hours=5), "b")])
    answers = {r.request_id: r["sum"] for r in service.request_sum_as_of(spark, folder, out, ended=False).collect()}
    assert answers == {1: 3, 3: 0}
    # A message that is late by less than three hours, a redelivery, and one that moves the clock on.
    add(spark, folder, "sentence_stream", [(4, 2, 1, at(hours=4), "a a sb"), (1, 1, 1, at(hours=5), "a b"), (5, 2, 1, at(hours=10), "a")])
    answers = {r.request_id: r["sum"] for r in service.request_sum_as_of(spark, folder, out, ended=False).collect()}
    assert answers == {1: 3, 2: 4, 3: 0}


def record(offset, value, partition=0):
    return ("user.signups", partition, offset, None, value, START, None)


def test_signups_are_checked_and_loaded_once(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    add(spark, folder, "departments", [(1, "Press"), (1, "Print"), (2, "x" * 129), (None, "Nobody")])
    good = '{"user_id": 7, "dept_id": 1, "user_name": "Ada", "create_date": -1, "more": [1]}'
    bad = ['{"user_id": 7, "dept_id": 1', None, "", "7", "[1]", good + "}", good + " x", '{"dept_id": 1}', '{"user_id": null, "dept_id": 1}',
           '{"user_id": "7", "dept_id": 1}', '{"user_id": 9223372036854775808, "dept_id": 1}', '{"user_id": 7, "dept_id": 1.5}',
           '{"user_id": 7, "dept_id": 1, "user_name": 3}', '{"user_id": 7, "dept_id": 2}']
    unknown = ['{"user_id": 8, "dept_id": 9}', '{"user_id": 9}']
    add(spark, folder, "topic_records", [record(i, v) for i, v in enumerate([good, good, *bad, *unknown])] + [record(0, good)])
    rows = signups.ingest_signups(spark, folder, out).collect()
    assert sorted((r.kafka_offset, r.user_id, r.user_name, r.dept_name, r.create_date) for r in rows) == [
        (i, 7, "Ada", name, dt.date(1969, 12, 31)) for i in (0, 1) for name in ("Press", "Print")]
    assert spark.read.parquet(f"{out}/rejects").count() == len(bad)
    add(spark, folder, "topic_records", [record(1, good), record(50, '{"user_id": 5, "dept_id": 1}')])
    rows = signups.ingest_signups(spark, folder, out).collect()
    assert sorted(r.kafka_offset for r in rows) == [0, 0, 1, 1, 50, 50]
    assert spark.read.parquet(f"{out}/users/run=1").count() == 2
    assert signups.ingest_signups(spark, folder, out).count() == 6


def test_a_day_counts_once(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    add(spark, folder, "sentence_stream", [(1, 1, 1, at(), "a a"), (1, 1, 1, at(hours=3), "a a"), (2, 1, 1, at(hours=4), "a b")])
    day = START.date()
    words.count_words_of_day(spark, folder, out, day)
    first = [(day, "a", 2, 2)]
    both = [*first, (day + dt.timedelta(days=1), "a", 1, 3), (day + dt.timedelta(days=1), "b", 1, 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/totals/v*/data").collect()] == first
    for _ in range(2):
        assert sorted(tuple(r) for r in words.daily_word_totals(spark, folder, out).collect()) == both
    with pytest.raises(ValueError, match="in order"):
        words.count_words_of_day(spark, folder, out, day - dt.timedelta(days=1))


def test_a_daily_run_does_not_broadcast_the_ledger(spark, tmp_path, monkeypatch):
    folder, out, plans = str(tmp_path / "in"), str(tmp_path / "out"), []
    add(spark, folder, "sentence_stream", [(1, 1, 1, at(), "a a"), (1, 1, 1, at(hours=3), "a a"), (2, 1, 1, at(hours=4), "a b")])
    publish = words.published.publish

    def watched(spark, path, version, data):
        plans.append(data._jdf.queryExecution().executedPlan().toString())
        return publish(spark, path, version, data)

    monkeypatch.setattr(words.published, "publish", watched)
    assert words.daily_word_totals(spark, folder, out).count() == 3
    assert len(plans) == 2 and "SortMergeJoin" in plans[1] and "Broadcast" not in plans[1]


def test_commits_are_the_same_however_the_log_is_cut(spark, tmp_path):
    seconds = [0, 3, 1, 9, 10, 2, 35, 34, 36, 50]     # late records arrive with the one before them
    rows = [("t", 0, i, None, None, at(seconds=s), None) for i, s in enumerate(seconds)]
    found = []
    for name, cuts in (("whole", [(0, 10)]), ("cut", [(0, 3), (1, 6), (6, 8), (8, 10)])):
        committer = TimedCommitter(str(tmp_path / name))
        for batch_id, (a, b) in enumerate(cuts):
            for _ in range(2):                        # a batch that is run again adds nothing
                committer(spark.createDataFrame(rows[a:b], SCHEMAS["topic_records"]), batch_id)
        found.append(sorted(tuple(r)[2:] for r in read_commit_log(spark, str(tmp_path / name)).collect()))
    assert found[0] == found[1] == [(at(seconds=10), 4, 4), (at(seconds=20), 6, 2), (at(seconds=40), 9, 3), (at(seconds=60), 10, 1)]


def test_department_periods(spark):
    rows = [(1, d, "n", 0, at(days=i)) for i, d in enumerate([5, 5, None, None, 5, 6])]
    rows += [(1, 9, "n", 0, at(days=5)), (1, None, "n", 0, at(days=5)), rows[0], (2, None, "n", 0, at())]
    rows += [(3, 1 + i // 500, "n", 0, at(hours=i)) for i in range(1000)]
    found = sorted((r.user_id, r.valid_from, r.dept_id, r.valid_to) for r in department_periods(
        spark.createDataFrame(rows, SCHEMAS["user_rows"]).repartition(4)).collect())
    assert found == [(1, at(), 5, at(days=2)), (1, at(days=2), None, at(days=4)), (1, at(days=4), 5, at(days=5)),
                     (1, at(days=5), 9, None), (2, at(), None, None), (3, at(), 1, at(hours=500)), (3, at(hours=500), 2, None)]


def test_top_words_are_cut_before_the_shuffle(spark, tmp_path):
    add(spark, str(tmp_path), "sentence_stream", [(1, 1, 1, at(minutes=59), "b é a a sb B"), (2, 1, 1, at(hours=1), "z")])
    top = words.hourly_top_words(spark, str(tmp_path), 3)
    assert sorted(tuple(r) for r in top.collect()) == [
        (at(), 1, "a", 2), (at(), 2, "B", 1), (at(), 3, "b", 1), (at(hours=1), 1, "z", 1)]
    assert top._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") >= 2


def test_audit_tells_all_cases_apart(spark, tmp_path):
    add(spark, str(tmp_path), "word_stream", [(i, str(i), w, at(), 1) for i, w in enumerate(["a", "a", "b", "c", "", None])])
    add(spark, str(tmp_path), "kv_snapshot", [(k, "hash", f, v, None, None) for k, f, v in [
        ("wordCount", "a", " +2 "), ("wordCount", "b", "n/a"), ("wordCount", "c", "2"), ("wordCount", "gone", None),
        ("wordCount", None, "1"), ("other", "a", "9")]])
    assert {tuple(r) for r in keyvalue.count_store_audit(spark, str(tmp_path)).collect()} == {
        ("a", " +2 ", 2, "equal"), ("b", "n/a", 1, "invalid"), ("c", "2", 1, "different"), ("", None, 1, "missing"),
        ("gone", None, 0, "equal")}


def test_aggregator_reads_groups_lazily_and_in_order(spark):
    def first_two(key, rows):
        for _, (n,) in zip(range(2), rows):     # leaves the rest of the group unread
            yield key, n
        if key == 0:
            yield key, -1

    table = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id % 5) as k", "30000 - id as n")
    found = aggregate_sorted(table, "k", ["n"], first_two, "k long, n long", rows_per_batch=2).collect()
    rows = [(0 if i % 3 == 0 else i % 5, 30_000 - i) for i in range(30_000)]
    want = {(k, n) for k in range(5) for n in sorted(n for j, n in rows if j == k)[:2]} | {(0, -1)}
    assert {tuple(r) for r in found} == want and len(found) == 11


def test_long_sentences_are_split_first(spark, tmp_path):
    add(spark, str(tmp_path), "sentence_stream", [(i, 1, 1, at(), "a b " * (i * 7 % 50)) for i in range(50)])
    split = user_functions.user_table_function(spark, str(tmp_path))
    rows = split.select(F.spark_partition_id().alias("part"), F.length("sentence").alias("size")).collect()
    assert len(rows) == 2 * sum(range(50)) + 1        # the empty sentence has one empty token
    assert rows == sorted(rows, key=lambda r: (r.part, -r.size))
