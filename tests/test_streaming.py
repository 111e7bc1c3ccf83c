"""Stream jobs: a stop and restart neither loses nor doubles a count, and
replayed micro-batches change nothing."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rivulet.plans import keyvalue, service, topics, words
from rivulet.streaming import counter, hash_counts, user_batches, word_counts
from rivulet.sources.sql_tables import SqlTable
from tests.compare import assert_same_rows


def split_table(src_folder, name, dest, n_parts):
    """Copy a table into ``dest/<name>/`` as ``n_parts`` part files, in row order."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    os.makedirs(os.path.join(dest, name), exist_ok=True)
    step = -(-table.num_rows // n_parts)
    parts = [table.slice(i * step, step) for i in range(n_parts)]
    return parts


def write_part(dest, name, part, i):
    pq.write_table(part, os.path.join(dest, name, f"part-{i:03d}.parquet"))


def test_word_counts_survive_restart(spark, odd, tmp_path):
    data = str(tmp_path / "data")
    parts = split_table(odd, "sentence_stream", data, 3)
    table, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    write_part(data, "sentence_stream", parts[0], 0)
    word_counts.run_word_counts(spark, data, table, ckpt)
    write_part(data, "sentence_stream", parts[1], 1)
    write_part(data, "sentence_stream", parts[2], 2)
    word_counts.run_word_counts(spark, data, table, ckpt, max_files_per_trigger=1)
    pq.write_table(pq.read_table(os.path.join(odd, "sentence_stream.parquet")),
                   str(tmp_path / "sentence_stream.parquet"))
    assert_same_rows(word_counts.read_counts(spark, table), str(tmp_path), words.WORD_COUNT_SQL)


def test_hash_counts_survive_restart(spark, odd, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    parts = split_table(odd, "word_stream", data, 3)
    stored = spark.read.parquet(os.path.join(odd, "kv_snapshot.parquet")).where(
        "key_name = 'wordCount' and kind = 'hash'").select("field", "value")
    for i in (2, 0, 1):
        write_part(data, "word_stream", parts[i], i)
        hash_counts.run_hash_counts(spark, data, out)
    assert_same_rows(hash_counts.read_hash(spark, out, stored), odd, keyvalue.COUNT_STORE_HASH_SQL)


def test_kept_total_survives_restart(spark, sf01, tmp_path):
    data = str(tmp_path / "data")
    parts = split_table(sf01, "sentence_stream", data, 2)
    table, ckpt = str(tmp_path / "total"), str(tmp_path / "ckpt")
    write_part(data, "sentence_stream", parts[0], 0)
    word_counts.run_kept_total(spark, data, table, ckpt)
    write_part(data, "sentence_stream", parts[1], 1)
    word_counts.run_kept_total(spark, data, table, ckpt)
    got = word_counts.read_total(spark, table).first().total
    expected = words.kept_word_total(words.first_sentences(spark, sf01)).first().total
    assert got == expected


def test_counter_state_survives_restart(spark, sf01, tmp_path):
    data = str(tmp_path / "data")
    parts = split_table(sf01, "word_stream", data, 2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_part(data, "word_stream", parts[0], 0)
    counter.run_counter(spark, data, out, ckpt)
    write_part(data, "word_stream", parts[1], 1)
    counter.run_counter(spark, data, out, ckpt)
    got = counter.read_output(spark, out)
    rows = got.collect()
    assert len(rows) == len({r.seq for r in rows})
    per_word = {}
    for r in sorted(rows, key=lambda r: r.seq):
        per_word.setdefault(r.word, []).append(int(r["count"]))
    for counts in per_word.values():
        assert counts == list(range(1, len(counts) + 1))


def test_a_frequent_word_is_counted_in_bounded_parts(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(counter, "ROWS_PER_FILE", 1000)
    monkeypatch.setattr(counter, "BYTES_PER_TRIGGER", 1)
    data = str(tmp_path / "data")
    table = split_table(sf01, "word_stream", data, 1)[0].slice(0, 3000)
    columns = {"seq": range(3000), "msg_id": [f"m{i}" for i in range(3000)], "word": ["the"] * 3000}
    for name, values in columns.items():
        at = table.schema.get_field_index(name)
        table = table.set_column(at, table.schema.field(at), pa.array(values, table.schema.field(at).type))
    for i in range(3):      # the last rows come in the first file
        write_part(data, "word_stream", table.slice(2000 - 1000 * i, 1000), i)
    out, ckpt = str(tmp_path / "out"), tmp_path / "ckpt"
    counter.run_counter(spark, data, out, str(ckpt))
    assert {r.seq: r["count"] for r in counter.read_output(spark, out).collect()} == {i: str(i + 1) for i in range(3000)}
    assert len([f for f in os.listdir(ckpt / "counts" / "commits") if f.isdigit()]) >= 3


def test_user_batches_append_once(spark, odd, tmp_path):
    users_rows = spark.read.parquet(os.path.join(odd, "user_rows.parquet"))
    departments = SqlTable("department", path=str(tmp_path / "dept"))
    departments.replace(spark.read.parquet(os.path.join(odd, "departments.parquet")))
    users = SqlTable("users", path=str(tmp_path / "users"))
    appender = user_batches.UserBatchAppender(departments, users, str(tmp_path / "rejects"))
    a, b, c = users_rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    appender(a, 0)
    appender(b, 1)
    appender(b, 1)          # replayed batch id
    appender(c, 2)
    got = user_batches.read_user_table(spark, users)
    whole = SqlTable("users", path=str(tmp_path / "whole"))
    user_batches.UserBatchAppender(departments, whole, str(tmp_path / "rj2"))(users_rows, 0)
    expected = user_batches.read_user_table(spark, whole)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_windowed_topic_counts_across_batches(spark, odd, tmp_path):
    from rivulet.plans import topics
    from rivulet.streaming import topic_windows
    import pyarrow.compute as pc
    table = pq.read_table(os.path.join(odd, "topic_records.parquet"))
    order = pc.sort_indices(table, sort_keys=[("topic", "ascending"), ("kafka_partition", "ascending"),
                                              ("kafka_offset", "ascending")])
    table = table.take(order)
    data = str(tmp_path / "data")
    os.makedirs(os.path.join(data, "topic_records"))
    # interleave partitions: part i holds the i-th third of every partition's offsets
    step = -(-table.num_rows // 3)
    keys = table.select(["topic", "kafka_partition"]).to_pylist()
    position, seen = [], {}
    for k in keys:
        key = (k["topic"], k["kafka_partition"])
        position.append(seen.get(key, 0))
        seen[key] = seen.get(key, 0) + 1
    sizes = {}
    for k in keys:
        key = (k["topic"], k["kafka_partition"])
        sizes[key] = sizes.get(key, 0) + 1
    part_of = [min(2, 3 * p // sizes[(k["topic"], k["kafka_partition"])]) for p, k in zip(position, keys)]
    import pyarrow as pa
    parts = pa.array(part_of)
    for i in range(3):
        pq.write_table(table.filter(pc.equal(parts, i)),
                       os.path.join(data, "topic_records", f"part-{i}.parquet"))
    # a re-read of part 0's first rows arriving with the last part
    pq.write_table(table.filter(pc.equal(parts, 0)).slice(0, 50),
                   os.path.join(data, "topic_records", "part-3.parquet"))
    out = str(tmp_path / "windows")
    topic_windows.run_windowed_topic_counts(spark, data, out, str(tmp_path / "ckpt"),
                                            max_files_per_trigger=1)
    pq.write_table(table, str(tmp_path / "topic_records.parquet"))
    assert_same_rows(topic_windows.read_windows(spark, out), str(tmp_path),
                     topics.WINDOWED_TOPIC_COUNTS_SQL)
    assert step > 0


def test_consumer_reads_each_record_once_and_commits(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    from rivulet.operators.topics import route_by_topic, route_outputs
    from rivulet.streaming import consumer
    table = pq.read_table(os.path.join(odd, "topic_records.parquet"))
    data = str(tmp_path / "data")
    os.makedirs(os.path.join(data, "topic_records"))
    third = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * third, third),
                       os.path.join(data, "topic_records", f"part-{i}.parquet"))
    # the first part read again after a restart
    pq.write_table(table.slice(0, third), os.path.join(data, "topic_records", "part-3.parquet"))
    out = str(tmp_path / "group")
    topics_ = ["word.counts", "msg.events"]
    consumer.run_consumer(spark, data, out, str(tmp_path / "ckpt"), "g", topics=topics_,
                          route_of=lambda r: route_by_topic(r, "word.counts"), router=route_outputs)
    got = consumer.read_consumed(spark, out, "route string, topic string, kafka_partition int, "
                                 "kafka_offset bigint, record_key string, record_value string")
    log = spark.read.parquet(os.path.join(odd, "topic_records.parquet")).filter(F.col("topic").isin(topics_))
    distinct = log.select("topic", "kafka_partition", "kafka_offset").distinct()
    assert got.count() == distinct.count()
    assert got.select("topic", "kafka_partition", "kafka_offset").distinct().count() == got.count()
    commits = consumer.read_commits(spark, out)
    ends = log.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("end"))
    assert commits.join(ends, ["topic", "kafka_partition"]) \
                  .filter(F.col("end") != F.col("committed_offset")).count() == 0
    assert commits.count() == ends.count()


def test_replaced_sentence_is_uncounted_when_the_clock_steps_back(spark):
    touched = spark.sql("""select 'm' as msg_id, timestamp'2024-01-01 10:00:00' as now, array(
        named_struct('ts', timestamp'2024-01-01 09:00:00', 'missing', false, 'sentence', 'new words',
                     'seen', timestamp'2024-01-01 10:00:00'),
        named_struct('ts', timestamp'2024-01-01 09:30:00', 'missing', false, 'sentence', 'old words',
                     'seen', timestamp'2024-01-01 11:00:00')) as deliveries""")
    changes = {r.word: r.delta for r in word_counts.word_deltas(touched).collect()}
    assert changes == {"new": 1, "old": -1, "words": 0}


@pytest.mark.parametrize("table, job, expected", [
    ("sentence_stream", service.word_count, words.WORD_COUNT_SQL),
    ("sentence_stream", service.global_state, words.GLOBAL_STATE_SQL),
    ("topic_records", topics.consume_topic_report, topics.CONSUME_TOPIC_REPORT_SQL),
    ("topic_records", topics.consume_route_topics, topics.CONSUME_ROUTE_TOPICS_SQL),
])
def test_second_run_continues_in_the_same_folder(spark, odd, tmp_path, table, job, expected):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for i, part in reversed(list(enumerate(split_table(odd, table, data, 2)))):
        write_part(data, table, part, i)
        result = job(spark, data, output=out)
    assert_same_rows(result, odd, expected)


def test_publishing_again_into_the_same_log_adds_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    once = topics.publish_word_batches(spark, odd, batch_size=100, output=out).collect()
    again = topics.publish_word_batches(spark, odd, batch_size=100, output=out).collect()
    assert once and sorted(map(str, again)) == sorted(map(str, once))
