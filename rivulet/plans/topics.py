"""Topic jobs over the ``topic_records`` log and ``offset_commits``: consume,
route, resume, subscribe by pattern, check the log, report lag, count in
windows, publish, retry with a dead-letter output, merge and join streams.

A consumer that gets the ``output`` folder of an earlier run continues from what
its group consumed there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.values import count_as_text, parse_count
from rivulet.operators.delivery import distinct_copies
from rivulet.operators.running import order_bucket, running_count
from rivulet.operators.topics import (assign_offsets, interval_join, key_partition, lag_report,
                                      late_flags, log_checks, resume_starts, retry_parse,
                                      route_by_topic, route_outputs, select_topic as topic_of)
from rivulet.session import run_folder
from rivulet.sources import topic_log as tl
from rivulet.sources.sinks import write_table
from rivulet.sources.tables import read_table
from rivulet.streaming import consumer, joins, timed_commits, topic_windows

MESSAGES_TOPIC = "msg.events"
COUNTS_TOPIC = "word.counts"
TOPIC_PARTITIONS = 8
ROUTE_GROUP = "route-consumer"


def _distinct(spark, folder, topics):
    return tl.distinct_records(tl.subscribe(tl.read_log(spark, folder), topics))


RECORD_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, record_key string, "
                 "record_value string")


def consume_topic_report(spark: SparkSession, folder: str, group_id: str = "report-consumer",
                         output: str | None = None) -> DataFrame:
    """Consume msg.events from the earliest offset as a stream, each record once,
    writing one text line per record and committing the group's next offsets."""
    out = output or run_folder(spark, "consume_topic_report")
    consumer.run_consumer(spark, folder, f"{out}/group", f"{out}/checkpoint", group_id,
                          topics=[MESSAGES_TOPIC], report=True)
    return consumer.read_consumed(spark, f"{out}/group", RECORD_SCHEMA)


CONSUME_TOPIC_REPORT_SQL = """SELECT DISTINCT topic, kafka_partition, kafka_offset, record_key, record_value
FROM topic_records WHERE topic = 'msg.events'"""


def consume_route_topics(spark: SparkSession, folder: str, group_id: str = ROUTE_GROUP,
                         trigger_seconds: int | None = None, output: str | None = None) -> DataFrame:
    """Subscribe to word.counts and msg.events as a stream; word.counts records take
    the route with offsets, the rest the default route. Each route is written to
    its own output with its own columns and the group commits its offsets per
    micro-batch (every ten seconds with ``trigger_seconds=10``)."""
    out = output or run_folder(spark, "consume_route_topics")
    consumer.run_consumer(spark, folder, f"{out}/group", f"{out}/checkpoint", group_id,
                          topics=[COUNTS_TOPIC, MESSAGES_TOPIC], trigger_seconds=trigger_seconds,
                          route_of=lambda records: route_by_topic(records, COUNTS_TOPIC)
                          .select("route", *tl.RECORD_COLUMNS),
                          router=route_outputs)
    return consumer.read_consumed(spark, f"{out}/group", "route string, " + RECORD_SCHEMA)


CONSUME_ROUTE_TOPICS_SQL = """SELECT DISTINCT CASE WHEN topic = 'word.counts' THEN 'STREAM_2' ELSE 'STREAM_1' END AS route,
       topic, kafka_partition, kafka_offset, record_key, record_value
FROM topic_records WHERE topic IN ('word.counts', 'msg.events')"""


def timed_offset_commits(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The log of a consumer that commits every ten seconds of arrival time: (topic,
    kafka_partition, committed_at, committed_offset, records)."""
    out = output or run_folder(spark, "timed_offset_commits")
    timed_commits.run_timed_commits(spark, folder, f"{out}/group", f"{out}/checkpoint", [MESSAGES_TOPIC, COUNTS_TOPIC])
    return timed_commits.read_commit_log(spark, f"{out}/group")


TIMED_OFFSET_COMMITS_SQL = """WITH log AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, record_ts FROM topic_records WHERE topic IN ('msg.events', 'word.counts')),
arrived AS (SELECT *, max(record_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS arrived_at FROM log)
SELECT topic, kafka_partition, time_bucket(INTERVAL 10 second, arrived_at) + INTERVAL 10 second AS committed_at,
       max(kafka_offset) + 1 AS committed_offset, count(*) AS records FROM arrived GROUP BY ALL"""


def topic_resume_offsets(spark: SparkSession, folder: str, group_id: str = ROUTE_GROUP,
                         output: str | None = None) -> DataFrame:
    """Restart the group on msg.events and word.counts from its committed offsets,
    or from the earliest offset where no usable commit exists, consuming as a
    stream that commits the next offset per partition read."""
    log = tl.subscribe(tl.read_log(spark, folder), [MESSAGES_TOPIC, COUNTS_TOPIC])
    commits = read_table(spark, folder, "offset_commits").filter(F.col("group_id") == group_id)
    starts = resume_starts(log, tl.latest_commits(commits))
    out = output or run_folder(spark, "topic_resume_offsets")
    consumer.run_consumer(spark, folder, f"{out}/group", f"{out}/checkpoint", group_id,
                          topics=[MESSAGES_TOPIC, COUNTS_TOPIC], starts=starts)
    return consumer.read_consumed(spark, f"{out}/group", RECORD_SCHEMA)


TOPIC_RESUME_OFFSETS_SQL = """WITH log AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, record_key, record_value
             FROM topic_records WHERE topic IN ('msg.events', 'word.counts')),
bounds AS (SELECT topic, kafka_partition, min(kafka_offset) AS lo, max(kafka_offset) AS hi
           FROM log GROUP BY ALL),
latest AS (SELECT topic, kafka_partition,
                  arg_max(committed_offset, (committed_at, committed_offset)) AS c
           FROM offset_commits WHERE group_id = 'route-consumer' GROUP BY ALL),
starts AS (SELECT b.topic, b.kafka_partition,
                  CASE WHEN l.c IS NOT NULL AND l.c <> -1 AND l.c >= b.lo AND l.c <= b.hi + 1
                       THEN l.c ELSE b.lo END AS s
           FROM bounds b LEFT JOIN latest l USING (topic, kafka_partition))
SELECT log.* FROM log JOIN starts USING (topic, kafka_partition) WHERE kafka_offset >= s"""


def topic_pattern_source(spark: SparkSession, folder: str, pattern: str = r"msg\..*") -> DataFrame:
    """Every record, once, of the topics whose whole name matches ``pattern``."""
    log = tl.subscribe_pattern(tl.read_log(spark, folder), pattern)
    return tl.distinct_records(log).select(*tl.RECORD_COLUMNS)


TOPIC_PATTERN_SOURCE_SQL = r"""SELECT DISTINCT topic, kafka_partition, kafka_offset, record_key, record_value
FROM topic_records WHERE regexp_full_match(topic, 'msg\..*')"""


def select_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Each request as an outgoing record: key = request_id as text, value = args,
    topic = 'drpc.' + function_name, or 'drpc.default' when it is null or missing."""
    calls = read_table(spark, folder, "requests")
    return calls.select("request_id", topic_of(calls, "function_name", "drpc.default", "drpc.")
                        .alias("topic"), F.col("request_id").cast("string").alias("record_key"),
                        F.col("args").alias("record_value"))


SELECT_TOPIC_SQL = """SELECT request_id, coalesce('drpc.' || function_name, 'drpc.default') AS topic,
       request_id::VARCHAR AS record_key, args AS record_value FROM requests"""


def topic_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: repeated rows, offset gaps, null keys and late records."""
    return log_checks(tl.read_log(spark, folder))


TOPIC_LOG_VALIDATION_SQL = """WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM topic_records),
m AS (SELECT *, max(record_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d),
per AS (SELECT topic, kafka_partition, count(*) AS n_records, min(kafka_offset) AS min_offset,
               max(kafka_offset) AS max_offset, count(*) FILTER (WHERE record_key IS NULL) AS null_keys,
               count(*) FILTER (WHERE record_ts < prior) AS late_records FROM m GROUP BY ALL),
r AS (SELECT topic, kafka_partition, count(*) AS n_rows FROM topic_records GROUP BY ALL)
SELECT topic, kafka_partition, n_rows::BIGINT AS n_rows, n_records::BIGINT AS n_records,
       (n_rows - n_records)::BIGINT AS repeated_rows, min_offset, max_offset,
       (max_offset - min_offset + 1 - n_records)::BIGINT AS missing_offsets,
       null_keys::BIGINT AS null_keys, late_records::BIGINT AS late_records
FROM r JOIN per USING (topic, kafka_partition)"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and partition: latest committed offset, log end and lag."""
    latest = tl.latest_commits(read_table(spark, folder, "offset_commits"))
    return lag_report(latest, tl.read_log(spark, folder))


CONSUMER_LAG_SQL = """WITH latest AS (SELECT group_id, topic, kafka_partition,
                  arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
           FROM offset_commits GROUP BY ALL),
ends AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT l.group_id, l.topic, l.kafka_partition, l.committed_offset, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL AND l.committed_offset <> -1
            THEN e.end_offset - l.committed_offset END AS lag,
       CASE WHEN e.end_offset IS NULL THEN 'unknown_partition'
            WHEN l.committed_offset = -1 THEN 'invalid'
            WHEN e.end_offset - l.committed_offset < 0 THEN 'ahead' ELSE 'ok' END AS status
FROM latest l LEFT JOIN ends e USING (topic, kafka_partition)"""


LATENESS_SECONDS = 600


def windowed_topic_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic in one-minute windows of record_ts; records more than ten
    minutes behind the latest earlier record of their partition are late, left
    out of the counts and written to their own output."""
    flagged = late_flags(tl.distinct_records(tl.read_log(spark, folder)), LATENESS_SECONDS)
    out = run_folder(spark, "windowed_topic_counts")
    flagged = write_table(flagged.select(*tl.RECORD_COLUMNS, "record_ts", "late"), f"{out}/flagged")
    flagged.filter(F.col("late")).write.mode("overwrite").parquet(f"{out}/late")
    on_time = flagged.filter(~F.col("late")).withColumn(
        "_null_key", F.col("record_key").isNull().cast("int"))
    win = F.window("record_ts", "1 minute")
    return (on_time.groupBy("topic", win.alias("w"))
                   .agg(F.count(F.lit(1)).alias("records"), F.sum("_null_key").cast("bigint").alias("null_keys"))
                   .select("topic", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "records", "null_keys"))


def windowed_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic in one-minute windows of record_ts, kept by a stream:
    late records (more than ten minutes behind their partition) go to their own
    output, and window state is kept only within the ten-minute limit."""
    out = run_folder(spark, "windowed_topic_counts")
    topic_windows.run_windowed_topic_counts(spark, folder, f"{out}/windows", f"{out}/checkpoint",
                                            LATENESS_SECONDS)
    return topic_windows.read_windows(spark, f"{out}/windows")


WINDOWED_TOPIC_COUNTS_SQL = """WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM topic_records),
m AS (SELECT *, max(record_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d),
kept AS (SELECT * FROM m WHERE prior IS NULL OR record_ts >= prior - INTERVAL 10 MINUTE)
SELECT topic, time_bucket(INTERVAL 1 MINUTE, record_ts::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, record_ts::TIMESTAMP) + INTERVAL 1 MINUTE AS window_end,
       count(*)::BIGINT AS records, count(*) FILTER (WHERE record_key IS NULL)::BIGINT AS null_keys
FROM kept GROUP BY ALL"""


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every word stream row to msg.events (8 partitions): key = word,
    value = msg_id; equal keys share a partition and offsets follow seq."""
    words = read_table(spark, folder, "word_stream")
    records = words.select(
        F.lit(MESSAGES_TOPIC).alias("topic"),
        key_partition(F.col("word"), F.col("seq"), TOPIC_PARTITIONS).alias("kafka_partition"),
        "seq", F.col("word").alias("record_key"), F.col("msg_id").alias("record_value"))
    published = assign_offsets(records, "seq").select(*tl.RECORD_COLUMNS)
    out = run_folder(spark, "publish_messages")
    tl.write_log(published, f"{out}/log")
    return spark.read.schema(published.select(*tl.RECORD_COLUMNS).schema).parquet(f"{out}/log")


PUBLISH_BATCH_SIZE = 1_000_000


def publish_word_batches(spark: SparkSession, folder: str,
                         batch_size: int = PUBLISH_BATCH_SIZE, output: str | None = None) -> DataFrame:
    """Publish each word with its running count as text to word.counts, keyed by
    word, in batches of ``batch_size`` seq-ordered rows. Each batch is written
    to its own folder of the log with overwrite, so a replayed batch, or a second
    run with the same ``output`` and batch size, replaces itself instead of being
    published twice."""
    words = distinct_copies(read_table(spark, folder, "word_stream"), "msg_id") \
        .filter(F.col("word").isNotNull()).select("seq", "word")
    counted = running_count(words, ["word"], ["seq"], order_bucket("seq"))
    records = counted.select(
        F.lit(COUNTS_TOPIC).alias("topic"),
        key_partition(F.col("word"), F.col("seq"), TOPIC_PARTITIONS).alias("kafka_partition"),
        "seq", F.col("word").alias("record_key"), count_as_text("count").alias("record_value"),
        F.floor(F.col("seq") / F.lit(batch_size)).cast("bigint").alias("send_batch"))
    published = assign_offsets(records, "seq")
    out = output or run_folder(spark, "publish_word_batches")
    tl.write_log_batches(published.select(*tl.RECORD_COLUMNS, "send_batch"), f"{out}/log",
                         "send_batch")
    return spark.read.schema(published.select(*tl.RECORD_COLUMNS).schema).parquet(f"{out}/log")


MAX_ATTEMPTS = 3


def retry_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the count of every word.counts record, retrying failures up to three
    attempts; parsed rows go to the done output, the rest to a dead letter."""
    records = _distinct(spark, folder, [COUNTS_TOPIC])
    tried = retry_parse(records, parse_count, "record_value", "count", MAX_ATTEMPTS) \
        .select("kafka_partition", "kafka_offset", "count", "attempts", "status")
    out = run_folder(spark, "retry_failed_rows")
    tried.write.mode("overwrite").partitionBy("status").parquet(f"{out}/outputs")
    return spark.read.schema(tried.schema).parquet(f"{out}/outputs").select(
        "kafka_partition", "kafka_offset", "count", "attempts", "status")


RETRY_FAILED_ROWS_SQL = r"""WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM topic_records
           WHERE topic = 'word.counts'),
p AS (SELECT kafka_partition, kafka_offset,
             CASE WHEN regexp_full_match(record_value, ' *[+-]?[0-9]+ *')
                  THEN TRY_CAST(trim(record_value) AS BIGINT) END AS count FROM d)
SELECT kafka_partition, kafka_offset, count, (CASE WHEN count IS NULL THEN 3 ELSE 1 END)::INT AS attempts,
       CASE WHEN count IS NULL THEN 'dead_letter' ELSE 'done' END AS status FROM p"""


def merge_streams(spark: SparkSession, folder: str) -> DataFrame:
    """The word stream and the word.counts records as one stream of
    (source, word, event_time), columns matched by name, every row kept."""
    words = read_table(spark, folder, "word_stream").select(
        F.lit("word_stream").alias("source"), "word", F.col("emitted_at").alias("event_time"))
    records = tl.subscribe(tl.read_log(spark, folder), [COUNTS_TOPIC]).select(
        F.col("record_ts").alias("event_time"), F.lit("topic_records").alias("source"),
        F.col("record_key").alias("word"))
    return words.unionByName(records)


MERGE_STREAMS_SQL = """SELECT 'word_stream' AS source, word, emitted_at AS event_time FROM word_stream
UNION ALL SELECT 'topic_records', record_key, record_ts FROM topic_records WHERE topic = 'word.counts'"""


JOIN_SECONDS = 10


def stream_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Word events joined with word.counts records of the same word whose times
    are at most ten seconds apart, bounds included."""
    words = distinct_copies(read_table(spark, folder, "word_stream"), "msg_id") \
        .filter(F.col("word").isNotNull()).select("seq", "word", "emitted_at")
    records = _distinct(spark, folder, [COUNTS_TOPIC]).filter(F.col("record_key").isNotNull()) \
        .select("kafka_partition", "kafka_offset", "record_key", "record_ts")
    joined = interval_join(words, records, "word", "record_key", "emitted_at", "record_ts",
                           JOIN_SECONDS)
    return joined.select("seq", "kafka_partition", "kafka_offset", "word", "emitted_at", "record_ts")


STREAM_INTERVAL_JOIN_SQL = """WITH w AS (SELECT DISTINCT ON (msg_id) * FROM word_stream WHERE word IS NOT NULL),
r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM topic_records
      WHERE topic = 'word.counts' AND record_key IS NOT NULL)
SELECT w.seq, r.kafka_partition, r.kafka_offset, w.word, w.emitted_at, r.record_ts
FROM w JOIN r ON w.word = r.record_key
WHERE abs(epoch_us(w.emitted_at) - epoch_us(r.record_ts)) <= 10000000"""


def stream_interval_join_live(spark: SparkSession, folder: str) -> DataFrame:
    """The word / word.counts interval join run as a stream-stream join with
    four-hour watermarks, so join state is dropped once both streams pass it."""
    out = run_folder(spark, "stream_interval_join_live")
    joins.run_word_record_join(spark, folder, f"{out}/pairs", f"{out}/checkpoint", JOIN_SECONDS)
    return spark.read.schema("seq bigint, kafka_partition int, kafka_offset bigint, word string, "
                             "emitted_at timestamp, record_ts timestamp").parquet(f"{out}/pairs")


STREAM_INTERVAL_JOIN_LIVE_SQL = STREAM_INTERVAL_JOIN_SQL
