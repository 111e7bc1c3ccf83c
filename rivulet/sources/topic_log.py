"""A topic log as a table, and the broker connector.

A topic log holds one row per record: (topic, kafka_partition, kafka_offset,
record_key, record_value, record_ts, headers) -- the column layout of Spark's
Kafka source, with key and value as text. Subscribing is a filter on
``topic`` that Spark pushes into the Parquet scan (and prunes folders when the
log is partitioned by topic). Commits are a table (group_id, topic,
kafka_partition, committed_offset, committed_at, metadata) where the committed
offset is the next offset to read.

The broker connector functions build Spark's ``kafka`` source and sink; they
need the spark-sql-kafka package on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.delivery import distinct_copies
from rivulet.sources.tables import read_stream, read_table

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "record_key", "record_value"]


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The topic log as a batch table with its declared schema."""
    return read_table(spark, folder, "topic_records")


def subscribe(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Records of the named topics only."""
    return log.filter(F.col("topic").isin(list(topics)))


def subscribe_pattern(log: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern`` (case-sensitive)."""
    return log.filter(F.col("topic").rlike(f"^(?:{pattern})$"))


def distinct_records(log: DataFrame) -> DataFrame:
    """Each record once: a record read twice after a restart is an exact copy."""
    return distinct_copies(log, RECORD_KEY)


def stream_log(spark: SparkSession, folder: str, topics: Sequence[str] | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic log as a stream, optionally subscribed to ``topics``."""
    stream = read_stream(spark, folder, "topic_records", max_files_per_trigger)
    return subscribe(stream, topics) if topics else stream


def next_offsets(records: DataFrame, group_id: str, committed_at=None) -> DataFrame:
    """Commit rows for a consumer group: per partition read, the next offset to read."""
    ts = committed_at if committed_at is not None else F.current_timestamp()
    return (records.groupBy("topic", "kafka_partition")
                   .agg((F.max("kafka_offset") + 1).alias("committed_offset"))
                   .select(F.lit(group_id).alias("group_id"), "topic", "kafka_partition",
                           "committed_offset", ts.alias("committed_at"),
                           F.lit(None).cast("string").alias("metadata")))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group_id, topic, kafka_partition): the committed offset of the commit
    with the latest committed_at, the larger offset on ties."""
    return (commits.groupBy("group_id", "topic", "kafka_partition")
                   .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
                        .alias("committed_offset")))


def kafka_stream(spark: SparkSession, brokers: str, topics: Sequence[str] | None = None,
                 pattern: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Records from brokers with Spark's Kafka source, in the topic-log layout.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON map of offsets;
    a reused checkpoint resumes from its own committed offsets instead.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("startingOffsets", starting_offsets))
    reader = reader.option("subscribePattern", pattern) if pattern else \
        reader.option("subscribe", ",".join(topics or []))
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("record_key"),
                      F.col("value").cast("string").alias("record_value"),
                      F.col("timestamp").alias("record_ts"))


def write_kafka(records: DataFrame, brokers: str, topic: str | None = None) -> None:
    """Send (record_key, record_value[, topic]) rows to brokers as text, each
    record counting as sent once the partition leader acknowledges it."""
    out = records.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"),
                         *(["topic"] if "topic" in records.columns and topic is None else []))
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", brokers) \
        .option("kafka.acks", "1")
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def write_log(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a topic log in shared storage, one folder per topic."""
    records.write.mode(mode).partitionBy("topic").parquet(path)


def write_log_batches(records: DataFrame, path: str, batch: str) -> None:
    """Write records to a topic log one folder per send batch, replacing only the
    batches present: a batch sent again replaces itself instead of doubling."""
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(batch).parquet(path))
