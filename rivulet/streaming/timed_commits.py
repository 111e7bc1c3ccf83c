"""A consumer that commits its offsets on ten-second ticks of the records' arrival time.

A record arrives at the latest producer time seen in its partition up to its
offset, so a late record arrives with the one before it. Each micro-batch adds
to the commit log what arrived in each tick and remembers, per partition, the
next offset and the arrival time reached. A tick that is cut by the end of a
micro-batch has one part in each batch, and readers add them up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.running import max_before, order_bucket
from rivulet.sources import fs
from rivulet.sources.topic_log import RECORD_KEY, stream_log
from rivulet.streaming import published

TICK = 10                   # seconds
PARTITION = ["topic", "kafka_partition"]
_REACHED = "topic string, kafka_partition int, next_offset bigint, reached timestamp"
_LOG = "topic string, kafka_partition int, committed_at timestamp, committed_offset bigint, records bigint"


def arrivals(records: DataFrame, reached: DataFrame) -> DataFrame:
    """The records at or after each partition's next offset, with the time ``arrived``."""
    known = reached.withColumnRenamed("kafka_partition", "_part").withColumnRenamed("topic", "_topic")
    new = records.select(*RECORD_KEY, "record_ts").dropDuplicates(RECORD_KEY).join(
        known, (F.col("topic") == F.col("_topic")) & (F.col("kafka_partition") == F.col("_part")), "left").where(
        F.col("next_offset").isNull() | (F.col("kafka_offset") >= F.col("next_offset")))
    before = max_before(new, PARTITION, ["kafka_offset"], order_bucket("kafka_offset"), "record_ts", "before")
    return before.select(*RECORD_KEY, F.greatest("record_ts", "before", "reached").alias("arrived"))


class TimedCommitter:
    """``foreachBatch`` function: add one micro-batch to the commit log, once.

    Each partition has to be delivered in the order of its offsets, as brokers do; a
    record below the last commit is one that was read before.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if published.is_published(spark, f"{self.path}/reached", batch_id):
            return
        reached = published.read_latest(spark, f"{self.path}/reached", _REACHED)
        tick = F.timestamp_seconds((F.floor(F.unix_seconds("arrived") / TICK) + 1) * TICK)
        log = arrivals(batch, reached).groupBy(*PARTITION, tick.alias("committed_at")).agg(
            (F.max("kafka_offset") + 1).alias("committed_offset"), F.count(F.lit(1)).alias("records"),
            F.max("arrived").alias("reached"))
        log.write.mode("overwrite").parquet(f"{self.path}/log/batch_id={batch_id}")
        added = spark.read.schema(f"{_LOG}, reached timestamp").parquet(f"{self.path}/log/batch_id={batch_id}")
        published.publish(spark, f"{self.path}/reached", batch_id, reached.union(
            added.select(*PARTITION, "committed_offset", "reached")).groupBy(*PARTITION).agg(
            F.max("next_offset").alias("next_offset"), F.max("reached").alias("reached")))


def run_timed_commits(spark: SparkSession, folder: str, path: str, checkpoint: str, topics: Sequence[str],
                      trigger_seconds: int | None = None) -> StreamingQuery:
    """Consume the topics from the earliest offset, or from where the last run stopped.

    Without ``trigger_seconds`` this returns when everything present is read; with it the
    returned query keeps running until it is stopped.
    """
    writer = (stream_log(spark, folder, topics).writeStream.foreachBatch(TimedCommitter(path))
              .option("checkpointLocation", checkpoint))
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_commit_log(spark: SparkSession, path: str) -> DataFrame:
    """(topic, kafka_partition, committed_at, committed_offset, records) of every tick with new records."""
    fs.make_dirs(spark, f"{path}/log")
    return spark.read.schema(_LOG).parquet(f"{path}/log").groupBy(*PARTITION, "committed_at").agg(
        F.max("committed_offset").alias("committed_offset"), F.sum("records").alias("records"))
