"""A consumer group reading the topic log as a stream.

Each micro-batch keeps the subscribed records that the group hasn't consumed
yet, at or past the start offset of their partition if one was given. Records
past the committed offset are new; older ones are looked up among the consumed
records, so a re-read counts once and a file that arrives late isn't lost. The records are written under the batch id (and, when a
router is given, each route to its own output with its own columns; when
asked, one text line per record), then the group's next offsets are
published as the commit of that batch. A micro-batch Spark runs again is
skipped once its commit exists. With a processing-time trigger of ten
seconds the group commits every ten seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources import fs
from rivulet.sources.topic_log import RECORD_COLUMNS, RECORD_KEY, stream_log, subscribe_pattern
from rivulet.streaming import published

COMMITS = "group_id string, topic string, kafka_partition int, committed_offset bigint"


class TopicConsumer:
    """``foreachBatch`` function of one consumer group."""

    def __init__(self, path: str, group_id: str,
                 router: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
                 route_of: Callable[[DataFrame], DataFrame] | None = None,
                 report: bool = False, starts: DataFrame | None = None):
        self.path = path
        self.group_id = group_id
        self.router = router
        self.route_of = route_of
        self.report = report
        self.starts = starts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits_path = f"{self.path}/commits"
        if published.is_published(spark, commits_path, batch_id):
            return
        commits = published.read_latest(spark, commits_path, COMMITS)
        records = batch.select(*RECORD_COLUMNS).dropDuplicates(RECORD_KEY)
        if self.starts is not None:
            first = self.starts.groupBy("topic", "kafka_partition").agg(F.max("start_offset").alias("_from"))
            records = records.join(first, ["topic", "kafka_partition"], "left").filter(
                F.col("_from").isNull() | (F.col("kafka_offset") >= F.col("_from"))).drop("_from")
        records = self._not_consumed(records, commits, batch_id)
        if self.route_of is not None:
            records = self.route_of(records)
        records = records.persist()
        target = f"batch_id={batch_id}"
        records.write.mode("overwrite").parquet(f"{self.path}/records/{target}")
        if self.router is not None:
            for route, rows in self.router(records).items():
                rows.write.mode("overwrite").parquet(f"{self.path}/{route}/{target}")
        if self.report:
            records.select(F.to_json(F.struct(*RECORD_COLUMNS)).alias("value")) \
                .write.mode("overwrite").text(f"{self.path}/report/{target}")
        read = batch.groupBy("topic", "kafka_partition").agg(
            (F.max("kafka_offset") + 1).alias("committed_offset"))
        merged = commits.select("topic", "kafka_partition", "committed_offset").unionByName(read) \
            .groupBy("topic", "kafka_partition").agg(F.max("committed_offset").alias("committed_offset")) \
            .select(F.lit(self.group_id).alias("group_id"), "topic", "kafka_partition",
                    "committed_offset")
        published.publish(spark, commits_path, batch_id, merged)
        records.unpersist()

    def _not_consumed(self, records: DataFrame, commits: DataFrame, batch_id: int) -> DataFrame:
        """``records`` without those that earlier micro-batches wrote."""
        spark, path = records.sparkSession, f"{self.path}/records"
        behind = records.join(commits.select("topic", "kafka_partition", "committed_offset"),
                              ["topic", "kafka_partition"]).filter("kafka_offset < committed_offset")
        if not fs.is_dir(spark, path) or behind.isEmpty():
            return records
        keys = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.select(*RECORD_KEY).schema)
        consumed = spark.read.schema(f"{keys}, batch_id bigint").parquet(path).filter(
            F.col("batch_id") < batch_id)
        return records.join(consumed.select(*RECORD_KEY), list(RECORD_KEY), "left_anti").select(*records.columns)


def run_consumer(spark: SparkSession, folder: str, path: str, checkpoint: str, group_id: str,
                 topics: Sequence[str] | None = None, pattern: str | None = None,
                 trigger_seconds: int | None = None, **consumer_args) -> StreamingQuery:
    """Consume the topic log of ``folder`` as a stream into ``path``.

    Without ``trigger_seconds`` everything available is consumed before this
    returns; with it the returned query keeps running and commits every micro-batch.
    """
    stream = stream_log(spark, folder, topics)
    if pattern:
        stream = subscribe_pattern(stream, pattern)
    writer = (stream.writeStream.foreachBatch(TopicConsumer(path, group_id, **consumer_args))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds \
        else writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_seconds is None:
        query.awaitTermination()
    return query


def read_consumed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every record the group consumed, without the batch id."""
    if not fs.is_dir(spark, f"{path}/records"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{path}/records").drop("batch_id")


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return published.read_latest(spark, f"{path}/commits", COMMITS)
