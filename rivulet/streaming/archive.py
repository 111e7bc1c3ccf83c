"""An archive of the sentence stream by day that holds every message once.

The running stream remembers the messages that arrived within ``MEMORY`` and drops their
redeliveries. It goes by the time of arrival, so no row is ever too late for it and its state
can't grow beyond what arrives in that time. What passes may still be a redelivery of a message that
has been forgotten, so its id is looked up in the archive.

A micro-batch is written as one folder with two marks for each row: ``stored``, if the archive
already had the message, and ``late``, if the memory could not have known it: the
message was forgotten, or was emitted more than ``MEMORY`` before the newest one of earlier
micro-batches. The archive is the rows not marked ``stored``, the late output those marked ``late``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.values import utc_day
from rivulet.sources.schemas import SCHEMAS
from rivulet.sources.tables import read_stream
from rivulet.streaming import published

MEMORY = "3 hours"
COLUMNS = ["day", "msg_id", "batch_id", "source_task", "emitted_at", "sentence"]
_WRITTEN = f"{SCHEMAS['sentence_stream']}, late boolean, run bigint, stored boolean, day date"


class ArchiveWriter:
    """``foreachBatch`` function: mark and write the deliveries that the memory let pass."""

    def __init__(self, path: str, memory: str = MEMORY):
        self.path, self.memory = path, memory

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        spark = deliveries.sparkSession
        if published.is_published(spark, f"{self.path}/clock", batch_id):
            return
        # The stream's memory may choose another delivery when it is asked again, so it is read once.
        passed = f"{self.path}/passed/run={batch_id}"
        deliveries.write.mode("overwrite").parquet(passed)
        rows = spark.read.schema(SCHEMAS["sentence_stream"]).parquet(passed)
        clock = published.read_latest(spark, f"{self.path}/clock", "newest timestamp").first()
        newest = clock["newest"] if clock else None
        behind = F.col("emitted_at") < F.lit(newest).cast("timestamp") - F.expr(f"interval {self.memory}")
        marked = rows.withColumn("stored", F.lit(False))
        if clock:
            ids = _written(spark, self.path).where(~F.col("stored") & (F.col("run") < batch_id)).select("msg_id")
            # Only ids that are asked for leave the scan of the archive.
            found = ids.join(rows.select("msg_id"), "msg_id", "left_semi").withColumn("found", F.lit(True))
            marked = rows.join(found, "msg_id", "left").withColumn("stored", F.col("found").isNotNull()).drop("found")
        marked = marked.withColumn("late", F.col("stored") | F.coalesce(behind, F.lit(False)))
        marked.withColumn("day", utc_day("emitted_at")).repartition("day", F.pmod("msg_id", F.lit(8))).write.mode(
            "overwrite").partitionBy("stored", "day").parquet(f"{self.path}/messages/run={batch_id}")
        latest = rows.agg(F.greatest(F.max("emitted_at"), F.lit(newest).cast("timestamp")).alias("newest"))
        published.publish(spark, f"{self.path}/clock", batch_id, latest)


def run_archive(spark: SparkSession, folder: str, path: str, checkpoint: str, memory: str = MEMORY,
                max_files_per_trigger: int | None = None):
    """Archive what is new in the sentence stream of ``folder``; returns the finished query.

    ``path`` and ``checkpoint`` belong together: continue with both or with neither.
    """
    arrived = read_stream(spark, folder, "sentence_stream", max_files_per_trigger).withColumn(
        "arrived_at", F.current_timestamp()).withWatermark("arrived_at", memory)
    fresh = arrived.dropDuplicatesWithinWatermark(["msg_id"]).drop("arrived_at")
    query = fresh.writeStream.foreachBatch(ArchiveWriter(path, memory)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _written(spark: SparkSession, path: str) -> DataFrame:
    """All written rows of complete micro-batches."""
    last = published.latest_version(spark, f"{path}/clock")
    if last is None:
        return spark.createDataFrame([], _WRITTEN)
    return spark.read.schema(_WRITTEN).parquet(f"{path}/messages").where(F.col("run") <= last)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived message; a filter on ``day`` reads only the folders of those days."""
    return _written(spark, path).where(~F.col("stored")).select(*COLUMNS)


def read_late(spark: SparkSession, path: str) -> DataFrame:
    """The deliveries that came too late for the stream's memory, and whether they were stored before."""
    return _written(spark, path).where("late").select(*COLUMNS, "stored")
