"""Per-topic record counts in one-minute windows, kept as a stream.

Each micro-batch of the topic log is first cut to records past each
partition's highest consumed offset, so a record re-read after a restart
counts once. Each record is then checked against the greatest record time
already seen in its partition and at earlier offsets of the batch itself: a
record more than ``lateness`` behind is late and goes to the late output of
that batch. On-time records are counted per (topic, window) and added to the
live windows. Windows that end before the slowest partition's newest record
time minus the lateness can no longer change; they move to the final output,
so the live state holds only the windows within the limit.

Three small tables are published per micro-batch id (partition high-water
marks, live windows, and the finals of that batch), so a batch Spark runs
again is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.running import order_bucket, max_before
from rivulet.sources import fs
from rivulet.sources.topic_log import RECORD_COLUMNS, RECORD_KEY, stream_log
from rivulet.streaming import published

MARKS = "topic string, kafka_partition int, high_ts timestamp, low_offset bigint, high_offset bigint"
WINDOWS = ("topic string, window_start timestamp, window_end timestamp, records bigint, "
           "null_keys bigint")
# Marks and live windows are published together, so a crash can't separate them.
STATE = f"{WINDOWS}, kafka_partition int, high_ts timestamp, low_offset bigint, high_offset bigint"


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def read_live(spark: SparkSession, path: str) -> DataFrame:
    return published.read_latest(spark, f"{path}/live", STATE).filter("window_start IS NOT NULL") \
        .select(*_columns(WINDOWS))


def read_marks(spark: SparkSession, path: str) -> DataFrame:
    return published.read_latest(spark, f"{path}/live", STATE).filter("kafka_partition IS NOT NULL") \
        .select(*_columns(MARKS))


def check_order(batch: DataFrame, marks: DataFrame) -> None:
    """Raise if records are missing between or before those read so far.

    Which records are late depends on all records before them, so a partition's
    offsets have to arrive without gaps.
    """
    here = batch.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"),
        F.count_distinct("kafka_offset").alias("n"))
    joined = here.join(marks, ["topic", "kafka_partition"], "left")
    wrong = joined.filter("n <> high - low + 1 OR low < low_offset OR low > high_offset + 1").first()
    if wrong is not None:
        raise ValueError(f"records of {wrong['topic']} partition {wrong['kafka_partition']} around offset "
                         f"{wrong['low']} arrived out of order; feed each partition in offset order")


class WindowCounter:
    """``foreachBatch`` function for the windowed topic counts."""

    def __init__(self, path: str, lateness_seconds: int = 600, window: str = "1 minute"):
        self.path = path
        self.lateness = lateness_seconds
        self.window = window

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        live_path = f"{self.path}/live"
        if published.is_published(spark, live_path, batch_id):
            return
        marks = read_marks(spark, self.path)
        check_order(batch, marks)
        # a record at or below a partition's highest consumed offset was read
        # before (a re-read after a restart): each record counts once
        records = batch.select(*RECORD_COLUMNS, "record_ts").dropDuplicates(RECORD_KEY) \
            .join(marks.select("topic", "kafka_partition", "high_offset"),
                  ["topic", "kafka_partition"], "left") \
            .filter(F.col("high_offset").isNull() | (F.col("kafka_offset") > F.col("high_offset"))) \
            .drop("high_offset").persist()
        inside = max_before(records, ["topic", "kafka_partition"], ["kafka_offset"],
                            order_bucket("kafka_offset"), "record_ts", "_inside")
        flagged = inside.join(marks.drop("low_offset", "high_offset"), ["topic", "kafka_partition"], "left") \
            .withColumn("_prior", F.greatest("_inside", "high_ts"))
        limit = F.unix_micros("_prior") - F.lit(self.lateness * 1_000_000)
        flagged = flagged.withColumn(
            "late", F.coalesce(F.unix_micros("record_ts") < limit, F.lit(False))) \
            .drop("_inside", "high_ts", "_prior")
        # several outputs are written from this batch: compute it once
        flagged = flagged.persist()
        late_path = f"{self.path}/late/batch_id={batch_id}"
        flagged.filter("late").drop("late").write.mode("overwrite").parquet(late_path)

        on_time = flagged.filter(~F.col("late"))
        win = F.window("record_ts", self.window)
        counts = on_time.groupBy("topic", win.alias("w")).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("record_key").isNull()).alias("null_keys")) \
            .select("topic", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "records", "null_keys")
        live = read_live(spark, self.path)
        merged = live.unionByName(counts).groupBy("topic", "window_start", "window_end").agg(
            F.sum("records").cast("bigint").alias("records"),
            F.sum("null_keys").cast("bigint").alias("null_keys"))

        new_marks = marks.unionByName(
            records.groupBy("topic", "kafka_partition").agg(
                F.max("record_ts").alias("high_ts"), F.min("kafka_offset").alias("low_offset"),
                F.max("kafka_offset").alias("high_offset"))
        ).groupBy("topic", "kafka_partition").agg(F.max("high_ts").alias("high_ts"),
                                                  F.min("low_offset").alias("low_offset"),
                                                  F.max("high_offset").alias("high_offset"))
        # a partition can still add on-time records down to its own high-water
        # mark minus the lateness, so the slowest partition sets the horizon
        slowest = new_marks.agg(F.min(F.unix_micros("high_ts"))).first()[0]
        if slowest is not None:
            horizon = F.unix_micros("window_end") <= F.lit(slowest - self.lateness * 1_000_000)
            merged.filter(horizon).write.mode("overwrite") \
                .parquet(f"{self.path}/final/batch_id={batch_id}")
            merged = merged.filter(~horizon)
        state = merged.unionByName(new_marks, allowMissingColumns=True)
        published.publish(spark, live_path, batch_id, state.select(*_columns(STATE)))
        flagged.unpersist()
        records.unpersist()


def run_windowed_topic_counts(spark: SparkSession, folder: str, path: str, checkpoint: str,
                              lateness_seconds: int = 600,
                              max_files_per_trigger: int | None = None) -> None:
    """Stream the topic log of ``folder`` into windowed counts under ``path``."""
    stream = stream_log(spark, folder, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(WindowCounter(path, lateness_seconds))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Final and live windows together: one row per (topic, window). A window a
    partition seen for the first time reopens is summed with its final row."""
    live = read_live(spark, path)
    if not fs.is_dir(spark, f"{path}/final"):
        return live
    final = spark.read.schema(WINDOWS + ", batch_id bigint").parquet(f"{path}/final") \
        .drop("batch_id")
    return final.unionByName(live).groupBy("topic", "window_start", "window_end").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("null_keys").cast("bigint").alias("null_keys"))


def read_late(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/late") if fs.is_dir(spark, f"{path}/late") else None
