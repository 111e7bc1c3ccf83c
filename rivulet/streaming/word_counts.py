"""Exactly-once word counts over the sentence stream.

1. A streaming aggregate keeps, per ``msg_id``, the set of its distinct
   deliveries, each tagged with the time of its micro-batch. This is
   the checkpointed state; a replayed batch adds nothing new to a set.
2. For every message touched by a micro-batch, ``foreachBatch`` compares the
   chosen delivery (earliest emitted_at, then the smallest sentence) before
   and after the batch, using array functions only: a new message gives +1
   per token, a delivery that beats the chosen one gives -1 for the old
   tokens and +1 for the new, a redelivery gives nothing.
3. The token deltas, blocked words removed, are summed per word and written
   under the batch id; a batch id already written is skipped, so a batch
   Spark runs again is not counted twice.
4. A second stream sums the deltas per word in a streaming aggregate. Its
   checkpointed state is the count table: readers load it with Spark's state
   data source, which reads the last committed version while the stream
   runs. Each micro-batch touches only the words it changed.

The running total of kept tokens is one row and is published per batch id
instead (``rivulet.streaming.published``).

Everything runs in the JVM; no Python function is called per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import tokenize
from rivulet.operators.words import drop_blocked
from rivulet.sources import fs
from rivulet.sources.tables import read_stream
from rivulet.streaming import published

COUNT_SCHEMA = "word string, count bigint"


def message_deliveries(stream: DataFrame) -> DataFrame:
    """Streaming (msg_id, deliveries, now): the distinct deliveries of each message,
    each a struct (ts, missing, sentence, seen) ordered so the smallest is the
    chosen one. ``seen`` is the time of the micro-batch it arrived in and ``now``
    that of the current one, which Spark logs and repeats when it runs a batch
    again. The times are only tested for equality, so a clock that steps back
    between batches changes nothing."""
    delivery = F.struct(F.col("emitted_at").alias("ts"), F.col("sentence").isNull().alias("missing"),
                        F.col("sentence").alias("sentence"), F.current_timestamp().alias("seen"))
    tagged = stream.select("msg_id", delivery.alias("delivery"))
    return tagged.groupBy("msg_id").agg(F.collect_set("delivery").alias("deliveries")) \
        .withColumn("now", F.current_timestamp())


def _choice(d: Column) -> Column:
    return F.struct(d["ts"].alias("ts"), d["missing"].alias("missing"), d["sentence"].alias("sentence"))


def delivery_deltas(touched: DataFrame) -> DataFrame:
    """(sentence, emitted_at, delta) for the messages touched by one micro-batch: +1
    for a newly chosen delivery, -1 for the delivery it replaces."""
    earlier = F.filter("deliveries", lambda d: d["seen"] != F.col("now"))
    best = _choice(F.array_min("deliveries"))
    prev = F.when(F.size(earlier) > 0, _choice(F.array_min(earlier)))
    choices = touched.select(best.alias("best"), prev.alias("prev"))
    same = (F.col("prev.ts") == F.col("best.ts")) & \
           (F.col("prev.missing") == F.col("best.missing")) & \
           F.col("prev.sentence").eqNullSafe(F.col("best.sentence"))
    changed = choices.filter(F.col("prev").isNull() | ~same)
    added = changed.select("best.sentence", F.col("best.ts").alias("emitted_at"), F.lit(1).alias("delta"))
    removed = changed.filter(F.col("prev").isNotNull()) \
        .select("prev.sentence", F.col("prev.ts").alias("emitted_at"), F.lit(-1).alias("delta"))
    return added.unionByName(removed)


def word_deltas(touched: DataFrame) -> DataFrame:
    """(word, delta): the change of each kept word's count in one micro-batch."""
    tokens = delivery_deltas(touched).select("delta", F.explode(tokenize("sentence")).alias("word"))
    return drop_blocked(tokens).groupBy("word").agg(F.sum("delta").cast("bigint").alias("delta"))


class DeltaWriter:
    """``foreachBatch`` function writing one micro-batch's word deltas once."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, touched: DataFrame, batch_id: int) -> None:
        spark = touched.sparkSession
        target = f"{self.path}/batch_id={batch_id}"
        if fs.exists(spark, f"{target}/_SUCCESS"):
            return
        word_deltas(touched).write.mode("overwrite").parquet(target)


class TotalPublisher:
    """``foreachBatch`` function keeping the one running total of kept tokens."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, touched: DataFrame, batch_id: int) -> None:
        spark = touched.sparkSession
        if published.is_published(spark, self.path, batch_id):
            return
        current = published.read_latest(spark, self.path, "total bigint")
        change = word_deltas(touched).select(F.col("delta").alias("total"))
        total = current.unionByName(change).agg(
            F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"))
        published.publish(spark, self.path, batch_id, total)


def run_deliveries(spark: SparkSession, folder: str, publisher, checkpoint: str,
                   max_files_per_trigger: int | None) -> None:
    """Hand the messages that each micro-batch touches to ``publisher``, until all are read."""
    stream = read_stream(spark, folder, "sentence_stream", max_files_per_trigger)
    query = (message_deliveries(stream).writeStream.outputMode("update")
             .foreachBatch(publisher)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_word_counts(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Count the sentence stream in ``folder`` into the count table at
    ``table_path``, processing everything available and then stopping. Run
    again with the same paths to continue where it stopped."""
    deltas = f"{table_path}/deltas"
    fs.make_dirs(spark, deltas)
    run_deliveries(spark, folder, DeltaWriter(deltas), checkpoint, max_files_per_trigger)
    stream = (spark.readStream.schema("word string, delta bigint")
              .option("recursiveFileLookup", "true").parquet(deltas))
    query = (stream.groupBy("word").agg(F.sum("delta").alias("count"))
             .writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", f"{table_path}/state")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The count table (word, count): the last committed state of the count stream."""
    if not fs.is_dir(spark, f"{table_path}/state/state"):
        return spark.createDataFrame([], COUNT_SCHEMA)
    state = spark.read.format("statestore").load(f"{table_path}/state")
    total = state.schema["value"].dataType.fieldNames()[0]
    return (state.select(F.col("key.word").alias("word"),
                         F.col("value").getField(total).cast("bigint").alias("count"))
                 .filter(F.col("count") != 0))


def run_kept_total(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Keep the total of kept tokens of the sentence stream, exactly once."""
    run_deliveries(spark, folder, TotalPublisher(table_path), checkpoint, max_files_per_trigger)


def read_total(spark: SparkSession, table_path: str) -> DataFrame:
    """The published total; 0 when nothing was counted."""
    latest = published.read_latest(spark, table_path, "total bigint")
    return latest.agg(F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"))
