"""Stream-stream interval join: word events with word.counts records of the
same word within a time bound.

Both sides carry a watermark of ``lateness``; rows redelivered with the same
event time are dropped within it, and the join condition bounds the two
event times, so Spark drops join state once the watermarks pass the bound
instead of keeping every row. With ``lateness`` at least the largest delay
of either stream the result equals the table join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_stream
from rivulet.sources.topic_log import stream_log


def interval_join_stream(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         left_time: str, right_time: str, seconds: int,
                         lateness: str | None) -> DataFrame:
    """Inner join on key equality and ``|left_time - right_time| <= seconds``.

    ``lateness`` sets both watermarks; pass None when the inputs already carry them.
    As in the table join, both sides carry a time bucket of ``seconds`` and each
    left row meets the right rows of its own and the neighbouring buckets, so
    the join state of a hot key is looked up per bucket, not scanned whole.
    """
    l = left.withWatermark(left_time, lateness) if lateness else left
    r = right.withWatermark(right_time, lateness) if lateness else right
    micros = int(seconds) * 1_000_000
    lb = F.floor(F.unix_micros(left_time) / F.lit(micros)).cast("bigint")
    l = l.withColumn("_b", F.explode(F.array(lb - 1, lb, lb + 1)))
    r = r.withColumn("_rb", F.floor(F.unix_micros(right_time) / F.lit(micros)).cast("bigint"))
    bound = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    cond = (l[left_key] == r[right_key]) & (l["_b"] == r["_rb"]) & \
           (r[right_time] >= l[left_time] - bound) & (r[right_time] <= l[left_time] + bound)
    return l.join(r, cond, "inner").drop("_b", "_rb")


def run_word_record_join(spark: SparkSession, folder: str, output: str, checkpoint: str,
                         seconds: int = 10, lateness: str = "4 hours") -> None:
    """Join the word stream with word.counts records as two streams, appending
    matched pairs (seq, kafka_partition, kafka_offset, word, emitted_at, record_ts)."""
    words = (read_stream(spark, folder, "word_stream").filter(F.col("word").isNotNull())
             .withWatermark("emitted_at", lateness)
             .dropDuplicates(["msg_id", "emitted_at"]).select("seq", "word", "emitted_at"))
    records = (stream_log(spark, folder, ["word.counts"]).filter(F.col("record_key").isNotNull())
               .withWatermark("record_ts", lateness)
               .dropDuplicates(["kafka_partition", "kafka_offset", "record_ts"])
               .select("kafka_partition", "kafka_offset", "record_key", "record_ts"))
    joined = interval_join_stream(words, records, "word", "record_key", "emitted_at", "record_ts",
                                  seconds, None)
    query = (joined.select("seq", "kafka_partition", "kafka_offset", "word", "emitted_at", "record_ts")
             .writeStream.format("parquet").outputMode("append")
             .option("path", output).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
