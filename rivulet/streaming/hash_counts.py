"""Keep a stream's word counts in a hash of the key-value store.

Each micro-batch writes the new totals of the words that it changed, under its
batch id, so a batch that Spark runs again replaces itself. The hash is the
stored one with every counted word's latest total in place of its old value.
The ids of counted messages stay in the checkpoint, as a redelivery may come
at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.values import count_as_text
from rivulet.operators.lookups import upsert
from rivulet.sources import fs
from rivulet.sources.tables import read_stream

_TOTALS = "field string, value string, batch_id bigint"


def run_hash_counts(spark: SparkSession, folder: str, output: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Count the word stream's messages, everything available, and stop. Run again
    with the same ``output`` folder to continue where it stopped."""
    totals = f"{output}/totals"
    fs.make_dirs(spark, totals)

    def write(counts: DataFrame, batch_id: int) -> None:
        counts.select(F.col("word").alias("field"), count_as_text("count").alias("value")) \
              .write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")

    words = read_stream(spark, folder, "word_stream", max_files_per_trigger)
    counts = (words.filter(F.col("word").isNotNull()).select("msg_id", "word")
                   .dropDuplicates(["msg_id"]).groupBy("word").count())
    query = (counts.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{output}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_hash(spark: SparkSession, output: str, stored: DataFrame) -> DataFrame:
    """``stored`` (field, value) with the latest total of every counted word."""
    totals = spark.read.schema(_TOTALS).parquet(f"{output}/totals")
    latest = totals.groupBy("field").agg(F.max_by("value", "batch_id").alias("value"))
    return upsert(stored, latest, ["field"])
