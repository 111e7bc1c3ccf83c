"""Answer word requests from the live counts, as these stood when a request arrived.

1. The count stream writes, per micro-batch, how the number of each kept word
   changed at which emit time (a message counts at its earliest delivery).
   Every batch also carries a clock: the latest emit time seen so far.
2. A second stream groups these changes and the requests' words by word. A
   request waits in the state of each of its words until the clock is
   ``LATENESS`` past its arrival, so that late messages are in. Then an
   event-time timer answers it from the word's count at that time.

A change later than ``LATENESS`` still counts, for all requests answered after it.
The state of a word holds its total, the changes of the last few hours and the
waiting requests. Both streams stop when everything is read, and continue from
their checkpoints when they are run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.functions.text import tokenize
from rivulet.operators.words import drop_blocked
from rivulet.session import ship_code
from rivulet.sources import fs
from rivulet.sources.tables import read_stream, read_table
from rivulet.streaming.word_counts import delivery_deltas, run_deliveries

LATENESS = 3 * 3600         # seconds that a message may come late
CHANGES = "word string, at bigint, change bigint, clock timestamp"
ANSWERS = "request_id bigint, word string, count bigint"


class ChangeWriter:
    """``foreachBatch`` function writing one micro-batch's changes and its clock once."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, touched: DataFrame, batch_id: int) -> None:
        spark, target = touched.sparkSession, f"{self.path}/batch_id={batch_id}"
        if fs.exists(spark, f"{target}/_SUCCESS"):
            return
        clock = touched.agg(F.max(F.array_max("deliveries")["ts"]).alias("clock"))
        if batch_id:
            before = spark.read.schema(CHANGES).parquet(f"{self.path}/batch_id={batch_id - 1}")
            clock = clock.union(before.select("clock")).agg(F.max("clock").alias("clock"))
        latest = clock.first()["clock"]
        tokens = drop_blocked(delivery_deltas(touched).select(
            "delta", F.unix_micros("emitted_at").alias("at"), F.explode(tokenize("sentence")).alias("word")))
        changes = tokens.groupBy("word", "at").agg(F.sum("delta").alias("change")).where("change <> 0")
        tick = spark.range(1).select(F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("at"),
                                     F.lit(0).cast("bigint").alias("change"))
        changes.union(tick).withColumn("clock", F.lit(latest).cast("timestamp")).write.mode("overwrite").parquet(target)


def end_counts(spark: SparkSession, changes: str) -> None:
    """Declare the count stream complete: its clock moves past every request, so none waits any longer."""
    spark.sql("SELECT CAST(NULL AS STRING) word, 0L at, 0L change, TIMESTAMP '2200-01-01' clock") \
         .write.mode("overwrite").parquet(f"{changes}/ended")


def _columns(data: bytes | None, count: int) -> np.ndarray:
    return np.frombuffer(data or b"", dtype="i8").reshape(count, -1)


def _picked(batch: pd.DataFrame, rows: np.ndarray, *names: str) -> np.ndarray:
    """The named columns of some rows. Most words have a few rows only, for which selecting in
    pandas would take longer than all else that is done with them."""
    return np.array([batch[name].to_numpy()[rows].astype("i8") for name in names])


def answer_word(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a word's changes and requests, and answer those requests that the watermark has passed."""
    total, changes, waiting = state.get if state.exists else (0, None, None)
    changes, waiting = [_columns(changes, 2)], [_columns(waiting, 2)]
    if not state.hasTimedOut:
        for batch in batches:
            asked = batch["request_id"].notna().to_numpy()
            changes.append(_picked(batch, ~asked, "at", "change"))
            waiting.append(_picked(batch, asked, "at", "request_id"))
    changes, waiting = np.concatenate(changes, axis=1), np.concatenate(waiting, axis=1)
    passed = 1000 * state.getCurrentWatermarkMs()
    changes = changes[:, np.argsort(changes[0], kind="stable")]
    due = waiting[0] <= passed
    if due.any():
        counts = total + np.concatenate([[0], np.cumsum(changes[1])])
        yield pd.DataFrame({"request_id": waiting[1, due], "word": key[0],
                            "count": counts[np.searchsorted(changes[0], waiting[0, due], side="right")]})
    waiting, settled = waiting[:, ~due], changes[0] <= passed
    total += int(changes[1, settled].sum())
    state.update((total, changes[:, ~settled].tobytes(), waiting.tobytes()))
    if waiting.size:
        state.setTimeoutTimestamp(int(waiting[0].min()) // 1000 + 1)


def request_words(requests: DataFrame) -> DataFrame:
    """(word, at, request_id): one row per token of each call of the function ``words``."""
    return requests.where("function_name = 'words'").select(
        F.explode(tokenize("args")).alias("word"), F.unix_micros("received_at").alias("at"), "request_id")


def run_answers(spark: SparkSession, folder: str, changes: str, answers: str, checkpoint: str) -> None:
    """Answer the requests in ``folder`` from the ``changes`` that the count stream wrote."""
    ship_code(spark)
    counted = (spark.readStream.schema(CHANGES).option("recursiveFileLookup", "true").parquet(changes)
               .withWatermark("clock", f"{LATENESS} seconds"))
    # Requests don't move the clock, and are never late.
    asked = request_words(read_stream(spark, folder, "requests")).select(
        "word", "at", F.lit(None).cast("bigint").alias("change"), F.lit("2250-01-01").cast("timestamp").alias("clock"), "request_id")
    both = counted.withColumn("request_id", F.lit(None).cast("bigint")).unionByName(asked)
    query = (both.groupBy("word").applyInPandasWithState(
                 answer_word, ANSWERS, "total bigint, changes binary, waiting binary", "append", GroupStateTimeout.EventTimeTimeout)
             .writeStream.format("parquet").outputMode("append").option("path", answers)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_request_answers(spark: SparkSession, folder: str, output: str, ended: bool = False,
                        max_files_per_trigger: int | None = None) -> None:
    """Count the sentences and answer the requests that ``folder`` holds by now, then stop.

    Run again with the same ``output`` to go on. With ``ended`` no more sentences are
    expected, and the last hours' requests are answered as well.
    """
    changes = f"{output}/changes"
    fs.make_dirs(spark, changes)
    run_deliveries(spark, folder, ChangeWriter(changes), f"{output}/count-checkpoint", max_files_per_trigger)
    if ended:
        end_counts(spark, changes)
    run_answers(spark, folder, changes, f"{output}/answers", f"{output}/answer-checkpoint")


def read_answers(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """(request_id, sum) of every request answered so far, those without words included."""
    found = spark.read.schema(ANSWERS).parquet(f"{output}/answers").groupBy("request_id").agg(
        F.count("*").alias("answered"), F.sum("count").alias("sum"))
    calls = read_table(spark, folder, "requests").where("function_name = 'words'").select(
        "request_id", F.coalesce(F.size(tokenize("args")), F.lit(0)).alias("words"))
    joined = calls.join(found, "request_id", "left").where(F.coalesce("answered", F.lit(0)) == F.greatest("words", F.lit(0)))
    return joined.select("request_id", F.coalesce("sum", F.lit(0)).alias("sum"))
