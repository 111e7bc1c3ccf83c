"""A user function keyed by word that keeps its own counter between rows.

A first stream deduplicates messages by ``msg_id`` in the state store and writes
the words as files of ascending seq ranges. A second one reads a bounded number
of these at a time, in that order, and groups them by word; for each word the
function adds one per row in seq order and emits the counter as text. The
counter is the group's state in the checkpointed state store, so it survives a
stop and restart. A group holds at most one micro-batch of rows, so a frequent
word needs no more memory as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.session import run_folder, ship_code
from rivulet.sources import fs
from rivulet.sources.sinks import write_table
from rivulet.sources.tables import read_stream

ROWS_PER_FILE = 1_000_000
BYTES_PER_TRIGGER = 16_000_000      # or one file; a row has eight bytes at least, as files aren't compressed
OUTPUT = "seq bigint, word string, count string"


def count_rows(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit (seq, word, count as text) with the counter after each row."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    start, last = state.get if state.exists else (0, None)
    if last is not None and rows["seq"].iloc[0] < last:
        raise ValueError(f"seq {rows['seq'].iloc[0]} of {key[0]!r} arrived after seq {last}; feed the stream in seq order")
    counts = start + np.arange(1, len(rows) + 1, dtype=np.int64)
    state.update((int(counts[-1]), int(rows["seq"].iloc[-1])))
    yield pd.DataFrame({"seq": rows["seq"].to_numpy(), "word": key[0],
                        "count": counts.astype(str)})


def write_ranges(spark: SparkSession, folder: str, ranges: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Write the new words of ``word_stream`` (each msg_id once, null words skipped)
    below ``ranges``, with modification times that rise with ``seq``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        words = write_table(batch, run_folder(spark, "words"))
        count, path = words.count(), f"{ranges}/{batch_id}"
        if not count:
            return
        # A batch that is run again after a stop has the same rows.
        if not fs.exists(spark, f"{path}/_SUCCESS"):
            (words.repartitionByRange(-(-count // ROWS_PER_FILE), "seq")
                  .write.mode("append").option("compression", "none").parquet(path))
        for i, file in enumerate(sorted(fs.files_below(spark, path))):
            fs.set_modification_time(spark, file, (batch_id + 1) * 1_000_000 + i)

    words = (read_stream(spark, folder, "word_stream", max_files_per_trigger)
             .dropDuplicates(["msg_id"]).filter(F.col("word").isNotNull()).select("seq", "word"))
    query = (words.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def counted_words(words: DataFrame) -> DataFrame:
    """The per-word counter over a stream of (seq, word)."""
    ship_code(words.sparkSession)
    return words.groupBy("word").applyInPandasWithState(
        count_rows, OUTPUT, "count bigint, last_seq bigint", "append", GroupStateTimeout.NoTimeout)


def run_counter(spark: SparkSession, folder: str, output_path: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Stream ``word_stream`` from ``folder`` through the counter into Parquet files.

    All files present are counted in ``seq`` order. Files that arrive for a later
    run, or with ``max_files_per_trigger`` for a later micro-batch, have to follow in
    that order; a word whose ``seq`` falls stops the stream with an error.
    """
    if fs.exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{checkpoint} is from a version that counted in one stream; start with new folders")
    ranges = f"{checkpoint}/ranges"
    fs.make_dirs(spark, ranges)
    write_ranges(spark, folder, ranges, f"{checkpoint}/words", max_files_per_trigger)
    stream = (spark.readStream.schema("seq bigint, word string").option("recursiveFileLookup", "true")
              .option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER)).parquet(ranges))
    query = (counted_words(stream).writeStream.format("parquet").outputMode("append")
             .option("path", output_path).option("checkpointLocation", f"{checkpoint}/counts")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_output(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(OUTPUT).parquet(output_path)
