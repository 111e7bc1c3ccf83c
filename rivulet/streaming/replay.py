"""Replay a table as a stream of fixed batches.

``write_replay`` writes consecutive replay batches (see
``rivulet.operators.sequence.replay_batches``) in groups of ``k`` batches,
one file per group in its own folder, and gives the files modification times
that rise with the group. A file stream taking one file per trigger then
delivers ``k`` consecutive replay batches per micro-batch, in batch order and
each marked by its batch id; after a restart the checkpoint resumes at the
next file, and a batch id always holds the same rows. With ``k = 1`` every
micro-batch is exactly one replay batch; a larger ``k`` bounds the number of
files and micro-batches when batches are tiny.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import session_with_defaults
from rivulet.sources import fs

# A file stream lists its log of taken files in every micro-batch and copies it in every
# compaction. With one file per micro-batch that soon costs more than the rows, so old log
# files go after a second, not ten minutes (no one else reads them), and are compacted rarely.
REPLAY_LOG_CONF = {
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1s",
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
}

_GROUP_FOLDER = re.compile(r"replay_group=(\d+)")


def write_replay(batches: DataFrame, path: str, batch: str = "batch_id",
                 batches_per_file: int = 1) -> None:
    """Write groups of ``batches_per_file`` replay batches, one file per group,
    below ``path`` with modification times rising with the group."""
    spark = batches.sparkSession
    group = F.floor(F.col(batch) / F.lit(batches_per_file)).cast("bigint")
    (batches.withColumn("replay_group", group).repartition("replay_group")
            .sortWithinPartitions(batch)
            .write.mode("overwrite").partitionBy("replay_group").parquet(path))
    start = int(time.time() * 1000) - 10_000_000
    for file in fs.files_below(spark, path):
        found = _GROUP_FOLDER.search(file)
        if found:
            fs.set_modification_time(spark, file, start + int(found.group(1)))


def read_replay(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The replayed batches as a stream, one written group per micro-batch."""
    session = session_with_defaults(spark, REPLAY_LOG_CONF)
    return (session.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(path))
