"""A change feed and the current state, published while the change log streams.

Each micro-batch applies the transaction batches that are whole. A batch counts as
whole once a later one has arrived; until then its rows wait in a table of their own.
The feed gets the changed keys of every batch, and the state table their new values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.change_feed import change_feed
from rivulet.sources.schemas import SCHEMAS
from rivulet.sources.tables import read_stream
from rivulet.streaming import keyed_table

KEYS = ["key_a", "key_b"]
STATE = "key_a string, key_b string, value bigint"
FEED = "batch_id bigint, key_a string, key_b string, old_value bigint, new_value bigint"
POSITION = ["batch_id", "op_seq"]


class ChangeFeedWriter:
    """``foreachBatch`` function that keeps the feed and the state below ``path``.

    A micro-batch has an even version. The odd one after it is for what still
    waits when the log has ended.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, ops: DataFrame, batch_id: int) -> None:
        self._apply(ops, 2 * batch_id, ended=False)

    def finish(self, spark: SparkSession) -> None:
        """Apply the last transaction batch, when no more rows of it will come."""
        meta = keyed_table.read_meta(spark, f"{self.path}/state")
        if meta and meta["version"] % 2 == 0:
            self._apply(spark.createDataFrame([], SCHEMAS["state_ops"]), meta["version"] + 1, ended=True)

    def _apply(self, ops: DataFrame, version: int, ended: bool) -> None:
        spark, state = ops.sparkSession, f"{self.path}/state"
        meta = keyed_table.read_meta(spark, state)
        if meta and meta["version"] >= version:
            return
        rows = ops.dropDuplicates(POSITION)
        if meta:
            waiting = spark.read.schema(SCHEMAS["state_ops"]).parquet(f"{self.path}/waiting/run={meta['version']}")
            rows = rows.unionByName(waiting).dropDuplicates(POSITION)
            self._refuse_late(rows, meta)
            rows = rows.where(F.col("batch_id") > meta["applied"])
        newest = rows.agg(F.max("batch_id")).first()[0]
        before = meta["applied"] if meta else -(1 << 63)
        applied = before if newest is None else newest if ended else max(before, newest - 1)
        rows.where(F.col("batch_id") > applied).write.mode("overwrite").parquet(f"{self.path}/waiting/run={version}")
        whole = rows.where(F.col("batch_id") <= applied)
        whole.select(*POSITION).write.mode("overwrite").parquet(f"{self.path}/applied/run={version}")
        touched = whole.select(F.struct(*KEYS).alias("key")).distinct()
        base = keyed_table.read_values(spark, state, STATE).withColumn("key", F.struct(*KEYS)).join(
            touched, "key", "left_semi")
        folder = f"{self.path}/feed/run={version}"
        change_feed(whole, KEYS, base if meta else None).write.mode("overwrite").parquet(folder)
        changes = spark.read.schema(FEED).parquet(folder).groupBy(*KEYS).agg(
            F.max_by("new_value", "batch_id").alias("value"))
        keyed_table.change_values(spark, state, STATE, version, changes, KEYS, {"applied": applied})

    def _refuse_late(self, rows: DataFrame, meta: dict) -> None:
        """Rows of applied batches must be repetitions: a new one would change values that are already published."""
        late = rows.where(F.col("batch_id") <= meta["applied"]).select(*POSITION)
        if late.isEmpty():
            return
        known = rows.sparkSession.read.schema("batch_id bigint, op_seq int, run bigint").parquet(
            f"{self.path}/applied").where(F.col("run") <= meta["version"])
        missed = late.join(known, POSITION, "left_anti").first()
        if missed:
            raise ValueError(f"operation {tuple(missed)} arrived after its batch was applied; feed the log in batch order")


def run_change_feed(spark: SparkSession, folder: str, path: str, checkpoint: str, ended: bool = True,
                    max_files_per_trigger: int | None = None) -> None:
    """Stream the change log of ``folder`` into the feed and state below ``path``."""
    writer = ChangeFeedWriter(path)
    stream = read_stream(spark, folder, "state_ops", max_files_per_trigger)
    stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    if ended:
        writer.finish(spark)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """All changes up to the published state."""
    version = keyed_table.read_meta(spark, f"{path}/state").get("version")
    if version is None:
        return spark.createDataFrame([], FEED)
    return spark.read.schema(f"{FEED}, run bigint").parquet(f"{path}/feed").where(F.col("run") <= version).drop("run")


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return keyed_table.read_values(spark, f"{path}/state", STATE)
