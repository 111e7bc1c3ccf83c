"""Apply the keyed-state change log as it streams, once per transaction batch.

Each micro-batch of ``state_ops`` rows is applied on top of the published
state: transaction batches up to the last applied one are skipped (a replayed
batch leaves the state unchanged), the rest apply in batch_id then op_seq
order (``rivulet.operators.keyed_state.apply_change_log``), and the new state
is published as the version of that micro-batch together with the last
applied transaction batch. Readers see the newest complete version while
the stream runs. A transaction batch is expected to arrive whole within one
micro-batch, as when each file of the log holds whole batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.keyed_state import apply_change_log
from rivulet.sources.tables import read_stream
from rivulet.streaming import published

STATE_SCHEMA = "key_a string, key_b string, value bigint"
KEYS = ["key_a", "key_b"]
APPLIED = "batch_id bigint, op_seq int, run bigint"


class ChangeLogApplier:
    """``foreachBatch`` function: apply new transaction batches and publish."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, ops: DataFrame, batch_id: int) -> None:
        spark = ops.sparkSession
        if published.is_published(spark, self.path, batch_id):
            return
        meta = published.read_meta(spark, self.path) or {}
        at = F.struct(F.col("batch_id").cast("bigint"), F.col("op_seq").cast("bigint"))
        fresh, keys_path = ops, f"{self.path}-applied"
        if "applied_batch" in meta:
            last = F.struct(F.lit(meta["applied_batch"]).cast("bigint"), F.lit(meta["applied_seq"]).cast("bigint"))
            fresh = ops.filter(at > last)
            applied = spark.read.schema(APPLIED).parquet(keys_path).filter(F.col("run") < batch_id)
            missed = ops.filter(at <= last).join(applied, ["batch_id", "op_seq"], "left_anti")
            if not missed.isEmpty():
                raise ValueError(f"operation {missed.select('batch_id', 'op_seq').first()} arrived after "
                                 "later ones were applied; feed the change log in batch order")
        newest = fresh.agg(F.max(at)).first()[0]
        if newest is None:
            return
        fresh.select(F.col("batch_id").cast("bigint"), F.col("op_seq").cast("int")).distinct() \
            .write.mode("overwrite").parquet(f"{keys_path}/run={batch_id}")
        current = published.read_latest(spark, self.path, STATE_SCHEMA)
        state = apply_change_log(fresh, KEYS, base=current)
        published.publish(spark, self.path, batch_id, state, {
            "applied_batch": int(newest[0]), "applied_seq": int(newest[1])})


def run_change_log(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Stream ``state_ops`` from ``folder`` into the state table at ``table_path``."""
    stream = read_stream(spark, folder, "state_ops", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(ChangeLogApplier(table_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_state(spark: SparkSession, table_path: str) -> DataFrame:
    return published.read_latest(spark, table_path, STATE_SCHEMA)
