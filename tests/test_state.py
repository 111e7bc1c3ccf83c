"""Keyed state: the demo steps, and the change-log fold against a brute-force
replay in plain Python on the odd copy of the log."""

from __future__ import annotations

import os

import pandas as pd
from rivulet.streaming.state_log import ChangeLogApplier, read_state

KEYS = ["key_a", "key_b"]
SCHEMA = "batch_id long, op_seq int, op string, key_a string, key_b string, value long"


def as_dict(df):
    return {(r.key_a, r.key_b): r.value for r in df.collect()}


def replay(ops: pd.DataFrame) -> dict:
    state = {}
    ops = ops.drop_duplicates(["batch_id", "op_seq"]).sort_values(["batch_id", "op_seq"])
    for r in ops.itertuples(index=False):
        key = (r.key_a, None if pd.isna(r.key_b) else r.key_b)
        value = None if pd.isna(r.value) else int(r.value)
        if r.op == "put":
            if value is None:
                state.pop(key, None)
            else:
                state[key] = value
        elif r.op == "add" and value is not None:
            state[key] = state.get(key, 0) + value
        elif r.op == "remove":
            state.pop(key, None)
    return state


def test_streamed_batches_apply_once(spark, odd, tmp_path):
    ops = spark.read.parquet(os.path.join(odd, "state_ops.parquet"))
    expected = replay(ops.toPandas())
    path = str(tmp_path / "state")
    applier = ChangeLogApplier(path)
    cut = 40
    first = ops.filter(ops.batch_id < cut)
    second = ops.filter(ops.batch_id >= cut)
    applier(first, 0)
    applier(first, 0)            # the same micro-batch again: skipped
    applier(first, 1)            # the same transaction batches in a new micro-batch: skipped
    applier(second, 2)
    assert as_dict(read_state(spark, path)) == expected
