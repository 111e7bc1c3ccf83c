"""Largest inner products against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import ball_tree
from rivulet.llm.ball_tree import BallTree, largest_inner_products

SCHEMA = "vec_id long, embedding array<float>, score double"


def brute_force(rows: list[tuple], every: int, count: int = 5) -> set[tuple]:
    steps = {i: [int(np.floor(256 * float(np.float32(c)))) for c in v] for i, v in rows}
    found = set()
    for q in (i for i in steps if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)
        found |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:count], 1)}
    return found


@pytest.mark.parametrize("shard", [50_000, 90])
def test_matches_brute_force(spark, monkeypatch, shard):
    """One shard, and several in two waves; a third of the vectors are equal, and many scores tie."""
    monkeypatch.setattr(ball_tree, "SHARD", shard)
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=6).round(1).tolist()) for i in range(600)]
    rows += [(600 + i, [0.5] * 6) for i in range(300)] + [(1000, [0.0] * 6), (1010, [1.0, 2.0]), (-10, [-3.0] * 6)]
    odd = [(2000, None), (2010, [float("nan")] * 6), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2030, [float("inf")] * 6), (None, [9.0] * 6)]
    table = spark.createDataFrame([(*r, None) for r in [*rows, *odd, rows[10], rows[11]]], SCHEMA)
    found = largest_inner_products(table, F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(rows, 10)


def test_few_candidates_large_components_and_empty_tables(spark):
    rows = [(0, [3e6, 1.0], None), (1, [2e6, -5.5], None), (2, [2e6, -5.5], None)]
    found = largest_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert {tuple(r) for r in found} == {t for t in brute_force([r[:2] for r in rows], 1) if t[0] == 0}
    assert largest_inner_products(spark.createDataFrame(rows[:1], SCHEMA), F.col("id") == 0).collect() == []
    assert largest_inner_products(spark.createDataFrame([], SCHEMA), F.col("id") == 0).collect() == []


def test_branches_are_cut_without_losing_rows():
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(40, 16)) * 300
    rows = (np.repeat(centres, 200, axis=0) + draw.normal(size=(8000, 16)) * 10).astype("i8")
    tree = BallTree.from_bytes(BallTree.build(np.arange(8000), rows).to_bytes())
    queries = rows[::100]
    scores = queries @ rows.T
    floor = np.sort(scores, axis=1)[:, -5].astype(float)
    bounds = tree.leaf_bounds(queries, floor)
    assert (bounds > -np.inf).mean() < 0.3
    found = tree.search(np.full(len(queries), -1), queries, np.full(len(queries), -np.inf), 5)
    assert (np.sort(found.score.to_numpy().reshape(-1, 5)) == np.sort(scores, axis=1)[:, -5:]).all()
