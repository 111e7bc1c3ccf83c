"""Rows picked by id without a shuffle of the others."""

from __future__ import annotations

import pytest

from rivulet.llm import membership


@pytest.mark.parametrize("bits", [1 << 26, 128])
def test_rows_are_split_exactly(spark, monkeypatch, bits):
    """Also with so few bits that most of them are set."""
    monkeypatch.setattr(membership, "BITS", bits)
    rows = spark.range(-500, 500).selectExpr("id as `a.id`", "'x' as _bits_of").union(spark.sql("select null, 'y' union all select 3, 'z'"))
    ids = spark.range(-1000, 1000, 7).selectExpr("id as other")
    wanted = {i for i in range(-1000, 1000, 7)}
    left = [r[0] for r in membership.without_ids(rows, "a.id", ids).collect()]
    assert sorted(map(str, left)) == sorted(map(str, [*(i for i in [*range(-500, 500), 3] if i not in wanted), None]))
    likely = {r[0] for r in membership.with_ids(rows, "a.id", ids).collect()}
    assert likely >= {i for i in range(-500, 500) if i in wanted}
    assert bits == 128 or len(likely) < 160
    assert membership.without_ids(rows, "a.id", ids.limit(0)).count() == 1002


def test_only_possible_members_are_shuffled(spark, tmp_path):
    spark.range(1000).selectExpr("id", "repeat('t', 100) as text").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    plan = membership.with_ids(rows, "id", spark.range(5).toDF("i"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
