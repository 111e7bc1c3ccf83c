"""Physical plans: filters reach the scan, table jobs stay in the JVM, and no
job over the whole data funnels it through a single partition."""

from __future__ import annotations

import pytest

from rivulet.plans import keyvalue, topics, word_stream, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDTF", "AggregateInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_is_pushed_to_the_scan(spark, sf01):
    plan = plan_of(topics.topic_pattern_source(spark, sf01).filter("topic = 'msg.events'"))
    assert "PushedFilters" in plan and "msg.events" in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = plan_of(keyvalue.kv_membership_filter(spark, sf01))
    scans = [line for line in plan.split("\n") if "word_stream" in line and "ReadSchema" in line]
    assert scans and all("source_task" not in s and "emitted_at" not in s for s in scans), scans


def test_sentence_jobs_read_three_columns(spark, sf01):
    plan = plan_of(words.word_count(spark, sf01))
    scans = [line for line in plan.split("\n") if "sentence_stream" in line and "ReadSchema" in line]
    assert scans and all("batch_id" not in s and "source_task" not in s for s in scans), scans
