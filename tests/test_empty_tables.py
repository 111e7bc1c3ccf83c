"""Jobs that write and read back outputs return no rows for empty input tables."""

from __future__ import annotations

import pytest

from rivulet.plans import topics
from rivulet.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("word_stream", "topic_records", "requests"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [topics.publish_messages, topics.publish_word_batches, topics.retry_failed_rows,
                                 topics.windowed_topic_counts])
def test_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
