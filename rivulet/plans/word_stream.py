"""Jobs over the word stream: redelivery clean-up, tumbling-window counts and
approximate distinct counts and frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.values import utc_day
from rivulet.operators.delivery import distinct_copies, first_delivery
from rivulet.operators.sketches import (approx_distinct, count_min_sketch, sketch_estimates,
                                        sketch_shape)
from rivulet.operators.windows import window_counts
from rivulet.sources.tables import read_table


def _words(spark, folder):
    return read_table(spark, folder, "word_stream")


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per msg_id: the delivery with the smallest seq, then the earliest emitted_at."""
    return first_delivery(_words(spark, folder), "msg_id", ["seq", "emitted_at"])


DEDUPE_BY_KEY_SQL = """SELECT seq, msg_id, word, emitted_at, source_task FROM word_stream
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY seq, emitted_at, word NULLS LAST, source_task) = 1"""


def tumbling_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, messages counted once in five-minute event-time windows; late rows
    count in the window of their own time."""
    words = distinct_copies(_words(spark, folder), "msg_id").filter(F.col("word").isNotNull())
    return window_counts(words, "emitted_at", ["word"], "5 minutes")


TUMBLING_WINDOW_COUNTS_SQL = """WITH w AS (SELECT DISTINCT ON (msg_id) * FROM word_stream WHERE word IS NOT NULL)
SELECT time_bucket(INTERVAL 5 MINUTE, emitted_at::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, emitted_at::TIMESTAMP) + INTERVAL 5 MINUTE AS window_end,
       word, count(*)::BIGINT AS count FROM w GROUP BY ALL"""


DISTINCT_RELATIVE_ERROR = 0.02


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: an estimate of the distinct non-null words, within 2%."""
    words = _words(spark, folder).filter(F.col("word").isNotNull()) \
        .withColumn("day", utc_day("emitted_at"))
    return approx_distinct(words, ["day"], "word", DISTINCT_RELATIVE_ERROR, "distinct_words")


EXACT_DISTINCT_WORDS_SQL = """SELECT CAST(emitted_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT word)::BIGINT AS distinct_words
FROM word_stream WHERE word IS NOT NULL GROUP BY ALL"""


COUNT_EPSILON = 0.001


def approx_word_counts(spark: SparkSession, folder: str, epsilon: float = COUNT_EPSILON) -> DataFrame:
    """Per distinct word: a count-min estimate of its count over distinct messages,
    never below the true count and above it by at most ``epsilon`` of all rows."""
    words = distinct_copies(_words(spark, folder), "msg_id").filter(F.col("word").isNotNull()) \
        .select("word")
    depth, width = sketch_shape(epsilon)
    sketch = count_min_sketch(words, "word", depth, width)
    keys = words.select("word").distinct()
    return sketch_estimates(keys, sketch, "word", depth, width, "est")


EXACT_WORD_COUNTS_SQL = """WITH w AS (SELECT DISTINCT ON (msg_id) * FROM word_stream WHERE word IS NOT NULL)
SELECT word, count(*)::BIGINT AS count FROM w GROUP BY word"""
