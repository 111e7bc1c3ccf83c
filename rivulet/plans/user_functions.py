"""Jobs that run user code: a word-splitting table function, the sensitive-word
filter, a sentence-to-words flat map, a per-word counter with its own state,
a counting combiner, a keep-first reducer and an aggregator that raises word alerts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.python_text import split_text
from rivulet.functions.text import BLOCKED_WORDS
from rivulet.operators.delivery import distinct_copies
from rivulet.operators.user_functions import (Combiner, OrderedReducer, aggregate_sorted,
                                              combine_by_key, flat_map, prepared_filter, reduce_in_order,
                                              table_function)
from rivulet.plans.sql_fragments import BLOCKED_SQL, FIRST_SENTENCES, tokens_sql
from rivulet.plans.words import first_sentences
from rivulet.sources.tables import read_table


class SplitWords:
    """Table function: (pos, word) for every token of a sentence."""

    def eval(self, sentence):
        for pos, word in enumerate(split_text(sentence)):
            yield pos, word


def user_table_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of each message's first delivery followed by (pos, word) per token.

    A sentence is repeated for each of its tokens. Long ones come first, so that Parquet and other
    columnar formats have them in their dictionaries instead of writing each repetition.
    """
    sentences = first_sentences(spark, folder).sortWithinPartitions(F.length("sentence").desc())
    return table_function(sentences, SplitWords, "pos: int, word: string",
                          "sentence")


USER_TABLE_FUNCTION_SQL = f"""WITH {FIRST_SENTENCES}
SELECT msg_id, batch_id, source_task, emitted_at, sentence, (u.p - 1)::INT AS pos, u.w AS word
FROM first_sentences, unnest({tokens_sql('sentence')}) WITH ORDINALITY AS u(w, p)"""


def load_blocklist() -> frozenset:
    """The sensitive-word list, loaded once per task."""
    return frozenset(BLOCKED_WORDS)


def keep_unblocked(blocked: frozenset, words: pd.Series) -> pd.Series:
    """True unless the word is exactly a blocked word; null words pass."""
    return ~words.isin(blocked)


def user_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every word stream row whose word is not exactly a blocked word, unchanged."""
    return prepared_filter(read_table(spark, folder, "word_stream"), "word", load_blocklist,
                           keep_unblocked)


USER_FILTER_SQL = f"""SELECT * FROM word_stream WHERE word IS NULL OR word NOT IN {BLOCKED_SQL}"""


def sentence_words(row):
    """Flat map: one (word,) per token of the row's sentence."""
    return [(w,) for w in split_text(row.sentence)]


def user_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered sentence mapped to its bare words, one row per token."""
    return flat_map(read_table(spark, folder, "sentence_stream"), sentence_words, "word string",
                    ["sentence"])


USER_FLAT_MAP_SQL = f"""SELECT unnest({tokens_sql('sentence')}) AS word FROM sentence_stream"""


# Counting combiner: each row is 1, partial counts add up, nothing counts 0.
ROW_COUNTER = Combiner(init=lambda batch: pd.Series(1, index=batch.index, dtype="int64"),
                       combine=lambda values: values.sum(), zero=0, value_type="bigint")


def user_combiner_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Count per word with a user combiner, each message once."""
    words = distinct_copies(read_table(spark, folder, "word_stream"), "msg_id") \
        .filter(F.col("word").isNotNull()).select("word")
    return combine_by_key(words, ["word"], ROW_COUNTER, "count")


USER_COMBINER_AGGREGATE_SQL = """WITH w AS (SELECT DISTINCT ON (msg_id) * FROM word_stream WHERE word IS NOT NULL)
SELECT word, count(*)::BIGINT AS count FROM w GROUP BY word"""


def _keep_first_step(state, row):
    if state is None:
        return {"first_seq": row.seq, "first_msg_id": row.msg_id, "rows": 1}
    return {**state, "rows": state["rows"] + 1}


def _keep_first_merge(earlier, later):
    return {**earlier, "rows": earlier["rows"] + later["rows"]}


# Keep-first reducer: the first row seen wins; rows counts every row folded.
KEEP_FIRST = OrderedReducer(step=_keep_first_step, merge=_keep_first_merge,
                            state_schema="first_seq bigint, first_msg_id string, rows bigint")


def user_reducer_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, the word stream folded in seq order by the keep-first reducer:
    first seq, its message and the number of rows, repeats included."""
    words = read_table(spark, folder, "word_stream").filter(F.col("word").isNotNull()) \
        .select("word", "seq", "msg_id")
    return reduce_in_order(words, "word", "seq", KEEP_FIRST)


USER_REDUCER_AGGREGATE_SQL = """SELECT word, min(seq) AS first_seq, arg_min(msg_id, seq) AS first_msg_id,
       count(*)::BIGINT AS rows FROM word_stream WHERE word IS NOT NULL GROUP BY word"""


ALERT_PAUSE = pd.Timedelta(hours=1)


def word_alerts(word: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """An alert for a word's first row, and for each one an hour or more after the last alert's.
    Every alert tells how many rows it kept silent."""
    alert, suppressed = None, 0
    for emitted_at, _, msg_id in rows:
        if alert is None or emitted_at - alert[0] >= ALERT_PAUSE:
            if alert:
                yield word, *alert, suppressed
            alert, suppressed = (emitted_at, msg_id), 0
        else:
            suppressed += 1
    yield word, *alert, suppressed


def user_general_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Word alerts, at most one per word and hour, by a user aggregator that reads each
    word's messages in order: (word, alerted_at, msg_id, suppressed)."""
    words = distinct_copies(read_table(spark, folder, "word_stream"), "msg_id").filter(F.col("word").isNotNull())
    return aggregate_sorted(words.select("word", "emitted_at", "seq", "msg_id"), "word", ["emitted_at", "seq", "msg_id"],
                            word_alerts, "word string, alerted_at timestamp, msg_id string, suppressed bigint")


# Each alert leads to the next one, so the rows are followed like a chain.
USER_GENERAL_AGGREGATE_SQL = """WITH RECURSIVE words AS (
  SELECT word, emitted_at, msg_id, row_number() OVER (PARTITION BY word ORDER BY emitted_at, seq, msg_id) AS n
  FROM (SELECT DISTINCT ON (msg_id) * FROM word_stream WHERE word IS NOT NULL)),
following AS (SELECT w.*, (SELECT min(o.n) FROM words o WHERE o.word = w.word AND o.emitted_at >= w.emitted_at + INTERVAL 1 hour) AS next
              FROM words w),
alerts AS (SELECT * FROM following WHERE n = 1
           UNION ALL SELECT f.* FROM alerts a JOIN following f ON f.word = a.word AND f.n = a.next),
sizes AS (SELECT word, count(*) AS rows FROM words GROUP BY word)
SELECT word, emitted_at AS alerted_at, msg_id, coalesce(next, rows + 1) - n - 1 AS suppressed FROM alerts JOIN sizes USING (word)"""
