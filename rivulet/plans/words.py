"""Word jobs over the sentence stream: split, count, running counts, reports,
per-batch and per-partition aggregates and event-time windows.

The sentence stream redelivers failed messages and replays whole batches.
Jobs that count each message once first keep one delivery per ``msg_id``:
the earliest by ``emitted_at``, then the smallest sentence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import report_line, tokenize
from rivulet.functions.values import utc_day
from rivulet.operators.delivery import first_delivery
from rivulet.operators.phrases import add_lift, count_pairs
from rivulet.operators.running import order_bucket, running_count as add_running_count
from rivulet.operators.words import (kept_words, running_total_of_counts,
                                     split_words as split_tokens, spread, word_count as count_words)
from rivulet.operators.windows import window_counts
from rivulet.plans.sql_fragments import BLOCKED_SQL, FIRST_SENTENCES, tokens_sql
from rivulet.session import run_folder
from rivulet.sources.sinks import write_table, write_text_report
from rivulet.sources.tables import read_table
from rivulet.streaming import published


def first_sentences(spark: SparkSession, folder: str,
                    extra: tuple[str, ...] = ("batch_id", "source_task")) -> DataFrame:
    """One row per message of the sentence stream: its first delivery
    (msg_id, emitted_at, sentence and the ``extra`` columns). Jobs that need only
    the sentence pass no extras, so the scan reads three columns."""
    table = read_table(spark, folder, "sentence_stream")
    wanted = {"msg_id", "emitted_at", "sentence", *extra}
    table = table.select(*[c for c in table.columns if c in wanted])
    return first_delivery(table, "msg_id", ["emitted_at", "sentence"])


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every message with its 0-based position: (msg_id, pos, word)."""
    return split_tokens(first_sentences(spark, folder, ()), "sentence", keep=["msg_id"])


SPLIT_WORDS_SQL = f"""WITH {FIRST_SENTENCES}
SELECT msg_id, (u.pos - 1)::INT AS pos, u.word
FROM first_sentences, unnest({tokens_sql('sentence')}) WITH ORDINALITY AS u(word, pos)"""


def kept_word_counts(sentences: DataFrame) -> DataFrame:
    """(word, count) over the kept tokens of ``sentences``."""
    return count_words(kept_words(sentences, "sentence"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The count table: kept tokens per word over the distinct messages.

    This is the batch form; ``rivulet.streaming.word_counts`` keeps the same
    table in checkpointed streaming state.
    """
    return kept_word_counts(first_sentences(spark, folder, ()))


WORD_COUNT_SQL = f"""WITH {FIRST_SENTENCES},
tokens AS (SELECT unnest({tokens_sql('sentence')}) AS word FROM first_sentences)
SELECT word, count(*)::BIGINT AS count FROM tokens
WHERE word NOT IN {BLOCKED_SQL} GROUP BY word"""


def running_count(spark: SparkSession, folder: str, bucket_width: int = 1 << 14) -> DataFrame:
    """Per token, how often its word has occurred so far in (msg_id, pos) order."""
    tokens = split_tokens(first_sentences(spark, folder, ()), "sentence", keep=["msg_id"])
    return add_running_count(tokens, ["word"], ["msg_id", "pos"],
                             order_bucket("msg_id", bucket_width))


RUNNING_COUNT_SQL = f"""WITH {FIRST_SENTENCES},
tokens AS (SELECT msg_id, (u.pos - 1)::INT AS pos, u.word
           FROM first_sentences, unnest({tokens_sql('sentence')}) WITH ORDINALITY AS u(word, pos))
SELECT msg_id, pos, word,
       (row_number() OVER (PARTITION BY word ORDER BY msg_id, pos))::BIGINT AS count
FROM tokens"""


def _totals_report(spark: SparkSession, sentences: DataFrame, job: str) -> DataFrame:
    counts = running_total_of_counts(count_words(split_tokens(sentences, "sentence", pos=None)))
    out = run_folder(spark, job)
    table = write_table(counts, f"{out}/totals")
    write_text_report(table, report_line("word", "count"), f"{out}/report")
    return table


def running_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, its count over every delivery and the sum of the running counts
    a per-row counter emits for it (count * (count + 1) / 2); writes ``word / count``
    report lines at the end of the run."""
    return _totals_report(spark, read_table(spark, folder, "sentence_stream"),
                          "running_totals_report")


RUNNING_TOTALS_REPORT_SQL = f"""WITH tokens AS (
  SELECT unnest({tokens_sql('sentence')}) AS word FROM sentence_stream)
SELECT word, count(*)::BIGINT AS count, (count(*) * (count(*) + 1) / 2)::BIGINT AS running_total
FROM tokens GROUP BY word"""


def replay_safe_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The running-totals report counting each message once, however often it
    was delivered or replayed."""
    return _totals_report(spark, first_sentences(spark, folder, ()), "replay_safe_running_totals")


REPLAY_SAFE_RUNNING_TOTALS_SQL = f"""WITH {FIRST_SENTENCES},
tokens AS (SELECT unnest({tokens_sql('sentence')}) AS word FROM first_sentences)
SELECT word, count(*)::BIGINT AS count, (count(*) * (count(*) + 1) / 2)::BIGINT AS running_total
FROM tokens GROUP BY word"""


def kept_word_total(sentences: DataFrame) -> DataFrame:
    """One row: the number of kept tokens (0 when there are none)."""
    return kept_words(sentences, "sentence").agg(F.count(F.lit(1)).cast("bigint").alias("total"))


GLOBAL_STATE_SQL = f"""WITH {FIRST_SENTENCES},
tokens AS (SELECT unnest({tokens_sql('sentence')}) AS word FROM first_sentences)
SELECT count(*)::BIGINT AS total FROM tokens WHERE word NOT IN {BLOCKED_SQL}"""


def batch_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each batch on its own, each message counted once in its batch."""
    tokens = split_tokens(first_sentences(spark, folder, ("batch_id",)), "sentence",
                          keep=["batch_id"], pos=None)
    return tokens.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count"))


BATCH_AGGREGATE_SQL = f"""WITH {FIRST_SENTENCES},
tokens AS (SELECT batch_id, unnest({tokens_sql('sentence')}) AS word FROM first_sentences)
SELECT batch_id, word, count(*)::BIGINT AS count FROM tokens GROUP BY batch_id, word"""


def partition_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and tokens per batch and emitting task, each message under its
    first delivery. The task is a data column, so the result does not depend
    on how the cluster splits the work."""
    firsts = first_sentences(spark, folder)
    n_tokens = F.when(F.col("sentence").isNull(), 0).otherwise(F.size(tokenize("sentence")))
    return firsts.groupBy("batch_id", "source_task").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(n_tokens).cast("bigint").alias("tokens"))


PARTITION_AGGREGATE_SQL = f"""WITH {FIRST_SENTENCES}
SELECT batch_id, source_task, count(*)::BIGINT AS messages,
       sum(coalesce(len({tokens_sql('sentence')}), 0))::BIGINT AS tokens
FROM first_sentences GROUP BY batch_id, source_task"""


def sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept words per ten-minute window sliding every five minutes, each message
    at the time of its first delivery; late messages count in their windows."""
    tokens = kept_words(first_sentences(spark, folder, ()), "sentence", keep=["emitted_at"])
    return window_counts(tokens, "emitted_at", ["word"], "10 minutes", "5 minutes")


SLIDING_WINDOW_COUNTS_SQL = f"""WITH {FIRST_SENTENCES},
tokens AS (SELECT emitted_at, unnest({tokens_sql('sentence')}) AS word FROM first_sentences),
kept AS (SELECT * FROM tokens WHERE word NOT IN {BLOCKED_SQL}),
starts AS (SELECT word, time_bucket(INTERVAL 5 MINUTE, emitted_at::TIMESTAMP) AS s FROM kept)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, word, count(*)::BIGINT AS count
FROM (SELECT word, s AS ws FROM starts UNION ALL
      SELECT word, s - INTERVAL 5 MINUTE AS ws FROM starts)
GROUP BY ws, word"""



def hourly_top_words(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """The most frequent kept words of every UTC hour: (window_start, rank, word, count),
    ties in code-point order. Spark cuts each task's words of an hour to
    ``count`` before the shuffle, so no task sees all words of an hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("emitted_at") / 3600) * 3600)
    words = kept_words(first_sentences(spark, folder, ()), "sentence", keep=["emitted_at"])
    counts = words.groupBy(hour.alias("window_start"), "word").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("window_start").orderBy(F.desc("count"), "word")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "window_start", "rank", "word", "count")


HOURLY_TOP_WORDS_SQL = f"""WITH {FIRST_SENTENCES},
tokens AS (SELECT time_bucket(INTERVAL 1 hour, emitted_at) AS window_start,
                  unnest({tokens_sql('sentence')}) AS word FROM first_sentences),
counts AS (SELECT window_start, word, count(*) AS count FROM tokens WHERE word NOT IN {BLOCKED_SQL} GROUP BY ALL)
SELECT window_start, (row_number() OVER w)::INT AS rank, word, count FROM counts
WINDOW w AS (PARTITION BY window_start ORDER BY count DESC, word) QUALIFY rank <= 10"""


def count_words_of_day(spark: SparkSession, folder: str, output: str, day: dt.date) -> None:
    """One daily run: count the day's new messages and add them to the stored totals.

    Reads that day's rows only. The ids of its messages go to a ledger, which keeps
    redeliveries on later days from counting again. The totals are published last, as
    one version per day: a run that was cut off is repeated whole, and a
    day that is published already is left as it is.
    """
    totals, ledger = f"{output}/totals", f"{output}/counted"
    version = (day - dt.date(1970, 1, 1)).days
    if published.is_published(spark, totals, version):
        return
    latest = published.latest_version(spark, totals)
    if latest is not None and latest > version:
        raise ValueError(f"a day after {day} has been counted; run the days in order")
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    rows = read_table(spark, folder, "sentence_stream").select("msg_id", "emitted_at", "sentence").where(
        (F.col("emitted_at") >= F.lit(start)) & (F.col("emitted_at") < F.lit(start + dt.timedelta(days=1))))
    new = first_delivery(rows, "msg_id", ["emitted_at", "sentence"])
    known = published.read_latest(spark, totals, "run_day date, word string, added bigint, total bigint")
    if latest is not None:
        counted = spark.read.schema("msg_id bigint, version bigint").parquet(ledger).where(F.col("version") < version)
        # The ledger grows with the stream: it is joined in parts, never gathered for a broadcast.
        new = new.join(counted.hint("merge"), "msg_id", "left_anti")
    new.select("msg_id").write.mode("overwrite").parquet(f"{ledger}/version={version}")
    added = count_words(kept_words(new, "sentence"), count="added")
    both = added.select("word", "added", F.col("added").alias("total")).union(
        known.select("word", F.lit(0).cast("bigint"), "total"))
    published.publish(spark, totals, version, both.groupBy("word").agg(
        F.sum("added").alias("added"), F.sum("total").alias("total")).select(
        F.lit(day).alias("run_day"), "word", "added", "total"))


def daily_word_totals(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Count the sentence stream in one run per UTC day, in order, each going on from the
    totals of the one before: (run_day, word, added, total) for the day's new words.
    With the ``output`` folder of an earlier call, only later days are run."""
    out = output or run_folder(spark, "daily_word_totals")
    days = read_table(spark, folder, "sentence_stream").select(utc_day("emitted_at").alias("day")).distinct()
    for row in days.where("day is not null").orderBy("day").collect():
        count_words_of_day(spark, folder, out, row.day)
    versions = published.complete_versions(spark, f"{out}/totals")
    if not versions:
        return spark.createDataFrame([], "run_day date, word string, added bigint, total bigint")
    return spark.read.parquet(f"{out}/totals/v*/data").where("added > 0")


DAILY_WORD_TOTALS_SQL = f"""WITH {FIRST_SENTENCES},
tokens AS (SELECT emitted_at::DATE AS run_day, unnest({tokens_sql('sentence')}) AS word FROM first_sentences),
days AS (SELECT run_day, word, count(*) AS added FROM tokens WHERE word NOT IN {BLOCKED_SQL} GROUP BY ALL)
SELECT run_day, word, added, (sum(added) OVER (PARTITION BY word ORDER BY run_day))::BIGINT AS total FROM days"""


def word_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of the documents: (first_word, second_word, pairs, lift), how often two words are neighbours
    and how much more often than chance would have it."""
    docs = spread(read_table(spark, folder, "documents").select("text"))
    return add_lift(write_table(count_pairs(docs, "text"), f"{run_folder(spark, 'word_phrases')}/pairs"))


WORD_PHRASES_SQL = f"""WITH texts AS (
  SELECT list_filter(regexp_split_to_array(text, '[ \\t\\n\\x0B\\f\\r]+'), lambda w: w <> '') AS words FROM documents),
pairs AS (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM texts WHERE len(words) > 1),
counts AS (SELECT first_word, second_word, count(*) AS pairs FROM pairs
           WHERE first_word NOT IN {BLOCKED_SQL} AND second_word NOT IN {BLOCKED_SQL} GROUP BY ALL)
SELECT first_word, second_word, pairs, pairs::DOUBLE * sum(pairs) OVER ()
       / ((sum(pairs) OVER (PARTITION BY first_word))::DOUBLE * sum(pairs) OVER (PARTITION BY second_word)) AS lift
FROM counts"""
