"""Stream-backed jobs: the published word-count table, the word query service
answering requests from it, the global kept-word total, the keyed state
applied from its change log and the per-word counter function.

Each job runs its Structured Streaming query over everything available in
the data folder, with its checkpoint and published tables under ``output``,
and returns the published result. With the ``output`` folder of an earlier run
it continues there and reads only files that are new; without one it starts
afresh in a new run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.requests import word_query_answers
from rivulet.plans.state import state_lookup_answers
from rivulet.session import run_folder
from rivulet.sources.sinks import write_table
from rivulet.sources.tables import read_table
from rivulet.streaming import archive, change_log_feed, counter, request_answers, state_log, word_counts


def word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The count table (word, count) maintained by the checkpointed count stream."""
    out = output or run_folder(spark, "word_count")
    word_counts.run_word_counts(spark, folder, f"{out}/counts", f"{out}/checkpoint")
    return word_counts.read_counts(spark, f"{out}/counts")


def word_query_service(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Count the sentence stream into the published count table, then answer every
    ``words`` request with the summed counts of its words; answers are written
    as a table, one row per request."""
    out = output or run_folder(spark, "word_query_service")
    word_counts.run_word_counts(spark, folder, f"{out}/counts", f"{out}/checkpoint")
    counts = word_counts.read_counts(spark, f"{out}/counts")
    return write_table(word_query_answers(spark, folder, counts), f"{out}/answers")


def request_sum_as_of(spark: SparkSession, folder: str, output: str | None = None,
                      ended: bool = True) -> DataFrame:
    """Each ``words`` call answered while the count stream runs, from the counts as they
    stood when it arrived. Unless the stream has ``ended``, calls of its last
    three hours still wait for late messages and are answered by a later run."""
    out = output or run_folder(spark, "request_sum_as_of")
    request_answers.run_request_answers(spark, folder, out, ended)
    return request_answers.read_answers(spark, folder, out)


def global_state(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row: the total number of kept words over the sentence stream."""
    out = output or run_folder(spark, "global_state")
    word_counts.run_kept_total(spark, folder, f"{out}/total", f"{out}/checkpoint")
    return word_counts.read_total(spark, f"{out}/total")


def state_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the change log, commit the state once per transaction batch and list
    every key present at the end with its value."""
    out = output or run_folder(spark, "state_scan")
    state_log.run_change_log(spark, folder, f"{out}/state", f"{out}/checkpoint")
    return state_log.read_state(spark, f"{out}/state")


def state_lookup_live(spark: SparkSession, folder: str) -> DataFrame:
    """Key lookups of the ``words`` requests against the streamed state table."""
    state = state_scan(spark, folder)
    return state_lookup_answers(read_table(spark, folder, "requests"), state)


USER_STATEFUL_FUNCTION_SQL = """WITH w AS (SELECT DISTINCT ON (msg_id) * FROM word_stream WHERE word IS NOT NULL)
SELECT seq, word, (row_number() OVER (PARTITION BY word ORDER BY seq))::VARCHAR AS count FROM w"""


def user_stateful_function(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The per-word counter run over the word stream: (seq, word, count as text)."""
    out = output or run_folder(spark, "user_stateful_function")
    counter.run_counter(spark, folder, f"{out}/output", f"{out}/checkpoint")
    return counter.read_output(spark, f"{out}/output")


def state_change_feed(spark: SparkSession, folder: str, output: str | None = None, ended: bool = True) -> DataFrame:
    """What each committed batch changed in the keyed state: (batch_id, key_a, key_b, old_value,
    new_value), null for an absent key. The current state is published along with it as a table. Unless
    the log has ``ended``, its last batch waits for more rows and is applied by a later run."""
    out = output or run_folder(spark, "state_change_feed")
    change_log_feed.run_change_feed(spark, folder, out, f"{out}/checkpoint", ended)
    return change_log_feed.read_feed(spark, out)


STATE_CHANGE_FEED_SQL = """WITH ops AS (
  SELECT DISTINCT batch_id, op_seq, op, key_a, key_b, CASE WHEN op <> 'remove' THEN value END AS value
  FROM state_ops WHERE op <> 'add' OR value IS NOT NULL),
runs AS (SELECT *, count(*) FILTER (WHERE op <> 'add') OVER (
           PARTITION BY key_a, key_b ORDER BY batch_id, op_seq) AS run FROM ops),
states AS (SELECT *, sum(value) OVER (PARTITION BY key_a, key_b, run ORDER BY batch_id, op_seq)::BIGINT AS held FROM runs),
ends AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY key_a, key_b, batch_id ORDER BY op_seq DESC) = 1),
changes AS (SELECT batch_id, key_a, key_b, lag(held) OVER (PARTITION BY key_a, key_b ORDER BY batch_id) AS old_value,
                   held AS new_value FROM ends)
SELECT * FROM changes WHERE old_value IS DISTINCT FROM new_value"""


def archive_sentences(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Archive the sentence stream by day, every message once however often or late it is delivered:
    (day, msg_id, batch_id, source_task, emitted_at, sentence)."""
    out = output or run_folder(spark, "archive_sentences")
    archive.run_archive(spark, folder, f"{out}/archive", f"{out}/checkpoint")
    return archive.read_archive(spark, f"{out}/archive")
