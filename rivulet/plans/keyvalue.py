"""Key-value jobs: count words into a hash, look words up, filter by sets,
and keep strings, lists, sets and sorted sets of the store up to date.

The store is the ``kv_snapshot`` dump (see ``rivulet.sources.keyvalue``).
Jobs that change it write the whole new store under their run folder --
every untouched key as it was -- and return the changed collection. Stored
values are totals, never increments, so running a job again from the start
gives the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import report_line
from rivulet.functions.values import count_as_text, count_is_valid, count_or_zero
from rivulet.operators.delivery import distinct_copies
from rivulet.operators.lookups import keep_members, lookup, upsert
from rivulet.operators.running import order_bucket, running_count
from rivulet.operators.sampling import sample_rows as bernoulli_sample
from rivulet.operators.sequence import dense_sequence
from rivulet.operators.words import word_count
from rivulet.session import run_folder
from rivulet.sources import keyvalue as kv
from rivulet.sources.sinks import write_table, write_text_report
from rivulet.sources.tables import read_table

WORD_COUNT_HASH = "wordCount"
ALLOWLIST_SET = "whitelist"
TOP_WORDS_ZSET = "topWords"
RECENT_WORDS_LIST = "recentWords"
SEEN_WORDS_SET = "seenWords"
LAST_PREFIX = "last:"


def _store(spark, folder):
    return read_table(spark, folder, "kv_snapshot")


def distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """The word stream with each message once (redeliveries are exact copies)."""
    return distinct_copies(read_table(spark, folder, "word_stream"), "msg_id")


def _write_store(spark, store: DataFrame, job: str) -> str:
    out = run_folder(spark, job)
    write_table(store, f"{out}/store")
    return out


def count_store_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Count the word stream and store each word's total as text in the hash
    wordCount, replacing stored values; other fields and keys stay as they are."""
    store = _store(spark, folder)
    counts = word_count(distinct_words(spark, folder))
    changes = counts.select(F.col("word").alias("field"), count_as_text("count").alias("value"))
    merged = upsert(kv.hash_table(store, WORD_COUNT_HASH), changes, ["field"])
    new_store = kv.replace_keys(store, kv.as_store_rows(merged, "hash", WORD_COUNT_HASH,
                                                        F.col("field"), F.col("value")),
                                "hash", [WORD_COUNT_HASH])
    out = _write_store(spark, new_store, "count_store_hash")
    return kv.hash_table(spark.read.parquet(f"{out}/store"), WORD_COUNT_HASH)


_DISTINCT_WORDS_SQL = "words AS (SELECT DISTINCT ON (msg_id) * FROM word_stream)"

COUNT_STORE_HASH_SQL = f"""WITH {_DISTINCT_WORDS_SQL},
counts AS (SELECT word AS field, count(*)::VARCHAR AS value FROM words
           WHERE word IS NOT NULL GROUP BY word),
stored AS (SELECT field, value FROM kv_snapshot WHERE key_name = 'wordCount' AND kind = 'hash')
SELECT * FROM counts
UNION ALL SELECT s.* FROM stored s WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.field = s.field)
   OR s.field IS NULL"""


def allowlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Word stream rows, repeats included, whose word is a member of the set
    whitelist. A left-semi join, so it also runs on the stream."""
    return keep_members(read_table(spark, folder, "word_stream"), "word",
                        kv.set_members(_store(spark, folder), ALLOWLIST_SET))


ALLOWLIST_FILTER_SQL = """SELECT w.* FROM word_stream w
WHERE w.word IN (SELECT field FROM kv_snapshot WHERE key_name = 'whitelist' AND kind = 'set')"""


def allowlist_count_report(spark: SparkSession, folder: str, seed: int | None = None,
                           bucket_width: int = 1 << 16) -> DataFrame:
    """Keep words of the set whitelist, count each word's running occurrences
    in seq order and report a 9% sample, counts written as text lines."""
    kept = keep_members(distinct_words(spark, folder), "word",
                        kv.set_members(_store(spark, folder), ALLOWLIST_SET))
    counted = running_count(kept.select("seq", "word"), ["word"], ["seq"],
                            order_bucket("seq", bucket_width))
    sampled = bernoulli_sample(counted, seed=seed)
    out = run_folder(spark, "allowlist_count_report")
    table = write_table(sampled, f"{out}/sample")
    write_text_report(table, report_line("word", "count"), f"{out}/report")
    return table


def lookup_count_report(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """Look up each word's stored count in the hash wordCount, validate every
    count text, send bad rows to a reject output and report a 9% sample of
    the good ones."""
    words = distinct_words(spark, folder).select("seq", "word")
    found = lookup(words, kv.hash_table(_store(spark, folder), WORD_COUNT_HASH), "word", "field",
                   {"value": "stored"})
    checked = found.withColumn("count", count_or_zero("stored")) \
                   .withColumn("valid", count_is_valid("stored"))
    out = run_folder(spark, "lookup_count_report")
    checked = write_table(checked, f"{out}/checked")
    write_table(checked.filter(~F.col("valid")).select("seq", "word", "stored"), f"{out}/rejects")
    sampled = bernoulli_sample(checked.filter(F.col("valid")).select("seq", "word", "count"),
                               seed=seed)
    table = write_table(sampled, f"{out}/sample")
    write_text_report(table, report_line("word", "count"), f"{out}/report")
    return table


def kv_hash_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each word stream row, repeats included: (seq, wordName, stored count text or null)."""
    words = read_table(spark, folder, "word_stream")
    found = lookup(words, kv.hash_table(_store(spark, folder), WORD_COUNT_HASH), "word", "field",
                   {"value": "count"})
    return found.select("seq", F.col("word").alias("wordName"), "count")


KV_HASH_LOOKUP_SQL = """SELECT w.seq, w.word AS wordName, h.value AS count FROM word_stream w
LEFT JOIN (SELECT field, value FROM kv_snapshot WHERE key_name = 'wordCount' AND kind = 'hash') h
  ON w.word = h.field"""


def count_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the count texts of the hash wordCount: (field, value, count, valid);
    invalid rows also go to a reject output."""
    h = kv.hash_table(_store(spark, folder), WORD_COUNT_HASH)
    parsed = h.select("field", "value", count_or_zero("value").alias("count"),
                      count_is_valid("value").alias("valid"))
    out = run_folder(spark, "count_text_parse")
    table = write_table(parsed, f"{out}/parsed")
    write_table(table.filter(~F.col("valid")), f"{out}/rejects")
    return table


COUNT_TEXT_PARSE_SQL = r"""WITH h AS (SELECT field, value FROM kv_snapshot
                  WHERE key_name = 'wordCount' AND kind = 'hash'),
p AS (SELECT field, value,
             CASE WHEN value IS NULL THEN 0
                  WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(value) AS BIGINT)
             END AS count
      FROM h)
SELECT field, value, count, (value IS NULL OR count IS NOT NULL) AS valid FROM p"""


def sample_rows(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """An independent 9% sample of the word stream's rows, all columns."""
    return bernoulli_sample(read_table(spark, folder, "word_stream"), seed=seed)


def kv_string_store(spark: SparkSession, folder: str) -> DataFrame:
    """Set the string key last:<word> to the id of the word's latest message
    (greatest seq), merged into the stored string keys."""
    store = _store(spark, folder)
    words = distinct_words(spark, folder).filter(F.col("word").isNotNull())
    latest = words.groupBy("word").agg(F.max_by("msg_id", "seq").alias("value")) \
                  .select(F.concat(F.lit(LAST_PREFIX), F.col("word")).alias("key_name"), "value")
    merged = upsert(kv.string_keys(store), latest, ["key_name"])
    new_store = kv.replace_keys(store, kv.as_store_rows(merged, "string", F.col("key_name"),
                                                        value=F.col("value")), "string")
    out = _write_store(spark, new_store, "kv_string_store")
    return kv.string_keys(spark.read.parquet(f"{out}/store"))


KV_STRING_STORE_SQL = f"""WITH {_DISTINCT_WORDS_SQL},
latest AS (SELECT 'last:' || word AS key_name, arg_max(msg_id, seq) AS value FROM words
           WHERE word IS NOT NULL GROUP BY word),
stored AS (SELECT key_name, value FROM kv_snapshot WHERE kind = 'string')
SELECT * FROM latest
UNION ALL SELECT s.* FROM stored s WHERE s.key_name NOT IN (SELECT key_name FROM latest)"""


def kv_list_store(spark: SparkSession, folder: str) -> DataFrame:
    """Append every word, in seq order and each message once, to the list
    recentWords: (list_pos, value) with dense 0-based positions."""
    store = _store(spark, folder)
    stored = dense_sequence(kv.list_elements(store, RECENT_WORDS_LIST), "list_pos", "_pos")
    n_stored = stored.count()
    appended = dense_sequence(distinct_words(spark, folder).filter(F.col("word").isNotNull())
                              .select("seq", "msg_id", "word"), ["seq", "msg_id"], "_pos")
    elements = stored.select((F.col("_pos")).alias("list_pos"), "value").unionByName(
        appended.select((F.col("_pos") + F.lit(n_stored)).alias("list_pos"),
                        F.col("word").alias("value")))
    new_store = kv.replace_keys(store, kv.as_store_rows(elements, "list", RECENT_WORDS_LIST,
                                                        value=F.col("value"),
                                                        list_pos=F.col("list_pos")),
                                "list", [RECENT_WORDS_LIST])
    out = _write_store(spark, new_store, "kv_list_store")
    return kv.list_elements(spark.read.parquet(f"{out}/store"), RECENT_WORDS_LIST)


KV_LIST_STORE_SQL = f"""WITH {_DISTINCT_WORDS_SQL},
stored AS (SELECT value, row_number() OVER (ORDER BY list_pos) - 1 AS p FROM kv_snapshot
           WHERE key_name = 'recentWords' AND kind = 'list'),
n AS (SELECT count(*) AS n FROM stored),
added AS (SELECT word AS value, row_number() OVER (ORDER BY seq, msg_id) - 1 AS p FROM words
          WHERE word IS NOT NULL)
SELECT p::BIGINT AS list_pos, value FROM stored
UNION ALL SELECT (p + n.n)::BIGINT AS list_pos, value FROM added, n"""


def kv_set_store(spark: SparkSession, folder: str) -> DataFrame:
    """Add every non-null word to the set seenWords, members kept unique."""
    store = _store(spark, folder)
    words = read_table(spark, folder, "word_stream").filter(F.col("word").isNotNull()) \
        .select(F.col("word").alias("member"))
    members = kv.set_members(store, SEEN_WORDS_SET).unionByName(words).distinct()
    new_store = kv.replace_keys(store, kv.as_store_rows(members, "set", SEEN_WORDS_SET,
                                                        F.col("member")),
                                "set", [SEEN_WORDS_SET])
    out = _write_store(spark, new_store, "kv_set_store")
    return kv.set_members(spark.read.parquet(f"{out}/store"), SEEN_WORDS_SET)


KV_SET_STORE_SQL = """SELECT DISTINCT member FROM (
  SELECT field AS member FROM kv_snapshot WHERE key_name = 'seenWords' AND kind = 'set'
  UNION ALL SELECT word FROM word_stream WHERE word IS NOT NULL)"""


def kv_sorted_set_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write each word's count (messages counted once) as its score in the sorted
    set topWords; stored members not in the stream keep their score."""
    store = _store(spark, folder)
    counts = word_count(distinct_words(spark, folder)) \
        .select(F.col("word").alias("member"), F.col("count").cast("double").alias("score"))
    merged = upsert(kv.sorted_set(store, TOP_WORDS_ZSET), counts, ["member"])
    new_store = kv.replace_keys(store, kv.as_store_rows(merged, "zset", TOP_WORDS_ZSET,
                                                        F.col("member"), score=F.col("score")),
                                "zset", [TOP_WORDS_ZSET])
    out = _write_store(spark, new_store, "kv_sorted_set_store")
    return kv.sorted_set(spark.read.parquet(f"{out}/store"), TOP_WORDS_ZSET)


KV_SORTED_SET_STORE_SQL = f"""WITH {_DISTINCT_WORDS_SQL},
counts AS (SELECT word AS member, count(*)::DOUBLE AS score FROM words
           WHERE word IS NOT NULL GROUP BY word),
stored AS (SELECT field AS member, score FROM kv_snapshot WHERE key_name = 'topWords' AND kind = 'zset')
SELECT * FROM counts
UNION ALL SELECT s.* FROM stored s WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.member = s.member)
   OR s.member IS NULL"""


def kv_collection_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's word with its stored string last:<word> and its score in
    the sorted set topWords; misses give nulls and no row is dropped."""
    store = _store(spark, folder)
    words = distinct_words(spark, folder).select("seq", "word") \
        .withColumn("_last_key", F.concat(F.lit(LAST_PREFIX), F.col("word")))
    with_last = lookup(words, kv.string_keys(store), "_last_key", "key_name",
                       {"value": "last_value"})
    with_score = lookup(with_last, kv.sorted_set(store, TOP_WORDS_ZSET), "word", "member",
                        {"score": "score"})
    return with_score.select("seq", "word", "last_value", "score")


KV_COLLECTION_LOOKUP_SQL = f"""WITH {_DISTINCT_WORDS_SQL}
SELECT w.seq, w.word, s.value AS last_value, z.score FROM words w
LEFT JOIN (SELECT key_name, value FROM kv_snapshot WHERE kind = 'string') s
  ON s.key_name = 'last:' || w.word
LEFT JOIN (SELECT field, score FROM kv_snapshot WHERE key_name = 'topWords' AND kind = 'zset') z
  ON z.field = w.word"""


def kv_membership_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose word is a member of the sorted set topWords: (seq, word)."""
    members = kv.sorted_set(_store(spark, folder), TOP_WORDS_ZSET).select("member")
    return keep_members(distinct_words(spark, folder), "word", members).select("seq", "word")


KV_MEMBERSHIP_FILTER_SQL = f"""WITH {_DISTINCT_WORDS_SQL}
SELECT seq, word FROM words WHERE word IN
  (SELECT field FROM kv_snapshot WHERE key_name = 'topWords' AND kind = 'zset')"""




def count_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the counts stored in the hash wordCount against a recount of the word stream.

    One row per word on either side: (word, stored, counted, status), where status is
    ``missing`` (not stored), ``invalid`` (not a number), ``equal`` or ``different``. A
    stored null reads as 0. The store is only read."""
    stored = kv.hash_table(_store(spark, folder), WORD_COUNT_HASH).where("field is not null").distinct()
    stored = stored.select(F.col("field").alias("word"), F.col("value").alias("stored"), F.lit(True).alias("known"))
    counts = word_count(distinct_words(spark, folder).select("msg_id", "word"), count="counted")
    counted = F.coalesce("counted", F.lit(0).cast("bigint"))
    number = count_or_zero("stored")
    status = (F.when(F.col("known").isNull(), "missing").when(number.isNull(), "invalid")
               .when(number == counted, "equal").otherwise("different"))
    return stored.join(counts, "word", "full").select("word", "stored", counted.alias("counted"), status.alias("status"))


COUNT_STORE_AUDIT_SQL = f"""WITH {_DISTINCT_WORDS_SQL},
counts AS (SELECT word, count(*) AS n FROM words WHERE word IS NOT NULL GROUP BY word),
stored AS (SELECT DISTINCT field, value, true AS known FROM kv_snapshot
           WHERE key_name = 'wordCount' AND kind = 'hash' AND field IS NOT NULL),
both_sides AS (SELECT coalesce(field, word) AS word, value AS stored, coalesce(n, 0) AS counted, known,
                 CASE WHEN value IS NULL THEN 0 WHEN regexp_matches(value, '^ *[+-]?[0-9]+ *$')
                           AND NOT contains(value, chr(10)) THEN TRY_CAST(trim(value) AS BIGINT) END AS number
          FROM stored FULL JOIN counts ON field = word)
SELECT word, stored, counted, CASE WHEN known IS NULL THEN 'missing' WHEN number IS NULL THEN 'invalid'
       WHEN number = counted THEN 'equal' ELSE 'different' END AS status FROM both_sides"""
