"""Answer request tables from word counts.

A request carries text arguments; its answer is the sum of the counts of its
tokens. Requests are first reduced to (request, token, times), so a request
repeating a word is one row, and the lookup into the count table is a join on
the token that adaptive execution splits when one token is very frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import tokenize
from rivulet.operators.running import running_sum


def request_tokens(requests: DataFrame, request_id: str = "request_id",
                   args: str = "args", keep: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, keep..., token, times): how often each token occurs in a
    request's arguments. A request without tokens keeps one row with a null token."""
    exploded = requests.select(request_id, *keep, F.explode_outer(tokenize(args)).alias("token"))
    return exploded.groupBy(request_id, *keep, "token").agg(F.count(F.lit(1)).alias("times"))


def request_word_sums(requests: DataFrame, counts: DataFrame, request_id: str = "request_id",
                      args: str = "args", out: str = "sum") -> DataFrame:
    """One row per request: the total count of its tokens, repeats counted each
    time, unknown tokens and requests without tokens giving 0."""
    tokens = request_tokens(requests, request_id, args)
    lookup = counts.select(F.col("word").alias("token"), F.col("count").alias("_count"))
    joined = tokens.join(lookup, "token", "left")
    return joined.groupBy(request_id).agg(
        F.coalesce(F.sum(F.col("times") * F.col("_count")), F.lit(0)).cast("bigint").alias(out))


def request_word_sums_as_of(requests: DataFrame, occurrences: DataFrame,
                            received_at: str = "received_at", request_id: str = "request_id",
                            args: str = "args", word: str = "word", time: str = "emitted_at",
                            bucket_seconds: int = 3600, out: str = "sum") -> DataFrame:
    """One row per request: the total count of its tokens among the
    ``occurrences`` with time at or before the request's ``received_at``.

    Occurrences and request tokens are merged into one event list per word,
    ordered by time with occurrences first at equal times; a bucketed running
    sum gives every request token the count as it stood when the request
    arrived. No request is matched against the occurrences one by one.
    """
    occ = (occurrences.filter(F.col(word).isNotNull())
           .groupBy(word, time).agg(F.count(F.lit(1)).alias("_n")))
    toks = request_tokens(requests, request_id, args, keep=(received_at,))
    asked = toks.filter(F.col("token").isNotNull())
    events = occ.select(F.col(word).alias("_word"), F.col(time).alias("_t"), F.lit(0).alias("_kind"),
                        F.col("_n").cast("bigint").alias("_n"),
                        F.lit(None).cast("bigint").alias("_rid"),
                        F.lit(None).cast("bigint").alias("_times")).unionByName(
        asked.select(F.col("token").alias("_word"), F.col(received_at).alias("_t"),
                     F.lit(1).alias("_kind"), F.lit(0).cast("bigint").alias("_n"),
                     F.col(request_id).cast("bigint").alias("_rid"),
                     F.col("times").cast("bigint").alias("_times")))
    bucket = F.floor(F.unix_seconds("_t") / F.lit(bucket_seconds)).cast("bigint")
    summed = running_sum(events, ["_word"], ["_t", "_kind"], bucket, "_n", "_seen")
    answers = (summed.filter(F.col("_kind") == 1)
               .groupBy("_rid").agg(F.sum(F.col("_times") * F.col("_seen")).alias("_sum")))
    ids = requests.select(F.col(request_id).cast("bigint").alias("_rid"))
    return (ids.join(answers, "_rid", "left")
               .select(F.col("_rid").alias(request_id),
                       F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias(out)))
