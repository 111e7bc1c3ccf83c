"""Topic operators: routing, topic choice, publishing with partitions and
offsets, log checks, consumer lag, lateness and a time-bounded stream join."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import max_before, order_bucket, running_count

DEFAULT_ROUTE = "STREAM_1"
MATCHED_ROUTE = "STREAM_2"


def route_by_topic(records: DataFrame, matched_topic: str, matched: str = MATCHED_ROUTE,
                   default: str = DEFAULT_ROUTE) -> DataFrame:
    """Add ``route``: ``matched`` for records of ``matched_topic``, ``default`` otherwise."""
    return records.withColumn(
        "route", F.when(F.col("topic") == matched_topic, F.lit(matched)).otherwise(F.lit(default)))


def route_outputs(routed: DataFrame) -> dict[str, DataFrame]:
    """Each route with its own columns: the matched route carries the offset
    (offset, topic, key, value); the default route (topic, key, value)."""
    return {
        MATCHED_ROUTE: routed.filter(F.col("route") == MATCHED_ROUTE).select(
            F.col("kafka_offset").alias("offset"), "topic",
            F.col("record_key").alias("key"), F.col("record_value").alias("value")),
        DEFAULT_ROUTE: routed.filter(F.col("route") == DEFAULT_ROUTE).select(
            "topic", F.col("record_key").alias("key"), F.col("record_value").alias("value")),
    }


def to_key_value(df: DataFrame, key_field: str, value_field: str) -> DataFrame:
    """The outgoing message of each row: (record_key, record_value) as text."""
    return df.select(F.col(key_field).cast("string").alias("record_key"),
                     F.col(value_field).cast("string").alias("record_value"))


def select_topic(df: DataFrame, field: str, default: str, prefix: str = "") -> Column:
    """The outgoing topic: ``prefix`` + the row's ``field``, or ``default`` when the
    field is null or missing from the input."""
    if field not in df.columns:
        return F.lit(default)
    return F.coalesce(F.concat(F.lit(prefix), F.col(field)), F.lit(default))


def key_partition(key: Column, fallback: Column, partitions: int) -> Column:
    """Partition of a record: a hash of its key, so equal keys share a partition;
    records without a key are spread by ``fallback``."""
    return F.when(key.isNotNull(), F.pmod(F.hash(key), F.lit(partitions))) \
            .otherwise(F.pmod(F.hash(fallback), F.lit(partitions))).cast("int")


def assign_offsets(records: DataFrame, order: str, bucket_width: int = 1 << 16) -> DataFrame:
    """Add ``kafka_offset``: 0, 1, 2, ... within each (topic, kafka_partition) in
    ``order``, without gaps. A hot partition is numbered bucket by bucket."""
    counted = running_count(records, ["topic", "kafka_partition"], [order],
                            order_bucket(order, bucket_width), "_n")
    return counted.withColumn("kafka_offset", (F.col("_n") - 1).cast("bigint")).drop("_n")


def late_flags(records: DataFrame, lateness_seconds: int = 0,
               bucket_width: int = 1 << 16) -> DataFrame:
    """Add ``late``: true when record_ts is more than ``lateness_seconds`` before the
    greatest record_ts among earlier offsets of the same topic and partition."""
    with_max = max_before(records, ["topic", "kafka_partition"], ["kafka_offset"],
                          order_bucket("kafka_offset", bucket_width), "record_ts", "_prior_max")
    limit = F.unix_micros("_prior_max") - F.lit(lateness_seconds * 1_000_000)
    late = F.coalesce(F.unix_micros("record_ts") < limit, F.lit(False))
    return with_max.withColumn("late", late) \
                   .drop("_prior_max")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, seconds: int) -> DataFrame:
    """Inner join on key equality and ``|left_time - right_time| <= seconds``.

    Both sides are cut into time buckets of ``seconds``; each left row meets the
    right rows of its own and the two neighbouring buckets, so the join key is
    (key, bucket) and a hot key is spread over its time range instead of
    meeting every right row of that key.
    """
    micros = seconds * 1_000_000
    lb = F.floor(F.unix_micros(left_time) / F.lit(micros)).cast("bigint")
    rb = F.floor(F.unix_micros(right_time) / F.lit(micros)).cast("bigint")
    l = left.withColumn("_b", F.explode(F.array(lb - 1, lb, lb + 1)))
    r = right.withColumn("_rb", rb).withColumnRenamed(right_key, "_rkey")
    joined = l.join(r, (F.col(left_key) == F.col("_rkey")) & (F.col("_b") == F.col("_rb")))
    diff = F.abs(F.unix_micros(left_time) - F.unix_micros(right_time))
    return joined.filter(diff <= F.lit(micros)).withColumn(right_key, F.col("_rkey")) \
                 .drop("_b", "_rb", "_rkey")


def retry_parse(df: DataFrame, parse, source: str, out: str, max_attempts: int) -> DataFrame:
    """Apply ``parse`` (a Column function returning null on failure) to ``source``,
    trying failing rows again up to ``max_attempts`` attempts in all.

    Adds ``out``, ``attempts`` and ``status`` ('done' or 'dead_letter').
    """
    result = df.withColumn(out, parse(F.col(source))).withColumn("attempts", F.lit(1))
    for _ in range(max_attempts - 1):
        failed = F.col(out).isNull()
        result = (result.withColumn("attempts", F.when(failed, F.col("attempts") + 1)
                                    .otherwise(F.col("attempts")))
                        .withColumn(out, F.when(failed, parse(F.col(source))).otherwise(F.col(out))))
    return result.withColumn("attempts", F.col("attempts").cast("int")).withColumn(
        "status", F.when(F.col(out).isNotNull(), F.lit("done")).otherwise(F.lit("dead_letter")))


def log_checks(log: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Per (topic, kafka_partition): rows, distinct records, repeated rows, offset
    range, missing offsets, null keys and records out of time order."""
    rows = log.groupBy("topic", "kafka_partition").agg(F.count(F.lit(1)).alias("n_rows"))
    records = log.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    flagged = late_flags(records, 0, bucket_width)
    per = flagged.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
        F.count_if(F.col("record_key").isNull()).alias("null_keys"),
        F.count_if(F.col("late")).alias("late_records"))
    joined = rows.join(per, ["topic", "kafka_partition"])
    return joined.select(
        "topic", "kafka_partition", "n_rows", "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("repeated_rows"), "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("missing_offsets"),
        "null_keys", "late_records")


def lag_report(latest: DataFrame, log: DataFrame) -> DataFrame:
    """Per committed (group_id, topic, kafka_partition): committed offset, log end,
    lag and status ('unknown_partition', 'invalid', 'ahead' or 'ok')."""
    ends = log.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))
    joined = latest.join(ends, ["topic", "kafka_partition"], "left")
    committed, end = F.col("committed_offset"), F.col("end_offset")
    lag = F.when(end.isNotNull() & (committed != -1), end - committed)
    status = (F.when(end.isNull(), "unknown_partition").when(committed == -1, "invalid")
               .when(end - committed < 0, "ahead").otherwise("ok"))
    return joined.select("group_id", "topic", "kafka_partition", "committed_offset", "end_offset",
                         lag.alias("lag"), status.alias("status"))


def resume_starts(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Per (topic, kafka_partition) of the log: the offset to start reading from --
    the group's committed offset when usable, otherwise the earliest offset."""
    bounds = log.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("_lo"), F.max("kafka_offset").alias("_hi"))
    joined = bounds.join(latest.select("topic", "kafka_partition", "committed_offset"),
                         ["topic", "kafka_partition"], "left")
    c = F.col("committed_offset")
    usable = c.isNotNull() & (c != -1) & (c >= F.col("_lo")) & (c <= F.col("_hi") + 1)
    return joined.select("topic", "kafka_partition",
                         F.when(usable, c).otherwise(F.col("_lo")).alias("start_offset"))


