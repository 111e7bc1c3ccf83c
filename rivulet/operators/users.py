"""User enrichment: department names from a SQL table, dates from epoch
milliseconds, and the latest version of each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.values import millis_to_date, utc_day
from rivulet.operators.running import max_before
from rivulet.sources.sql_tables import too_long

USER_TABLE_SCHEMA = "user_id BIGINT, user_name STRING, dept_name STRING, create_date DATE"
NAME_LIMIT = 128


def enrich_users(users: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per (user row, department row) with equal dept_id: user_id,
    user_name, dept_name, create_date as a UTC date. Null or unknown dept_id
    gives no row; a dept_id listed twice gives two."""
    depts = departments.select(F.col("dept_id").alias("_dept_id"), "dept_name")
    joined = users.join(depts, F.col("dept_id") == F.col("_dept_id"), "inner")
    return joined.select("user_id", "user_name", "dept_name",
                         millis_to_date("create_date").alias("create_date"))


def fits_user_table(df: DataFrame) -> F.Column:
    """True when user_name and dept_name fit the table's 128-character columns."""
    return ~too_long(["user_name", "dept_name"], NAME_LIMIT)


def latest_rows(users: DataFrame) -> DataFrame:
    """One row per user_id: the row with the latest emitted_at (ties: greater
    dept_id, then greater user_name, nulls lowest).

    The winner is a ``max(struct)`` per user -- combined map-side, so a user
    emitted very often never lands whole in one task.
    """
    winner = F.max(F.struct("emitted_at", "dept_id", "user_name", "create_date")).alias("_w")
    return users.groupBy("user_id").agg(winner).select("user_id", "_w.*")


def department_names(departments: DataFrame) -> DataFrame:
    """(dept_id, dept_name): the smallest non-null name of each department."""
    return departments.where("dept_id is not null").groupBy("dept_id").agg(F.min("dept_name").alias("dept_name"))


def department_periods(users: DataFrame) -> DataFrame:
    """(user_id, dept_id, valid_from, valid_to): the unbroken runs of equal dept_id
    (null equal to null) in each user's rows by emitted_at; the last one has no end.

    Rows at the same time count as one, with their greatest dept_id. The row before
    and the period after are looked up day by day, so a user with very many rows is
    spread over as many tasks as days.
    """
    rows = users.where("user_id is not null and emitted_at is not null").groupBy("user_id", "emitted_at").agg(
        F.max("dept_id").alias("dept_id")).withColumn("seen", F.struct("emitted_at", "dept_id"))
    day = F.unix_date(utc_day("emitted_at")).cast("bigint")
    before = max_before(rows, ["user_id"], ["emitted_at"], day, "seen", "before")
    starts = before.where(F.col("before").isNull() | ~F.col("before.dept_id").eqNullSafe(F.col("dept_id"))).select(
        "user_id", "dept_id", "emitted_at", (-F.unix_micros("emitted_at")).alias("back"))
    # Seen backwards, the next start is the greatest one before.
    ended = max_before(starts, ["user_id"], ["back"], -day, "back", "next")
    return ended.select("user_id", "dept_id", F.col("emitted_at").alias("valid_from"),
                        F.timestamp_micros(-F.col("next")).alias("valid_to"))


def department_headcounts(users: DataFrame) -> DataFrame:
    """(day, dept_id, headcount, joined, departed) for every UTC day from the first to the last of ``users``.

    A user is in the department of their latest row up to the end of the day (at the same time
    the greatest dept_id counts), and in none if that is null. Days on which a department has nobody and
    nobody left have no row.
    """
    rows = users.where("user_id is not null and emitted_at is not null")
    by_day = rows.groupBy("user_id", utc_day("emitted_at").alias("day")).agg(
        F.max(F.struct("emitted_at", "dept_id")).alias("latest")).select("user_id", "day", "latest.dept_id")
    before = F.lag("dept_id").over(Window.partitionBy("user_id").orderBy("day"))
    moves = by_day.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("dept_id"))).select("day", F.explode(F.array(
        F.struct("dept_id", F.lit(1).alias("joined"), F.lit(0).alias("departed")),
        F.struct(F.col("before").alias("dept_id"), F.lit(0).alias("joined"), F.lit(1).alias("departed")))).alias("move"))
    changes = moves.select("day", "move.*").where("dept_id is not null").groupBy("day", "dept_id").agg(
        F.sum("joined").alias("joined"), F.sum("departed").alias("departed"))
    last = rows.agg(F.max(utc_day("emitted_at"))).first()[0]
    in_order = Window.partitionBy("dept_id").orderBy("day")
    held = changes.withColumns({
        "headcount": F.sum(F.col("joined") - F.col("departed")).over(in_order), "changed": F.col("day"),
        "until": F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last).cast("date"))})
    days = held.withColumn("day", F.explode(F.sequence("changed", "until")))
    that_day = [F.when(F.col("day") == F.col("changed"), F.col(c)).otherwise(0).alias(c) for c in ("joined", "departed")]
    return days.select("day", "dept_id", "headcount", *that_day).where("headcount + joined + departed > 0")


def latest_users(users: DataFrame, departments: DataFrame) -> DataFrame:
    """The latest row of each user, with its department's smallest non-null name
    and its create_date as a UTC date."""
    names = departments.groupBy("dept_id").agg(F.min("dept_name").alias("dept_name")) \
        .withColumnRenamed("dept_id", "_dept_id")
    return (latest_rows(users).join(names, F.col("dept_id") == F.col("_dept_id"), "left")
                  .select("user_id", "user_name", "dept_name",
                          millis_to_date("create_date").alias("create_date")))
