"""User-table jobs: enrich the user stream with department names from a SQL
table, append it (whole or batch by batch) and keep a table keyed by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.users import (USER_TABLE_SCHEMA, department_headcounts, department_names,
                                     department_periods, enrich_users, fits_user_table, latest_rows, latest_users)
from rivulet.session import run_folder
from rivulet.sources.sql_tables import SqlTable
from rivulet.sources.tables import read_table
from rivulet.streaming import published
from rivulet.streaming.user_batches import read_user_table, run_user_batches

LATEST_COLUMNS = ["user_id", "emitted_at", "dept_id", "user_name", "create_date"]


def enrich_persist_users(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the department table, create the user table if absent, enrich
    every user row with its department name and append it; rows whose names
    exceed 128 characters go to a reject output. Returns the appended rows."""
    out = run_folder(spark, "enrich_persist_users")
    departments = SqlTable("department", path=f"{out}/department")
    departments.replace(read_table(spark, folder, "departments"))
    users = SqlTable("users", path=f"{out}/users")
    users.create_if_absent(spark, USER_TABLE_SCHEMA)
    enriched = enrich_users(read_table(spark, folder, "user_rows"), departments.read(spark))
    ok = fits_user_table(enriched)
    enriched.filter(~ok).write.mode("overwrite").parquet(f"{out}/rejects")
    users.append(enriched.filter(ok))
    return read_user_table(spark, users)


ENRICH_PERSIST_USERS_SQL = """SELECT u.user_id, u.user_name, d.dept_name,
       CAST(to_timestamp(floor(u.create_date / 1000.0)) AT TIME ZONE 'UTC' AS DATE) AS create_date
FROM user_rows u JOIN departments d ON u.dept_id = d.dept_id
WHERE coalesce(length(u.user_name), 0) <= 128 AND coalesce(length(d.dept_name), 0) <= 128"""


def persist_user_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the user rows batch by batch into the user table, each batch
    appended once even when replayed. Returns the table's rows."""
    out = run_folder(spark, "persist_user_batches")
    departments = SqlTable("department", path=f"{out}/department")
    departments.replace(read_table(spark, folder, "departments"))
    users = SqlTable("users", path=f"{out}/users")
    run_user_batches(spark, folder, departments, users, f"{out}/rejects", f"{out}/checkpoint")
    return read_user_table(spark, users)


def upsert_users(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the user stream into a table keyed by user_id: the latest name and
    department per user, new users inserted and known ones updated.

    With the ``output`` folder of an earlier run, its table is updated. Rows keep
    their time, so an older row that comes late changes nothing. Each run adds a
    complete version of the table, and readers take the newest."""
    table = f"{output or run_folder(spark, 'upsert_users')}/users"
    users = read_table(spark, folder, "user_rows").select(*LATEST_COLUMNS)
    known = published.read_latest(spark, table)
    if known is not None:
        users = users.unionByName(known)
    version = published.latest_version(spark, table)
    published.publish(spark, table, 0 if version is None else version + 1, latest_rows(users))
    return latest_users(published.read_latest(spark, table), read_table(spark, folder, "departments"))


UPSERT_USERS_SQL = """WITH w AS (
  SELECT * FROM user_rows QUALIFY row_number() OVER (PARTITION BY user_id
    ORDER BY emitted_at DESC, dept_id DESC NULLS LAST, user_name DESC NULLS LAST, create_date DESC NULLS LAST) = 1),
d AS (SELECT dept_id, min(dept_name) AS dept_name FROM departments GROUP BY dept_id)
SELECT w.user_id, w.user_name, d.dept_name,
       CAST(to_timestamp(floor(w.create_date / 1000.0)) AT TIME ZONE 'UTC' AS DATE) AS create_date
FROM w LEFT JOIN d ON w.dept_id = d.dept_id"""

def user_department_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each user was in which department: (user_id, dept_id,
    dept_name, valid_from, valid_to), without gaps or overlaps."""
    periods = department_periods(read_table(spark, folder, "user_rows"))
    names = department_names(read_table(spark, folder, "departments"))
    return periods.join(names, "dept_id", "left").select("user_id", "dept_id", "dept_name", "valid_from", "valid_to")


USER_DEPARTMENT_HISTORY_SQL = """WITH seen AS (
  SELECT user_id, emitted_at, max(dept_id) AS dept_id FROM user_rows GROUP BY ALL),
starts AS (SELECT * FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY emitted_at)
           QUALIFY row_number() OVER w = 1 OR dept_id IS DISTINCT FROM lag(dept_id) OVER w)
SELECT user_id, dept_id, (SELECT min(dept_name) FROM departments d WHERE d.dept_id = s.dept_id) AS dept_name,
       emitted_at AS valid_from, lead(emitted_at) OVER (PARTITION BY user_id ORDER BY emitted_at) AS valid_to
FROM starts s"""


def department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Daily headcount report: how many users each department had at the end of every day, and how
    many joined and left it: (day, dept_id, dept_name, headcount, joined, departed)."""
    counts = department_headcounts(read_table(spark, folder, "user_rows"))
    names = department_names(read_table(spark, folder, "departments"))
    return counts.join(names, "dept_id", "left").select("day", "dept_id", "dept_name", "headcount", "joined", "departed")


DEPARTMENT_HEADCOUNT_SQL = """WITH days AS (
  SELECT unnest(generate_series(min(emitted_at)::DATE, max(emitted_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM user_rows),
held AS (SELECT day, user_id, arg_max({'d': dept_id}, (emitted_at, coalesce(dept_id, -9e18::BIGINT))).d AS dept_id
         FROM days JOIN user_rows ON emitted_at::DATE <= day GROUP BY day, user_id),
moves AS (SELECT coalesce(a.day, b.day + 1) AS day, coalesce(a.user_id, b.user_id) AS user_id, a.dept_id AS now, b.dept_id AS before
          FROM held a LEFT JOIN held b ON a.user_id = b.user_id AND a.day = b.day + 1),
parts AS (SELECT day, now AS dept_id, 1 AS here, (before IS DISTINCT FROM now)::INT AS joined, 0 AS departed FROM moves
          UNION ALL SELECT day, before, 0, 0, 1 FROM moves WHERE before IS DISTINCT FROM now)
SELECT day, dept_id, (SELECT min(dept_name) FROM departments d WHERE d.dept_id = p.dept_id) AS dept_name,
       sum(here)::BIGINT AS headcount, sum(joined)::BIGINT AS joined, sum(departed)::BIGINT AS departed
FROM parts p WHERE dept_id IS NOT NULL GROUP BY day, dept_id"""


PERSIST_USER_BATCHES_SQL = ENRICH_PERSIST_USERS_SQL
