"""User enrichment and request replies on the demo rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rivulet.operators.requests import request_word_sums, request_word_sums_as_of
from rivulet.operators.users import USER_TABLE_SCHEMA, enrich_users, fits_user_table, latest_users
from rivulet.sources.sql_tables import SqlTable
from rivulet.streaming.user_batches import UserBatchAppender

USERS = "user_id long, dept_id long, user_name string, create_date long, emitted_at timestamp"
DEPTS = "dept_id long, dept_name string"


def test_enrich_fixture(spark):
    t = dt.datetime(2026, 5, 4)
    users = spark.createDataFrame([(1, 1001, "peter", 1704067199999, t), (2, 1002, "bob", 1704067200000, t),
                                   (3, 1003, "alice", -1, t), (4, 9999, "nobody", 0, t),
                                   (5, None, "nodept", 0, t)], USERS)
    depts = spark.createDataFrame([(1001, "R&D"), (1002, "Finance"), (1003, "HR")], DEPTS)
    got = {r.user_id: (r.dept_name, r.create_date) for r in enrich_users(users, depts).collect()}
    assert got == {1: ("R&D", dt.date(2023, 12, 31)), 2: ("Finance", dt.date(2024, 1, 1)),
                   3: ("HR", dt.date(1969, 12, 31))}


def test_long_names_are_rejected(spark):
    df = spark.createDataFrame([("a" * 128, "d"), ("a" * 129, "d"), ("b", "é" * 129), (None, None)],
                               "user_name string, dept_name string")
    assert [r.user_name for r in df.filter(fits_user_table(df)).collect()] == ["a" * 128, None]


def test_latest_user_wins_ties_by_dept_then_name(spark):
    t = dt.datetime(2026, 5, 4)
    users = spark.createDataFrame([(1, 10, "x", 0, t), (1, 11, None, 0, t), (1, 11, "a", 0, t),
                                   (2, 10, "y", 0, t), (2, 12, "z", 0, t - dt.timedelta(1))], USERS)
    depts = spark.createDataFrame([(10, "ten"), (11, None), (11, "eleven"), (11, "Eleven")], DEPTS)
    got = {r.user_id: (r.user_name, r.dept_name) for r in latest_users(users, depts).collect()}
    assert got == {1: ("a", "Eleven"), 2: ("y", "ten")}


def test_word_sums_fixture(spark):
    counts = spark.createDataFrame([("the", 5), ("to", 3), ("and", 2), ("be", 2), ("jumped", 1),
                                    ("man", 1)], "word string, count long")
    reqs = spark.createDataFrame([(1, "cat the dog jumped"), (2, "the man rain"), (3, "the the"),
                                  (4, "cat dog"), (5, "bad1"), (6, None), (7, " ")],
                                 "request_id long, args string")
    got = {r.request_id: r["sum"] for r in request_word_sums(reqs, counts).collect()}
    assert got == {1: 6, 2: 6, 3: 10, 4: 0, 5: 0, 6: 0, 7: 0}


def test_as_of_sums_see_only_earlier_words(spark):
    t0 = dt.datetime(2026, 5, 4)
    occ = spark.createDataFrame([("a", t0), ("a", t0 + dt.timedelta(hours=2)), ("b", t0)],
                                "word string, emitted_at timestamp")
    reqs = spark.createDataFrame([(1, "a a b", t0), (2, "a", t0 + dt.timedelta(hours=1)),
                                  (3, "a", t0 + dt.timedelta(hours=3)), (4, None, t0)],
                                 "request_id long, args string, received_at timestamp")
    got = {r.request_id: r["sum"] for r in request_word_sums_as_of(reqs, occ, bucket_seconds=60).collect()}
    assert got == {1: 3, 2: 1, 3: 2, 4: 0}


def test_upsert_users_twice_changes_nothing(spark, odd, tmp_path):
    from rivulet.plans.users import upsert_users
    first = upsert_users(spark, odd, str(tmp_path))
    again = upsert_users(spark, odd, str(tmp_path))
    assert first.count() == first.select("user_id").distinct().count()
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_upsert_users_keeps_the_newer_row(spark, tmp_path):
    from rivulet.plans.users import upsert_users
    t = dt.datetime(2026, 5, 4)
    runs = [[(1, 10, "new", 0, t), (2, 10, "old", 0, t)],
            [(1, 10, "late", 0, t - dt.timedelta(1)), (2, 10, "newer", 0, t + dt.timedelta(1)), (3, 10, "c", 0, t)]]
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, USERS).write.parquet(f"{tmp_path}/{i}/user_rows.parquet")
        spark.createDataFrame([(10, "ten")], DEPTS).write.parquet(f"{tmp_path}/{i}/departments.parquet")
        got = upsert_users(spark, f"{tmp_path}/{i}", f"{tmp_path}/out")
    assert {r.user_id: r.user_name for r in got.collect()} == {1: "new", 2: "newer", 3: "c"}


def test_append_maps_columns_by_name(spark, tmp_path):
    table = SqlTable("users", path=str(tmp_path / "users"))
    table.create_if_absent(spark, USER_TABLE_SCHEMA)
    table.create_if_absent(spark, USER_TABLE_SCHEMA)   # already there: nothing changes
    rows = spark.createDataFrame([(dt.date(2024, 1, 1), "R&D", 7, "peter")],
                                 "create_date date, dept_name string, user_id long, user_name string")
    table.append(rows)
    table.append(rows)                                  # appends keep duplicates
    got = table.read(spark)
    assert got.columns == ["user_id", "user_name", "dept_name", "create_date"]
    assert [tuple(r) for r in got.collect()] == [(7, "peter", "R&D", dt.date(2024, 1, 1))] * 2


class DatabaseStandIn(SqlTable):
    """A database table without a database: its rows lie in a folder."""
    reachable = True

    def _read_jdbc(self, spark, name):
        if not self.reachable:
            raise ConnectionError("no database")
        if name == "information_schema.tables":
            rows = [("public", "USERS")] if os.path.exists(self.path) else []
            return spark.createDataFrame(rows, "table_schema string, table_name string")
        return spark.read.parquet(self.path)

    def _write(self, df, mode):
        assert mode in ("ignore", "append")
        df.write.mode(mode).parquet(self.path)


def test_unreachable_database_is_not_an_absent_table(spark, tmp_path):
    table = DatabaseStandIn("public.users", path=str(tmp_path / "users"), jdbc_url="jdbc:none")
    table.create_if_absent(spark, "user_id BIGINT")
    assert table.exists(spark)
    table.reachable = False
    with pytest.raises(ConnectionError):
        table.create_if_absent(spark, "user_id BIGINT")


def test_database_batch_cut_off_half_way_is_completed(spark, tmp_path):
    departments = SqlTable("department", path=str(tmp_path / "dept"))
    departments.replace(spark.createDataFrame([(10, "ten")], DEPTS))
    table = DatabaseStandIn("users", path=str(tmp_path / "users"), jdbc_url="jdbc:none")
    table.create_if_absent(spark, USER_TABLE_SCHEMA + ", batch_id BIGINT")
    t = dt.datetime(2026, 5, 4)
    batch = spark.createDataFrame([(1, 10, "a", 0, t), (1, 10, "a", 0, t), (2, 10, None, 0, t)], USERS)
    day = dt.date(1970, 1, 1)
    table.append(spark.createDataFrame([(1, "a", "ten", day, 5)], table.read(spark).schema))
    append = UserBatchAppender(departments, table, str(tmp_path / "rejects"))
    append(batch, 5)
    append(batch, 5)
    append(batch, 6)
    got = sorted((r.batch_id, r.user_id) for r in table.read(spark).collect())
    assert got == [(5, 1), (5, 1), (5, 2), (6, 1), (6, 1), (6, 2)]
