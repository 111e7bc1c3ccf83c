"""Append each micro-batch of the user stream to the user table exactly once.

Spark may run ``foreachBatch`` again for the same batch id after a failure.
With a Parquet user table each batch is written to its own partition
``batch_id=<id>`` with overwrite, so a replay replaces its own rows and never
adds them twice. A JDBC user table has the batch id as a column, and a replay
appends only the batch's rows that aren't there yet, however far the first
attempt came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.users import USER_TABLE_SCHEMA, enrich_users, fits_user_table
from rivulet.sources.sql_tables import SqlTable
from rivulet.sources.tables import read_stream

USER_COLUMNS = ["user_id", "user_name", "dept_name", "create_date"]


class UserBatchAppender:
    """The ``foreachBatch`` function: enrich one batch and append it once."""

    def __init__(self, departments: SqlTable, users: SqlTable, rejects_path: str):
        self.departments = departments
        self.users = users
        self.rejects_path = rejects_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        enriched = enrich_users(batch, self.departments.read(spark))
        ok = fits_user_table(enriched)
        enriched.filter(~ok).write.mode("overwrite") \
            .parquet(f"{self.rejects_path}/batch_id={batch_id}")
        good = enriched.filter(ok).select(*USER_COLUMNS)
        if self.users.jdbc_url:
            good = good.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            there = self.users.read(spark).filter(F.col("batch_id") == batch_id)
            self.users.append(good.exceptAll(there.select(*good.columns)))
        else:
            good.write.mode("overwrite").parquet(f"{self.users.path}/batch_id={batch_id}")


def read_user_table(spark: SparkSession, users: SqlTable) -> DataFrame:
    """The user table's rows in its own column order."""
    return users.read(spark).select(*USER_COLUMNS)


def run_user_batches(spark: SparkSession, folder: str, departments: SqlTable, users: SqlTable,
                     rejects_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Stream ``user_rows`` from ``folder`` into ``users``, one append per micro-batch,
    processing everything available and then stopping."""
    if users.jdbc_url:
        users.create_if_absent(spark, f"{USER_TABLE_SCHEMA}, batch_id BIGINT")
    stream = read_stream(spark, folder, "user_rows", max_files_per_trigger)
    appender = UserBatchAppender(departments, users, rejects_path)
    query = (stream.writeStream.foreachBatch(appender)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
