"""Load sign-ups from a topic into the user table.

Every record is checked, gets its department's name and is appended once; bad
records go to a reject output. A ledger of loaded records lets the job run again
on a longer log: it then takes only the records that are new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.values import millis_to_date
from rivulet.operators.users import fits_user_table
from rivulet.session import run_folder
from rivulet.sources import topic_log as tl
from rivulet.sources.sinks import write_table
from rivulet.sources.tables import read_table
from rivulet.streaming import published

SIGNUPS_TOPIC = "user.signups"
RECORD_ID = ["kafka_partition", "kafka_offset"]
SIGNUP_COLUMNS = [*RECORD_ID, "user_id", "user_name", "dept_name", "create_date"]


def whole_json(text: str) -> Column:
    """The variant held by a text that is one complete JSON value, else null.

    The parser stops after the first value, so the text is put into a list before its
    own checksum: only a complete value lets the parser reach that.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"'), F.sha2(F.col(text), 256), F.lit('"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == F.sha2(F.col(text), 256),
                  F.try_variant_get(listed, "$[0]", "variant"))


def read_signups(records: DataFrame) -> DataFrame:
    """``records`` with ``valid`` and the fields of their JSON object.

    user_id, dept_id and create_date have to be integers within 64 bits and user_name
    text; all but user_id may be null or missing. Other fields are ignored.
    """
    fields = {"user_id": "bigint", "dept_id": "bigint", "create_date": "bigint", "user_name": "string"}
    parsed = records.withColumn("signup", whole_json("record_value"))
    valid = F.schema_of_variant("signup").startswith("OBJECT") & F.try_variant_get("signup", "$.user_id", "bigint").isNotNull()
    for name, kind in fields.items():
        held = F.schema_of_variant(F.try_variant_get("signup", f"$.{name}", "variant"))
        valid = valid & (held.isNull() | held.isin("VOID", kind.upper()))
    return parsed.withColumns({"valid": F.coalesce(valid, F.lit(False)), **{
        name: F.try_variant_get("signup", f"$.{name}", kind) for name, kind in fields.items()}}).drop("signup")


def ingest_signups(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the new sign-ups of the topic to the user table below ``output`` and return
    all of its rows, each with the record that it came from.

    A dept_id that is listed twice gives two rows, a null or unknown one none. Records that are
    invalid, and rows with names over 128 characters, are written to ``rejects``. The
    ledger is published last: a run that was cut off is repeated under the same
    number and replaces what it had written.
    """
    out = output or run_folder(spark, "ingest_signups")
    version = published.latest_version(spark, f"{out}/ledger")
    run = 0 if version is None else version + 1
    log = tl.subscribe(tl.read_log(spark, folder), [SIGNUPS_TOPIC])
    new = tl.distinct_records(log).select(*RECORD_ID, "record_value")
    if run:
        new = new.join(spark.read.parquet(f"{out}/ledger/v*/data"), RECORD_ID, "left_anti")
    signups = write_table(read_signups(new), f"{out}/signups/run={run}")
    departments = read_table(spark, folder, "departments")
    rows = signups.where("valid").join(departments, "dept_id")
    fits = fits_user_table(rows)
    rows.where(fits).withColumn("create_date", millis_to_date("create_date")).select(*SIGNUP_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/users/run={run}")
    signups.where("not valid").select(*RECORD_ID, "record_value", F.lit("invalid").alias("reason")).union(
        rows.where(~fits).select(*RECORD_ID, "record_value", F.lit("too long"))) \
        .write.mode("overwrite").parquet(f"{out}/rejects/run={run}")
    published.publish(spark, f"{out}/ledger", run, signups.select(*RECORD_ID))
    return spark.read.parquet(f"{out}/users").select(*SIGNUP_COLUMNS)


INGEST_SIGNUPS_SQL = """WITH records AS (
  SELECT DISTINCT kafka_partition, kafka_offset, record_value AS v FROM topic_records WHERE topic = 'user.signups'),
objects AS (SELECT *, CASE WHEN json_valid(v) THEN v::JSON END AS j FROM records),
typed AS (SELECT *, list_transform(['user_id', 'dept_id', 'create_date', 'user_name'],
                                   lambda f: coalesce(json_type(j, '$.' || f), 'NULL')) AS t FROM objects WHERE json_type(j) = 'OBJECT'),
valid AS (SELECT kafka_partition, kafka_offset, (j->>'user_id')::BIGINT AS user_id, j->>'user_name' AS user_name,
                 TRY_CAST(j->>'dept_id' AS BIGINT) AS dept_id, TRY_CAST(j->>'create_date' AS BIGINT) AS created
          FROM typed WHERE t[1] IN ('BIGINT', 'UBIGINT') AND t[2] IN ('BIGINT', 'UBIGINT', 'NULL')
            AND t[3] IN ('BIGINT', 'UBIGINT', 'NULL') AND t[4] IN ('VARCHAR', 'NULL')
            AND TRY_CAST(j->>'user_id' AS BIGINT) IS NOT NULL
            AND (t[2] = 'NULL' OR TRY_CAST(j->>'dept_id' AS BIGINT) IS NOT NULL)
            AND (t[3] = 'NULL' OR TRY_CAST(j->>'create_date' AS BIGINT) IS NOT NULL))
SELECT kafka_partition, kafka_offset, user_id, user_name, dept_name,
       CAST(to_timestamp(floor(created / 1000.0)) AT TIME ZONE 'UTC' AS DATE) AS create_date
FROM valid JOIN departments USING (dept_id)
WHERE coalesce(length(user_name), 0) <= 128 AND coalesce(length(dept_name), 0) <= 128"""
