"""SQL tables as job inputs and outputs.

A :class:`SqlTable` is either a JDBC table (URL, name and connection
properties; Spark opens one connection per partition and batches the
inserts) or a Parquet table in shared storage. Jobs replace, create, append
to and read tables only through this class, so the same job runs against a
database or against files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources import fs


@dataclass
class SqlTable:
    name: str
    path: str | None = None
    jdbc_url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    column_types: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table is there. A database that can't be reached raises."""
        if self.jdbc_url:
            *schema, name = self.name.lower().split(".")
            found = self._read_jdbc(spark, "information_schema.tables").where(F.lower("table_name") == name)
            return not (found.where(F.lower("table_schema") == schema[-1]) if schema else found).isEmpty()
        return fs.exists(spark, f"{self.path}/_SUCCESS") or bool(fs.child_names(spark, self.path))

    def _read_jdbc(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(self.jdbc_url, name, properties=self.properties)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            return self._read_jdbc(spark, self.name)
        return spark.read.parquet(self.path)

    def _write(self, df: DataFrame, mode: str) -> None:
        if self.jdbc_url:
            writer = df.write
            if self.column_types and mode != "append":
                writer = writer.option("createTableColumnTypes", self.column_types)
            writer.jdbc(self.jdbc_url, self.name, mode=mode, properties=self.properties)
        else:
            df.write.mode(mode).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Drop and re-create the table with the rows of ``df``."""
        self._write(df, "overwrite")

    def create_if_absent(self, spark: SparkSession, schema: str) -> None:
        """Create an empty table with ``schema`` (DDL) unless it exists; never replaces one."""
        if not self.exists(spark):
            self._write(spark.createDataFrame([], schema), "ignore" if self.jdbc_url else "append")

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns to the table's own order by name."""
        target = self.read(df.sparkSession).schema
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target])
        self._write(aligned, "append")


def too_long(columns: list[str], limit: int) -> F.Column:
    """True when any of ``columns`` holds more than ``limit`` characters."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.char_length(c) > limit, F.lit(False))
    return cond
