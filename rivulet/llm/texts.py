"""Run a Python function over the texts of a table, one Arrow batch at a time.

Ids and all other columns stay in Arrow form and pass through unchanged, so
nulls, 64-bit ids and extra columns survive. No shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.session import run_folder, ship_code

# Returns one list or array per new column for a list of texts.
Compute = Callable[[list[str | None]], list]


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_slices(batches: Iterator[pa.RecordBatch], rows: int | None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, len(batch), rows or max(1, len(batch))):
            yield batch.slice(at, rows)


def add_text_columns(df: DataFrame, text: str, start: Callable[[], Compute],
                     new: StructType, rows: int | None = None) -> DataFrame:
    """``df`` with the columns ``new``, computed from the column ``text``.

    ``start`` runs once per task and returns the function for the batches, which
    have at most ``rows`` rows if that is given. A column of ``df`` that has the
    name of a new one is replaced.
    """
    ship_code(df.sparkSession)
    taken = {field.name.lower() for field in new}
    kept = [c for c in df.columns if c.lower() not in taken or c == text]
    inner = [f"c{i}" for i in range(len(kept))]
    source = df.select(*[F.col(f"`{c}`").alias(i) for c, i in zip(kept, inner)])
    at = kept.index(text)
    added = StructType([*[field for field in source.schema], *new])
    kinds = _arrow_types(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in in_slices(batches, rows):
            columns = compute(batch.column(at).to_pylist())
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=kind)
                      for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=added.names)

    out = source.mapInArrow(run, added)
    named = [F.col(i).alias(c) for c, i in zip(kept, inner) if c.lower() not in taken]
    return out.select(*named, *[F.col(f"`{field.name}`") for field in new])


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type
    return [to_arrow_type(field.dataType) for field in schema]


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    files instead of computing ``df`` again.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
