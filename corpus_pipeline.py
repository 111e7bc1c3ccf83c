"""A corpus pipeline: from raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents`` (and ``labels``, to fit the quality
classifier) from a data folder and applies ``STAGES`` in order. Every stage works
on all that the one before it kept; its result is written to the shared
checkpoint folder and read back. The filtering stages return all columns that
they got, under the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.compression_quality import KEEP_FROM, fit_quality, score_quality
from rivulet.llm.line_cleaning import judge_texts
from rivulet.llm.membership import with_ids, without_ids
from rivulet.llm.near_duplicates import near_duplicates
from rivulet.llm.packing import pack_documents
from rivulet.llm.source_mixing import draw_documents
from rivulet.llm.texts import read_documents, written
from rivulet.llm.training_rows import in_fold


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` under names that no operator uses for its results."""
    return docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier scores as bad."""
    labels = read_documents(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~in_fold("doc_id", 5, 0)))
    rows = _numbered(docs)
    scored = score_quality(rows, model, rows.columns[docs.columns.index("text")])
    return scored.where(F.col("quality_score") >= KEEP_FROM).select(*rows.columns).toDF(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines from the texts, and documents that break the quality rules."""
    rows = _numbered(docs)
    text = rows.columns[docs.columns.index("text")]
    judged = judge_texts(rows, text).where("kept").withColumn(text, F.coalesce("clean_text", text))
    if "n_chars" in docs.columns:
        n_chars = rows.columns[docs.columns.index("n_chars")]
        judged = judged.withColumn(n_chars, F.length(text).cast(rows.schema[n_chars].dataType))
    return judged.select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents without words or without an id stay, and of repeated ids one row.
    """
    found = written(near_duplicates(docs), "near-duplicates")
    left = without_ids(docs, "doc_id", found.where("not kept").select("doc_id"))
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = with_ids(left, "doc_id", repeated).join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without_ids(left, "doc_id", repeated).unionByName(once)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares;
    those of rare ones can come more than once."""
    return draw_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
