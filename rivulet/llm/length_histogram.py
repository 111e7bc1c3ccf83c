"""Token totals for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.llm.texts import add_text_columns, read_documents, written
from rivulet.llm.tokenizing import BYTE_BPE, encoder

LENGTHS_PER_GROUP = 4096    # suffix sums are taken within groups of lengths, then over the groups


def token_lengths(docs: DataFrame, text: str = "text", name: str = BYTE_BPE,
                  tokenizer_folder: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the encoded length of each whole text (0 for null)."""
    def start():
        encode = encoder(name, tokenizer_folder).encode
        return lambda texts: [[len(ids) // 4 for ids in encode(texts)]]

    return add_text_columns(docs, text, start, StructType([StructField("n_tokens", LongType())]))


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with what a context limit of that length would give.

    ``n_tokens``, ``docs`` (documents of that length), ``docs_beyond`` (longer
    ones), ``tokens`` (in documents of that length), ``tokens_within`` (all tokens
    if every document is cut at that length), ``tokens_cut`` (what the cut loses)
    and ``docs_share`` (share of documents that are no longer than this). Null
    lengths are left out; an empty table gives no rows.
    """
    counts = lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens")).agg(
        F.count("*").alias("docs")).withColumn("group", F.floor(F.col("n_tokens") / LENGTHS_PER_GROUP))
    counts = written(counts, "lengths")     # read twice below; the texts are encoded once
    groups = counts.groupBy("group").agg(F.sum("docs").alias("d"), F.sum(F.col("docs") * F.col("n_tokens")).alias("t"))
    after = Window.orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    groups = groups.select(
        "group", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("tokens_after"), F.sum("d").over(everything).alias("all_docs"),
        F.sum("t").over(everything).alias("all_tokens"))
    longer = Window.partitionBy("group").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    of_longer = lambda column: F.coalesce(F.sum(column).over(longer), F.lit(0))
    rows = counts.join(groups, "group").select(
        "n_tokens", "docs", (of_longer("docs") + F.col("docs_after")).alias("docs_beyond"),
        (F.col("docs") * F.col("n_tokens")).alias("tokens"),
        (of_longer(F.col("docs") * F.col("n_tokens")) + F.col("tokens_after")).alias("tokens_beyond"),
        "all_docs", "all_tokens")
    cut = F.col("tokens_beyond") - F.col("docs_beyond") * F.col("n_tokens")
    return rows.select("n_tokens", "docs", "docs_beyond", "tokens", (F.col("all_tokens") - cut).alias("tokens_within"),
                       cut.alias("tokens_cut"), ((F.col("all_docs") - F.col("docs_beyond")) / F.col("all_docs")).alias("docs_share"))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context, tokens): all tokens left when every document is cut at a limit, for any limits."""
    sums = [F.coalesce(F.sum(F.col("docs") * F.least("n_tokens", F.lit(x))), F.lit(0)).alias(str(x)) for x in limits]
    pairs = F.explode(F.array(*[F.struct(F.lit(x).cast("long").alias("context"), F.col(str(x)).alias("tokens"))
                                for x in limits]))
    return histogram.agg(*sums).select(pairs.alias("at")).select("at.*")


def length_at_share(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least this share of the documents doesn't exceed."""
    return histogram.where(F.col("docs_share") >= share).agg(F.min("n_tokens")).first()[0]


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram over all documents of a data folder."""
    return length_histogram(token_lengths(read_documents(spark, folder).select("text")))
