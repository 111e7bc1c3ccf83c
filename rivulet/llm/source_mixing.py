"""Mix sources, languages and topics to target weights.

Tokens are summed per cell (source, language, topic). Iterative proportional
fitting rakes the cell weights until they match the target share of every
source, language and topic. Each document is then drawn at a rate that follows
its cell's weight, so the drawn tokens meet the targets. A cell that has fewer
tokens than its weight asks for is repeated: a rate of 2.3 gives two copies of
each document, and a third of three in ten. No document comes more than
``MOST_COPIES`` times; what a cell lacks then is spread over the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, written

MARGINS = ("source", "lang", "topic")
FLATTEN = 0.8               # a target share is proportional to the actual share to this power
KEEP_TOKENS = 0.8           # tokens of a mix, copies included, as a share of all tokens
MOST_COPIES = 20            # of one document in a mix
FITS = 0.0005               # share of all tokens by which a margin may miss its targets
BROADCAST_CELLS = 20_000    # cells up to this number (1 MB) are broadcast to the documents

# Words that mark a topic; the first topic with a match counts.
TOPICS = {
    "legal": r"licen[sc]e|copyright|rights reserved",
    "contact": r"@[a-z0-9-]+\.[a-z]|\+[0-9]{2}",
    "code": r"(?:def|class|function|import) [a-z_]+|[{};]\s*\n",
}


def topic_of(text: str | Column) -> Column:
    """A coarse topic by marker words; ``general`` without one."""
    lower = F.lower(F.col(text) if isinstance(text, str) else text)
    return reduce(lambda rest, t: F.when(lower.rlike(t[1]), t[0]).otherwise(rest),
                  reversed(TOPICS.items()), F.lit("general"))


def token_estimate(text: str | Column) -> Column:
    """Tokens of a text at four UTF-8 bytes each, and its end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)) / 4 + 1


def rake(cells: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """``cells`` with ``weight``, fitted to the target share of every margin's value.

    ``cells`` has the columns of ``MARGINS`` and ``tokens``. ``targets`` gives for a
    margin a table (value, share); values without a share get none. A margin
    that isn't given is flattened: rare values gain, frequent ones lose. Raking goes on
    until every margin fits, or until targets that contradict each other bring it no closer.
    """
    all_tokens = cells.agg(F.sum("tokens")).first()[0] or 1.0
    for margin in MARGINS:
        if targets and margin in targets:
            share = targets[margin].select(F.col("value").alias(margin), F.col("share").alias("wanted"))
            cells = cells.join(share, margin, "left").fillna(0.0, ["wanted"])
        else:
            actual = F.sum("tokens").over(Window.partitionBy(margin)) / all_tokens
            cells = cells.withColumn("wanted", F.pow(actual, FLATTEN))
        cells = cells.withColumnRenamed("wanted", f"{margin}_target")
    cells = written(cells.withColumn("weight", F.col("tokens")), "mixing")
    # Targets that aren't shares of one yet are scaled by the sum over their values.
    sums = {m: cells.groupBy(m).agg(F.first(f"{m}_target").alias("t")).agg(F.sum("t")).first()[0] or 1.0
            for m in MARGINS}
    now = {m: F.sum("weight").over(Window.partitionBy(m)) for m in MARGINS}
    wanted = {m: F.col(f"{m}_target") / sums[m] * all_tokens for m in MARGINS}
    before = float("inf")
    while True:
        for margin in 3 * MARGINS:
            cells = cells.withColumn("weight", F.when(now[margin] > 0, F.col("weight") * wanted[margin] / now[margin]).otherwise(0.0))
        cells = written(cells, "mixing")
        misses = cells.select(F.greatest(*[F.abs(now[m] - wanted[m]) for m in MARGINS]).alias("miss"))
        miss = (misses.agg(F.max("miss")).first()[0] or 0.0) / all_tokens
        if miss <= FITS or miss > 0.9 * before:
            return cells.select(*MARGINS, "tokens", "weight")
        before = miss


def draw_rates(cells: DataFrame, keep: float = KEEP_TOKENS, most: float = MOST_COPIES) -> DataFrame:
    """``cells`` with ``rate``, the expected copies of each document, and ``wanted_rate``.

    Rates are proportional to weight per token, so that the expected tokens are the
    share ``keep`` of all. Where that asks for more than ``most`` copies, the rate is
    ``most`` and the other cells' rates rise; ``wanted_rate`` shows what was asked for.
    """
    tokens, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    first = scale = keep * tokens / weight if weight else 0.0
    each = F.col("weight") / F.col("tokens")
    while scale:
        full = each * scale >= most
        at_most, rest = cells.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (keep * tokens - most * (at_most or 0.0)) / rest if rest else scale
        if higher <= scale * (1 + 1e-9):
            break
        scale = higher
    return cells.withColumns({"rate": F.least(each * scale, F.lit(float(most))), "wanted_rate": each * first})


def _keys(doc_id: str, text: str, source: str, lang: str, topic: str | None = None) -> list[Column]:
    """The cell of a document, its tokens, and the ``unit`` in [0, 1) that decides its draw."""
    key, body = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    draw = F.xxhash64(F.lit("mix"), key, F.when(key.isNull(), body))
    return [F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("(none)")).alias("source"),
            F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("(none)")).alias("lang"),
            F.coalesce(F.col(f"`{topic}`").cast("string") if topic else topic_of(body), F.lit("general")).alias("topic"),
            token_estimate(body).alias("tokens"),
            (F.pmod(draw, F.lit(1 << 30)) / float(1 << 30)).alias("unit")]


def _with_copies(rows: DataFrame, targets: dict[str, DataFrame] | None, keep: float) -> DataFrame:
    """``rows``, which have the columns of ``_keys``, with ``rate`` and ``copies``."""
    cells = written(draw_rates(rake(
        rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), targets), keep), "mixing")
    small = cells.select(*MARGINS, "rate", "wanted_rate")
    if cells.count() <= BROADCAST_CELLS:
        small = F.broadcast(small)
    whole = F.floor("rate")
    copies = whole + (F.col("unit") < F.col("rate") - whole).cast("int")
    return rows.join(small, list(MARGINS)).withColumn("copies", copies.cast("int"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  lang: str = "lang", targets: dict[str, DataFrame] | None = None,
                  keep: float = KEEP_TOKENS, topic: str | None = None) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, rate, wanted_rate, copies, kept) for every row of ``docs``.

    The mix has ``copies`` of the document; ``kept`` tells whether there are any. Topics
    come from the column ``topic``, or from marker words in the text without one.
    The draw depends on the id alone, so a rerun draws the same documents and
    repeated rows of a cell share their fate; without an id it depends on the
    text. A null source or language is a value of its own, ``(none)``. A null text
    has one token. Other columns are ignored, and an empty table gives an empty
    result.
    """
    rows = written(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), *_keys(doc_id, text, source, lang, topic)), "mixing")
    return _with_copies(rows, targets, keep).select(
        "doc_id", *MARGINS, "tokens", "rate", "wanted_rate", "copies", (F.col("copies") > 0).alias("kept"))


def draw_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                   lang: str = "lang", targets: dict[str, DataFrame] | None = None,
                   keep: float = KEEP_TOKENS, topic: str | None = None) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as ``mix_documents`` says."""
    rows = docs.select(F.struct("*").alias("row"), *_keys(doc_id, text, source, lang, topic))
    return _with_copies(rows, targets, keep).select(
        "row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The draw over all documents of a data folder."""
    return mix_documents(read_documents(spark, folder))
