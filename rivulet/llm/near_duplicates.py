"""Near-duplicate documents by bottom-k sketches.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least ``SIMILARITY``. One hash function orders all
shingles; a document's sketch is its ``SKETCH_SIZE`` smallest hashes.

1. Documents with equal sets form one class, and only classes go on.
2. Inverted lists of the retained hashes give the overlaps. The sketch of the
   union of two linked sets holds ``SKETCH_SIZE`` values, each of them shared
   with a chance of at least 0.75, so linked sketches share ``LEAST_SHARED``
   values or more, but for a chance of about one in ten million. Each class
   may therefore leave out its ``LEAST_SHARED - 1`` most frequent hashes and
   still meet every linked class in a list of its rarer ones. This is what
   keeps passages that many documents share from making candidates.
3. The class whose hashes are the most frequent leads a list. All classes
   that a leader has met form a group, and a large group is cut into blocks.
4. In each pair of blocks, an estimate from the union of two sketches rules out
   most pairs, and the full sets confirm the rest. A block returns a spanning forest of its links,
   never all pairs.
5. Connected components of the links give the groups of near duplicates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from rivulet.llm.components import connected_components
from rivulet.llm.membership import with_ids
from rivulet.llm.shingles import WordHashes, shingle_hashes
from rivulet.llm.texts import add_text_columns, read_documents, written

SIMILARITY = 75             # percent
SKETCH_SIZE = 64
LEAST_SHARED = 28
BLOCK_SHINGLES = 200_000    # a block of a group holds about so many shingles (1.6 MB) at most,
BLOCK_CLASSES = 400         # and so many classes
TEXTS_AT_ONCE = 500         # whose full sets a task holds together

_FEATURES = StructType([
    StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
    StructField("sketch", ArrayType(LongType()))])
_SET = StructType([StructField("shingles", BinaryType())])


def _sketch_texts():
    known = WordHashes()

    def compute(texts):
        sets = [shingle_hashes(t, known) for t in texts]
        return [[len(s) for s in sets],
                [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                [s[:SKETCH_SIZE].view(np.int64) for s in sets]]
    return compute


def _shingle_texts():
    known = WordHashes()
    return lambda texts: [[shingle_hashes(t, known).tobytes() for t in texts]]


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """(leader, member): classes that share a list of rarer retained hashes."""
    needed = F.least(F.lit(LEAST_SHARED), F.ceil(F.col("n_shingles") * SIMILARITY / 100))
    postings = classes.select("class_id", needed.cast("int").alias("needed"), F.explode("sketch").alias("hash"))
    counts = written(postings.groupBy("hash").agg(F.count("*").alias("classes")).where("classes > 1"), "near-duplicates")
    by_class = Window.partitionBy("class_id")
    # Most hashes occur once; as far as the bits of the others tell them apart, they stay where they are.
    rarer = with_ids(postings, "hash", counts.select("hash")).join(counts, "hash").select(
        "class_id", "hash", "needed",
        F.sum(F.log("classes")).over(by_class).alias("centrality"),
        F.row_number().over(by_class.orderBy(F.desc("classes"), "hash")).alias("position")
    ).where("position >= needed").select("class_id", "hash", "centrality")
    rarer = written(rarer, "near-duplicates")
    leaders = rarer.groupBy("hash").agg(
        F.max(F.struct("centrality", "class_id")).alias("top"), F.count("*").alias("classes")
    ).where("classes > 1").select("hash", F.col("top.class_id").alias("leader"))
    met = rarer.join(leaders, "hash").where("leader <> class_id").select(
        "leader", F.col("class_id").alias("member")).distinct()
    return written(met, "near-duplicates")


def _block_links(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the links between the two blocks (or within one)."""
    block = block.sort_values("member")
    sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    # What both sketches retain bounds the shared part of the union's sketch from above.
    retained = _shared_counts([s[:SKETCH_SIZE] for s in sets])
    least = np.minimum(LEAST_SHARED, np.ceil(sizes * SIMILARITY / 100))
    likely = retained >= np.maximum(least[:, None], least[None, :])
    if key[1] != key[2]:
        side = block["block"].to_numpy()
        likely &= side[:, None] != side[None, :]
    np.fill_diagonal(likely, False)
    left = np.flatnonzero(likely.any(axis=1))
    if not len(left):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    ids, sizes, likely = block["member"].to_numpy()[left], sizes[left], likely[np.ix_(left, left)]
    shared = _shared_counts([sets[i] for i in left])
    linked = likely & (100 * shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared))
    root, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        for j in i + 1 + np.flatnonzero(linked[i, i + 1:]):
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, from 0/1 matrices of a few thousand shingles each."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    frequent = counts > 1
    number = np.cumsum(frequent) - 1
    keep = frequent[columns]
    rows, columns = rows[keep], number[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(256, 4_000_000 // len(sets))
    for first in range(0, int(frequent.sum()), width):
        a, b = np.searchsorted(columns, [first, first + width])
        has = np.zeros((len(sets), min(width, int(frequent.sum()) - first)), dtype=np.float32)
        has[rows[a:b], columns[a:b] - first] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def _links(docs: DataFrame, doc_id: str, text: str, classes: DataFrame) -> DataFrame:
    met = _candidate_groups(classes)
    members = met.union(met.select("leader", "leader").distinct())
    sizes = classes.select(F.col("class_id").alias("member"), "n_shingles")
    members = written(members.join(sizes, "member"), "near-duplicates")
    blocks = members.groupBy("leader").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES,
                          F.count("*") / BLOCK_CLASSES)).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "leader").withColumn("block", mine).select(
        "leader", "member", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("leader", "member", "block", F.least("block", "other").alias("first"),
             F.greatest("block", "other").alias("second"))
    wanted = members.select(F.col("member").alias("id")).distinct()
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    sets = add_text_columns(with_ids(texts, "id", wanted), "text", _shingle_texts, _SET, TEXTS_AT_ONCE)
    full = placed.join(sets.select(F.col("id").alias("member"), "shingles"), "member")
    return full.groupBy("leader", "first", "second").applyInPandas(_block_links, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``doc_id`` is an integer that names one document. ``component_id`` is the
    smallest id that links reach, the row's own id included; ``kept`` marks the
    rows that have that id. A text that is null or has no words has no
    shingles and no links. A null id stands alone: its ``component_id`` is null
    and it is kept. Repeated rows are returned as often as they come in. Other
    columns are ignored. An empty table gives an empty result.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                         F.col(f"`{text}`").alias("text"))
    features = written(add_text_columns(source, "text", _sketch_texts, _FEATURES, TEXTS_AT_ONCE).drop("text"),
                       "near-duplicates")
    classes = features.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")).select(
        "set_key", F.col("first.doc_id").alias("class_id"), "first.n_shingles", "first.sketch")
    classes = written(classes, "near-duplicates")
    components = connected_components(_links(source, "doc_id", "text", classes))
    named = classes.select("set_key", "class_id").join(
        components, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "class_id").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return features.drop("sketch").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate texts among all documents of a data folder."""
    return near_duplicates(read_documents(spark, folder))
