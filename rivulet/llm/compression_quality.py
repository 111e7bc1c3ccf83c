"""Text quality from how well a text compresses with two zstandard dictionaries.

One dictionary is made of labelled good text and one of bad text. A text's
size under both, as a difference per byte, together with how far it shrinks at
all (repeated text shrinks to almost nothing with either), is calibrated to a
probability by a logistic regression on further labelled documents.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rivulet.llm.texts import add_text_columns, read_documents
from rivulet.llm.training_rows import in_fold, sample_per_class

DICTIONARY_DOCS = 400       # labelled documents of each class whose text fills its dictionary
DICTIONARY_SLICE = 300      # bytes taken of each
CALIBRATION_DOCS = 2_000    # further documents of each class that calibrate the score
KEEP_FROM = 0.3             # smallest score of a good document
LEVEL = 3

_SIZES = StructType([StructField("good_size", LongType()), StructField("bad_size", LongType()),
                     StructField("size", LongType())])
_SCORE = StructType([StructField("quality_score", DoubleType())])


class QualityModel(NamedTuple):
    good: bytes             # dictionary contents
    bad: bytes
    low: np.ndarray         # range of each measure among the calibration documents
    high: np.ndarray
    weights: np.ndarray


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in (good, bad):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_checksum=False,
                                             write_content_size=False, write_dict_id=False))
    return made


def _sizes(texts, compressors) -> np.ndarray:
    """Per text: its compressed size with either dictionary and its size in bytes."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    return np.array([(*(len(c.compress(b)) for c in compressors), len(b)) for b in encoded],
                    dtype=float).reshape(-1, 3)


def _measures(sizes: np.ndarray) -> np.ndarray:
    """The size difference per byte, the log of the compressed share and the log of the size."""
    good, bad, size = sizes.T
    size = np.maximum(size, 1)
    return np.stack([20 * (bad - good) / size, np.log(np.minimum(good, bad) / size + 0.01),
                     np.log(size) / 5], axis=1)


def _design(measures: np.ndarray) -> np.ndarray:
    d, shrunk, size = measures.T
    return np.stack([np.ones(len(d)), d, shrunk, size, d * d, shrunk * shrunk, d * shrunk,
                     d * size, shrunk * size], axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit_weights(design: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted ridge logistic regression by Newton steps, halved while they don't help."""
    ridge = 1e-2

    def loss(w):
        z = np.clip(design @ w, -500, 500)
        return (weight * (np.logaddexp(0, z) - label * z)).sum() + ridge * w @ w / 2

    w = np.zeros(design.shape[1])
    for _ in range(100):
        p = _logistic(design @ w)
        slope = design.T @ (weight * (label - p)) - ridge * w
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _dictionary(texts: list[str], shared: set[str]) -> bytes:
    """A slice of each text, without the lines that several sampled documents have."""
    slices = []
    for text in texts:
        own = "\n".join(x for x in text.split("\n") if x not in shared).encode("utf-8", "replace")
        slices.append(own[:DICTIONARY_SLICE])
    return b"\n".join(s for s in slices if s)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Fit the dictionaries and the calibration on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad; other values are left
    out). With labels of one class only, every text scores the share of good
    labels; without labels, 0.5.
    """
    usable = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where(
        "label in (0, 1)")
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    for_dictionary = min([DICTIONARY_DOCS, *(n // 2 for n in totals.values())])
    chosen = sample_per_class(usable, "id", "label", DICTIONARY_DOCS + CALIBRATION_DOCS)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    # The sample is bounded by its parameters, so it is small enough to broadcast.
    rows = texts.join(F.broadcast(chosen), "id")
    room = F.greatest(F.length("text") - 2_000, F.lit(1))
    sliced = rows.where(F.col("sample_rank") <= for_dictionary).select(
        "label", "id", F.substring("text", F.pmod(F.xxhash64("id"), room).cast("int") + 1, F.lit(2_000)).alias("part"))
    parts = sorted((r["label"], r["id"], r["part"]) for r in sliced.collect())
    lines = Counter(x for _, _, part in parts for x in set(part.split("\n")))
    shared = {x for x, n in lines.items() if n > 1}
    good, bad = (_dictionary([p for y, _, p in parts if y == kind], shared) for kind in (1, 0))
    if len(good) < 8 or len(bad) < 8:  # zstandard takes no shorter dictionary
        share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
        return QualityModel(b"", b"", np.zeros(3), np.zeros(3), np.array([np.log(share / (1 - share))]))

    def start():
        compressors = _compressors(good, bad)
        return lambda batch: list(_sizes(batch, compressors).astype(np.int64).T)

    rest = rows.where(F.col("sample_rank") > for_dictionary)
    sized = add_text_columns(rest.select("label", "text"), "text", start, _SIZES).drop("text").collect()
    table = np.array(sized, dtype=float).reshape(-1, 4)
    table = table[table[:, 3] > 0]
    measures, label_of = _measures(table[:, 1:]), table[:, 0]
    weight = np.where(label_of == 1, totals[1] / max(1, (label_of == 1).sum()),
                      totals[0] / max(1, (label_of == 0).sum()))
    return QualityModel(good, bad, measures.min(axis=0), measures.max(axis=0),
                        _fit_weights(_design(measures), label_of, weight / weight.mean()))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) of each whole text.

    A null text or one without words scores 0. All rows and all other columns
    are kept; an earlier column ``quality_score`` is replaced.
    """
    def start():
        compressors = _compressors(model.good, model.bad) if model.good else None

        def compute(texts):
            if compressors:
                measures = np.clip(_measures(_sizes(texts, compressors)), model.low, model.high)
                scores = _logistic(_design(measures) @ model.weights)
            else:
                scores = np.full(len(texts), _logistic(model.weights[0]))
            return [[float(s) if t and not t.isspace() else 0.0 for s, t in zip(scores, texts)]]
        return compute

    return add_text_columns(docs, text, start, _SCORE)


def held_out_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"))
