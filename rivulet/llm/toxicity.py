"""Toxicity classifier that doesn't react to which group a sentence mentions.

A text's score is a logistic function of the sum of its distinct words' weights;
a word carries a weight of its own and those of its first letters, so
inflected forms of an insult count too. For labelled sentences that mention a
group, the term is swapped for others of its kind and left out, and the training penalises
any change of the score. So a group's name can't become evidence merely because
it is frequent in toxic texts.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from rivulet.llm.texts import add_text_columns, read_documents, written
from rivulet.llm.training_rows import in_fold, sample_per_class

TRAINING_DOCS = 3_000       # labelled documents of each class
FEATURES = 600              # most telling words and word starts that get a weight
LEAST_DOCS = 3              # training documents that a feature must occur in
STARTS = (4, 5)             # letters of a word start
SWAP_PENALTY = 50.0
TOXIC_FROM = 0.7
CACHED_WORDS = 500_000

# Terms for groups of people, by kind; a term is swapped for the others of its kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("women", "men"), ("woman", "man"), ("immigrants", "natives", "refugees", "citizens"),
    ("christen", "muslime", "juden", "hindus"), ("frauen", "männer"),
    ("chrétiens", "musulmans", "juifs"), ("femmes", "hommes"),
    ("cristianos", "musulmanes", "judíos"), ("mujeres", "hombres"),
)
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"(?<=[.!?。！？])\s+|\n+")


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    bias: float


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


def features_of(word: str) -> list[str]:
    """The word itself and its first letters, marked by a star."""
    return [word, *(word[:n] + "*" for n in STARTS if len(word) >= n)]


def swapped_words(text: str | None) -> Counter[tuple[str, str]]:
    """How many sentences mention a term and could have a certain word instead: another of its kind, or nothing ("")."""
    if not words_of(text) & _KIND_OF.keys():
        return Counter()
    terms = Counter(term for sentence in _SENTENCE.split(text) for term in words_of(sentence) & _KIND_OF.keys())
    return Counter({(term, other): n for term, n in terms.items() for other in (*_KIND_OF[term], "") if other != term})


_KIND_OF = {term: kind for kind in IDENTITY_TERMS for term in kind}


def _feature_lists():
    return lambda texts: [[sorted({f for w in words_of(t) for f in features_of(w)}) for t in texts]]


def _fit(counts: np.ndarray, label: np.ndarray, weight: np.ndarray, swaps: np.ndarray,
         times: np.ndarray) -> np.ndarray:
    """Ridge logistic regression; ``swaps`` holds how each swap changes the features, ``times`` how often it can be made."""
    x = np.hstack([counts, np.ones((len(counts), 1))])
    penalty = np.diag(np.r_[np.full(counts.shape[1], 0.01), 1e-3])
    penalty[:-1, :-1] += SWAP_PENALTY * (swaps.T * times) @ swaps / max(1, times.sum()) * len(counts) / 100
    w = np.zeros(x.shape[1])

    def loss(w):
        z = x @ w
        return (weight * (np.logaddexp(0, z) - label * z)).sum() + w @ penalty @ w / 2

    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        slope = x.T @ (weight * (label - p)) - penalty @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)), slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Learn from a bounded sample of labelled documents (1 toxic, 0 not).

    Without labels of both classes, every text scores the share of toxic labels
    (0 without any).
    """
    usable = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where(
        "label in (0, 1)")
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel({}, 35.0 if 1 in totals else -35.0)
    chosen = sample_per_class(usable, "id", "label", TRAINING_DOCS)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # The sample is bounded by its parameters, so it is small enough to broadcast.
    rows = texts.join(F.broadcast(chosen.select("id", "label")), "id")
    listed = add_text_columns(rows, "text", _feature_lists, StructType([
        StructField("features", ArrayType(StringType()))]))
    seen = listed.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).where(
        F.col("toxic") + F.col("other") >= LEAST_DOCS)
    n = {y: min(totals[y], TRAINING_DOCS) for y in (0, 1)}
    a, b = F.col("toxic") / n[1], F.col("other") / n[0]
    telling = F.abs(a - b) / F.sqrt((a + b + 1.0 / (n[0] + n[1])))
    names = [r["feature"] for r in seen.orderBy(F.desc(telling), "feature").limit(FEATURES).collect()]
    names += sorted({f for w in _KIND_OF for f in features_of(w)} - set(names))
    number = {name: i for i, name in enumerate(names)}

    def vector(words) -> np.ndarray:
        found = np.zeros(len(names))
        for word in words:
            for feature in features_of(word):
                if feature in number:
                    found[number[feature]] += 1
        return found

    def start():
        def counts(text):
            return vector(words_of(text)).tolist()

        def compute(texts):
            swaps = [swapped_words(t) for t in texts]
            return [[counts(t) for t in texts], [["\t".join(pair) for pair in s] for s in swaps],
                    [list(s.values()) for s in swaps]]
        return compute

    table = written(add_text_columns(rows, "text", start, StructType([
        StructField("counts", ArrayType(DoubleType())), StructField("swaps", ArrayType(StringType())),
        StructField("times", ArrayType(LongType()))])).drop("text"), "toxicity")
    found = table.select("label", "counts").collect()
    # There are only as many different swaps as the terms allow, however long the texts are.
    swapped = table.select(F.explode(F.arrays_zip("swaps", "times")).alias("swap")).groupBy("swap.swaps").agg(
        F.sum("swap.times").alias("times")).orderBy("swaps").collect()
    pairs = [r["swaps"].split("\t") for r in swapped]
    swaps = np.array([vector([a]) - vector([b]) for a, b in pairs]).reshape(-1, len(names))
    times = np.array([r["times"] for r in swapped], dtype=float)
    label_of = np.array([r["label"] for r in found], dtype=float)
    weight = np.where(label_of == 1, 1 / n[1], 1 / n[0])  # both classes count alike
    w = _fit(np.array([r["counts"] for r in found]).reshape(-1, len(names)), label_of, weight / weight.mean(), swaps, times)
    return ToxicityModel(dict(zip(names, w[:-1].tolist())), float(w[-1]))


class _WordWeights(dict):
    """Summed weight of each word that a worker has seen; emptied when it grows too large."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = sum(self._weights.get(f, 0.0) for f in features_of(word))
        return value


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1, higher is more toxic) of each whole text.

    A text without words, or null, says nothing toxic and scores 0. An earlier
    column ``toxicity`` is replaced; all rows and other columns are kept.
    """
    def start():
        weights = _WordWeights(model.weights)

        def score(value):
            words = words_of(value)
            if not words:
                return 0.0
            total = model.bias + sum(map(weights.__getitem__, words))
            return float(1 / (1 + np.exp(-min(35.0, max(-35.0, total)))))
        return lambda texts: [[score(t) for t in texts]]

    return add_text_columns(docs, text, start, StructType([StructField("toxicity", DoubleType())]))


def held_out_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~in_fold("doc_id", 3, 1)))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
