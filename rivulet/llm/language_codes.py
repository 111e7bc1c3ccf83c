"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary naive Bayes
classifier over hashed three-byte n-grams separates the languages with a 1 from
those with a 0. A text's language is the codeword with the smallest loss, in
which confident bits weigh more; a close second makes the text ambiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

from rivulet.llm.texts import add_text_columns, read_documents
from rivulet.llm.training_rows import in_fold, sample_per_class

TRAINING_DOCS = 1_000       # labelled documents of each language that the classifiers learn from
BUCKETS = 1 << 15
PART = 1_000_000            # n-grams of a long text whose evidence is added up at once
SHARPNESS = 12.0            # of the loss, per unit of mean evidence of an n-gram
AMBIGUOUS_BELOW = 0.6       # score under which a text is flagged
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray       # languages x bits, +1 and -1
    evidence: np.ndarray    # buckets x bits


def codewords(count: int) -> np.ndarray:
    """One row of +1 and -1 per language: all ways to split few languages, else random splits."""
    if count <= 6:
        splits = np.arange(1, 2 ** (count - 1)) * 2 if count > 1 else np.arange(0)
        return np.where(splits[None, :] >> np.arange(count)[:, None] & 1, 1, -1)
    bits = 12 * int(np.ceil(np.log2(count)))
    drawn = np.random.default_rng(0).permuted(np.tile(np.arange(count) % 2, (bits, 1)), axis=1)
    return np.where(drawn.T, 1, -1)


def ngram_buckets(text: str) -> np.ndarray:
    b = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    mixed = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _add_counts():
    """Sums the counts of a language over one task's documents."""
    import pyarrow as pa

    def run(batches):
        sums: dict = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if has_letter(text):
                    found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                    sums[lang] = sums.get(lang, 0) + found
        if sums:
            yield pa.RecordBatch.from_pydict({
                "lang": list(sums), "counts": [s.astype("<i8").tobytes() for s in sums.values()]})
    return run


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from at most ``TRAINING_DOCS`` documents of each language; null languages are left out."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).cast("string").alias("lang"))
    chosen = sample_per_class(rows, "id", "lang", TRAINING_DOCS).select("id")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(lang).cast("string").alias("lang"),
                        F.col(text).alias("text")).where("lang is not null")
    schema = StructType([StructField("lang", StringType()), StructField("counts", BinaryType())])
    counted = texts.join(chosen, "id", "left_semi").select("lang", "text").mapInArrow(_add_counts(), schema)
    sums: dict = {}
    for row in counted.toLocalIterator():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.frombuffer(row["counts"], dtype="<i8")
    languages = sorted(sums)
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((BUCKETS, 0), dtype=np.float32))
    shares = np.stack([(sums[x] + 0.1) / (sums[x].sum() + 0.1 * BUCKETS) for x in languages])
    mean = lambda chosen: (chosen.T @ shares) / np.maximum(chosen.sum(axis=0), 1)[:, None]
    evidence = np.log(mean((codes > 0).astype(float))) - np.log(mean((codes < 0).astype(float))) \
        if codes.shape[1] else np.zeros((0, BUCKETS))
    return LanguageModel(languages, codes, evidence.T.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous`` of each whole text.

    A text that is null or has no letters is ``und`` with score 0, as is every
    text if no language was learned. Earlier columns with these names are replaced.
    """
    def start():
        def predict(value):
            if not model.languages or not has_letter(value):
                return UNKNOWN, 0.0, False
            buckets = ngram_buckets(value)
            parts = [buckets[i:i + PART] for i in range(0, len(buckets), PART)]
            margins = sum(model.evidence[p].sum(axis=0) for p in parts) / len(buckets)
            losses = np.logaddexp(0, -SHARPNESS * model.codes * margins).sum(axis=1)
            likely = np.exp(losses.min() - losses)
            best = int(losses.argmin())
            score = float(1 / likely.sum())
            return model.languages[best], score, score < AMBIGUOUS_BELOW
        return lambda texts: list(zip(*map(predict, texts))) if texts else [[], [], []]

    return add_text_columns(docs, text, start, StructType([
        StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()),
        StructField("lang_ambiguous", BooleanType())]))


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_documents(spark, folder)
    model = fit_languages(docs.where(~in_fold("doc_id", 4, 2)))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"))
