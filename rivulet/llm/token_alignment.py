"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens. Offsets where a token of each
ends cut the text into groups, and two tokens are linked when their byte ranges
overlap. Links counted over the whole corpus tell which token of one vocabulary
stands for which of the other.

Groups are found by skipping along the diagonal. As long as tokens pair up one
to one, the two lists of end offsets agree at a constant shift between their
indices, so stretches of doubling length are compared at once. Where they
disagree, the few tokens up to the next common end are walked one by one, and
the shift is updated.

The most frequent pairs of ids, up to ``SENT_PAIRS``, are sent to every task with
their counts. Links of rarer pairs are joined to the counts instead.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tiktoken import Encoding

from rivulet.llm.texts import add_text_columns, in_slices, read_documents, written
from rivulet.llm.tokenizing import BYTE_BPE, tokenizer_file

PIECE_BPE = "piece_bpe_32k.model"
SENT_PAIRS = 1_000_000      # 17 MB
CACHED_WORDS = 250_000      # about 50 MB
ROWS = 500                  # documents that a task holds the links of at once
HELD_PAIRS = 200_000        # distinct pairs that a task adds up before it passes them on
PART = 500_000              # characters of a long text that are aligned at once

_BETWEEN_WORDS = re.compile(r"(?<=[a-zA-Z,.]) (?=[a-zA-Z])")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class PieceEncoder:
    """Ids of a sentencepiece model. No piece reaches over a single space, so words are remembered."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]
        self._starts_word = np.array([t.startswith(b" ") for t in self.tokens])
        self._known: dict[str, bytes] = {}
        self._changed: set[str] = set()     # words whose bytes the model doesn't keep

    def _ids(self, text: str) -> np.ndarray | None:
        """The text's ids, or None if their bytes differ from the text's."""
        ids = self._model.encode(text, num_threads=1)
        kept = b"".join(map(self.tokens.__getitem__, ids)) == (" " + text).encode("utf-8", "replace")
        return np.array(ids, dtype="<u4") if kept else None

    def _learn(self, words: list[str]) -> None:
        ids = self._ids(" ".join(words))
        if ids is not None:
            ends, data, start = [*np.flatnonzero(self._starts_word[ids])[1:].tolist(), len(ids)], ids.tobytes(), 0
            for word, end in zip(words, ends, strict=True):
                self._known[word] = data[start:4 * end]
                start = 4 * end
        elif len(words) > 1:
            self._learn(words[::2])
            self._learn(words[1::2])
        else:
            self._known[words[0]] = b""
            self._changed.add(words[0])

    def encode(self, text: str) -> np.ndarray | None:
        """The ids of a text, or None if their bytes differ from those of a space and the text."""
        if "  " in text or "▁" in text or text[0] == " " or text[-1] == " ":
            return self._ids(text)
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
            self._changed.clear()
        words = text.split(" ")
        new = set(words).difference(self._known)
        if new:
            self._learn(list(new))
        if self._changed and not self._changed.isdisjoint(words):
            return None
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype="<u4")


# How the byte-level vocabulary cuts a text before it merges bytes.
BYTE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary.

    Such a file writes printable Latin-1 bytes as themselves and all others, in
    order, as the characters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    special = {token["id"] for token in settings["added_tokens"]}
    tokens = {i: bytes(map(value.__getitem__, t)) for t, i in settings["model"]["vocab"].items() if i not in special}
    return [tokens[i] for i in range(len(tokens))]


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple:
    """(last_a, last_b, link_a, link_b) for two rising lists of offsets with the same last one.

    ``last_a`` and ``last_b`` mark the tokens that end a group; ``link_a`` and
    ``link_b`` are the indices of linked tokens.
    """
    x, y = ends_a.astype("<u8").tobytes(), ends_b.astype("<u8").tobytes()
    a, b, size = ends_a.tolist(), ends_b.tolist(), len(x)
    i = j = 0                               # bytes into x and y: eight for each token
    link_a, link_b = [], []                 # those in groups of more than two tokens
    while True:
        step = 8
        while i < size and x[i:i + step] == y[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        if i >= size:
            break
        while step > 8:                     # the stretch that failed holds the first difference
            step //= 2
            if x[i:i + step] == y[j:j + step]:
                i, j = i + step, j + step
        p, q = i // 8, j // 8
        end_a, end_b = a[p], b[q]
        while end_a != end_b:
            link_a.append(p)
            link_b.append(q)
            if end_a < end_b:
                p += 1
                end_a = a[p]
            else:
                q += 1
                end_b = b[q]
        link_a.append(p)
        link_b.append(q)
        i, j = 8 * p + 8, 8 * q + 8
    link_a, link_b = np.array(link_a, dtype="i8"), np.array(link_b, dtype="i8")
    last_a, last_b = np.ones(len(a), dtype=bool), np.ones(len(b), dtype=bool)
    single_a, single_b = last_a.copy(), last_b.copy()
    single_a[link_a] = single_b[link_b] = False
    # Within a group, one link follows another by a step on one side; the token left there isn't the last.
    last_a[link_a[:-1][link_b[1:] == link_b[:-1]]] = False
    last_b[link_b[:-1][link_a[1:] == link_a[:-1]]] = False
    return (last_a, last_b, np.concatenate([np.flatnonzero(single_a), link_a]),
            np.concatenate([np.flatnonzero(single_b), link_b]))


def _parts(text: str) -> Iterator[str]:
    """A long text, cut at single spaces between words, where both tokenizers cut as well."""
    start = 0
    while len(text) - start > PART:
        space = _BETWEEN_WORDS.search(text, start + PART)
        if not space:
            break
        yield text[start:space.start()]
        start = space.end()
    yield text[start:]


def _pair_codes(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> np.ndarray:
    if size_a * size_b > 2 ** 32:
        raise ValueError("the two vocabularies have more pairs of ids than 32 bits can number")
    return a * np.uint32(size_b) + b


class _Aligner:
    def __init__(self, folder: str | None):
        self.pieces = PieceEncoder(tokenizer_file(PIECE_BPE, folder))
        tokens_a, tokens_b = byte_level_tokens(tokenizer_file(BYTE_BPE, folder)), self.pieces.tokens
        # Ids rise in the order of the merges, so they serve as ranks.
        self.byte_level = Encoding(BYTE_BPE, pat_str=BYTE_PATTERN, special_tokens={},
                                   mergeable_ranks={token: i for i, token in enumerate(tokens_a)})
        self.size_a, self.size_b = (np.array(list(map(len, t))) for t in (tokens_a, tokens_b))
        # How an id is written within its group, and at the end of its side of the group.
        self.shown_a, self.shown_b = (
            np.array([f"{i}{mark}" for mark in marks for i in range(len(tokens))], dtype=object)
            for tokens, marks in ((tokens_a, ",|"), (tokens_b, ",;")))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids, or None if one of them doesn't keep the text's bytes."""
        b = self.pieces.encode(text)
        if b is None:
            return None
        a = np.array(self.byte_level.encode_ordinary(" " + text), dtype="<u4")
        # A byte-level tokenizer changes no byte; it could only leave some out.
        return (a, b) if self.size_a[a].sum() == self.size_b[b].sum() else None

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray]:
        """The number of groups, their text, and a code for each link's pair of ids."""
        last_a, last_b, link_a, link_b = align(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        before_b = np.concatenate([[0], upto_b])
        shown = np.empty(len(a) + len(b), dtype=object)
        shown[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = self.shown_a[a + len(self.size_a) * last_a]
        shown[np.arange(len(b)) + upto_a[np.cumsum(last_b) - last_b]] = self.shown_b[b + len(self.size_b) * last_b]
        return len(upto_a), "".join(shown.tolist()), _pair_codes(a[link_a], b[link_b], len(self.size_a), len(self.size_b))

    def __call__(self, texts: list[str | None]) -> list[list]:
        return [list(column) for column in zip(*map(self.describe, texts))] or [[]] * 6

    def describe(self, text: str | None) -> tuple:
        parts = [self.tokens(part) for part in _parts(text)] if text else [None]
        if any(part is None for part in parts):
            return 0, 0, 0, 0, "", b""
        totals, digest, links = np.zeros(4, dtype=int), hashlib.sha256(), []
        for n, (a, b) in enumerate(parts, 1):
            count, shown, codes = self.groups(a, b)
            totals += (len(a), len(b), count, len(codes))
            digest.update((shown if n < len(parts) else shown[:-1]).encode())
            links.append(codes.tobytes())
        return *totals.tolist(), digest.hexdigest(), b"".join(links)


_ALIGNED = StructType([*[StructField(c, LongType()) for c in _COUNTS],
                       StructField("groups_sha256", StringType()), StructField("links", BinaryType())])


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a column of links, and where each row's end."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype="<u4"), np.cumsum([0, *(len(r) // 4 for r in rows)])


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, links = np.empty(0, dtype="i8"), np.empty(0, dtype="i8")
    for batch in in_slices(batches, ROWS):
        codes, counts = np.unique(_codes(batch.column(0))[0], return_counts=True)
        pairs, at = np.unique(np.concatenate([pairs, codes.astype("i8")]), return_inverse=True)
        links = np.bincount(at, np.concatenate([links, counts])).astype("i8")
        if len(pairs) > HELD_PAIRS:
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], names=["pair", "links"])
            pairs, links = pairs[:0], links[:0]
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], names=["pair", "links"])


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, links, best): how many links hold each pair of ids, and whether no pair with its second id has more."""
    counts = aligned.select("links").mapInArrow(_count_codes, "pair long, links long").groupBy("pair").agg(
        F.sum("links").alias("links"))
    same = Window.partitionBy(F.col("pair") % size_b)
    return counts.withColumn("best", F.col("links") == F.max("links").over(same))


def _most_frequent(pairs: DataFrame) -> tuple[DataFrame, bool]:
    """At most ``SENT_PAIRS`` of the pairs, none rarer than one left out; and whether these are all."""
    kept, least = 0, None
    sizes = pairs.groupBy(F.floor(F.log2("links")).alias("size")).count().orderBy(F.desc("size")).collect()
    for row in sizes:
        if kept + row["count"] > SENT_PAIRS:
            break
        kept, least = kept + row["count"], row["size"]
    sent = pairs.where(F.lit(False) if least is None else F.floor(F.log2("links")) >= least)
    return sent, kept == sum(row["count"] for row in sizes)


def align_tokenizers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     tokenizer_folder: str | None = None) -> DataFrame:
    """Alignment of a byte-level vocabulary (a) with a sentencepiece one (b), per row of ``docs``.

    Returns doc_id, the number of tokens, groups and links, ``n_best`` (links whose
    pair of ids is the most frequent one of its b id, ties included),
    ``count_sum`` (the links' counts added up) and ``groups_sha256``, the digest
    of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty, or not kept byte by byte by both tokenizers has
    no tokens: zeros and an empty digest. Rows with null or repeated ids are
    described and counted like all others, a very long text part by part; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                         F.monotonically_increasing_id().alias("row"))
    aligned = written(add_text_columns(source, "text", lambda: _Aligner(tokenizer_folder), _ALIGNED, ROWS).drop("text"),
                      "token-alignment")
    size_b = len(PieceEncoder(tokenizer_file(PIECE_BPE, tokenizer_folder)).tokens)
    pairs = written(count_pairs(aligned, size_b), "token-alignment")
    sent, complete = _most_frequent(pairs)
    table = sent.toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "links", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, best = known.value
        for batch in in_slices(batches, ROWS):
            codes, ends = _codes(batch.column("links"))
            at = np.searchsorted(pair, codes)
            found = np.append(pair, -1)[at] == codes
            sums = [np.concatenate([[0], np.cumsum(np.append(values, 0)[at] * found)]).astype("i8") for values in (best, links)]
            left = np.concatenate([[0], np.cumsum(~found)])[ends]
            arrays = [pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums]
            rare = pa.ListArray.from_arrays(pa.array(left.astype("i4")), pa.array(codes[~found].astype("i8")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays, rare],
                                             names=[*batch.schema.names[:-1], "n_best", "count_sum", "rare"])

    columns = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links"]
    scored = aligned.mapInArrow(look_up, ", ".join([*columns, "n_best long, count_sum long, rare array<long>"]))
    if not complete:
        scored = written(scored, "token-alignment")
        more = scored.select("row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("row").agg(
            F.count_if("best").alias("more_best"), F.sum("links").alias("more_links"))
        scored = scored.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_links", F.lit(0))})
    return scored.select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align both tokenizers on all documents of a data folder."""
    return align_tokenizers(read_documents(spark, folder))
