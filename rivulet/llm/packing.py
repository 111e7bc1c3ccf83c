"""Pack documents into training sequences of several lengths.

Each document is encoded and closed with an end id. A document is cut into full
windows of the longest context; what is left is routed to the shortest context
tier that holds it. Tiers are packed from the longest down: the largest piece
opens a sequence, pieces of shorter tiers fill its gap, and the last one is cut
where the sequence is full. So every sequence has a power of two of tokens and
none is padded. Sequences of one tier are dealt into steps of equal size.

Tasks pack their own documents and hold about ``BUFFER_TOKENS`` at a time, so
no token id is shuffled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, written
from rivulet.llm.tokenizing import WORD_BPE, encoder
from rivulet.session import ship_code

LONGEST = 2048              # tokens of the longest tier, a power of two
SHORTEST_TIER = 256         # only what is left at the end of a task makes shorter sequences
BUFFER_TOKENS = 1_000_000
STEP_TOKENS = 1 << 20       # tokens of a training step
END_ID = 1

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, tier int, task int, tier_index long")


class Packer:
    """Fills sequences from a pool of document pieces, kept in order of length."""

    def __init__(self, task: int):
        self._task, self._sequences, self._by_tier = task, 0, {}
        self._pool: list[tuple] = []    # (length, arrival, doc_id, start, ids, doc_tokens)
        self._arrivals = self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        count = len(ids) // 4
        whole = count - count % LONGEST
        for start in range(0, whole, LONGEST):
            self._emit(LONGEST, [(LONGEST, 0, doc_id, start, ids[4 * start:4 * (start + LONGEST)], count)])
        if whole < count:
            self._put(doc_id, whole, ids[4 * whole:], count)

    def _put(self, doc_id, start, ids, count) -> None:
        self._arrivals += 1
        self.tokens += len(ids) // 4
        insort(self._pool, (len(ids) // 4, self._arrivals, doc_id, start, ids, count))

    def _take(self, at: int) -> tuple:
        piece = self._pool.pop(at)
        self.tokens -= piece[0]
        return piece

    def pack(self, leave: int) -> None:
        """Make full sequences while more than ``leave`` tokens are in the pool."""
        while self.tokens > leave:
            tier = SHORTEST_TIER
            while tier < self._pool[-1][0]:
                tier *= 2
            while tier > self.tokens:
                tier //= 2
            self._fill(tier)

    def _fill(self, tier: int) -> None:
        pieces, gap = [], tier
        while gap:
            at = bisect_right(self._pool, gap, key=lambda p: p[0]) - 1
            if at < 0:      # all pieces are longer than the gap: cut the shortest
                length, _, doc_id, start, ids, count = self._take(0)
                self._put(doc_id, start + gap, ids[4 * gap:], count)
                pieces.append((gap, 0, doc_id, start, ids[:4 * gap], count))
                break
            pieces.append(self._take(at))
            gap -= pieces[-1][0]
        self._emit(tier, pieces)

    def _emit(self, tier: int, pieces: list[tuple]) -> None:
        sequence, offset = (self._task << 32) + self._sequences, 0
        index = self._by_tier.get(tier, 0)
        for length, _, doc_id, start, ids, count in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids), count, sequence, offset, tier,
                              self._task, index))
            offset += length
        self._sequences += 1
        self._by_tier[tier] = index + 1


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   tokenizer_folder: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens`` (with the end id),
    ``sequence_id``, ``offset`` (tokens before it in the sequence), ``tier``
    (tokens of the sequence) and ``step`` (number of the step among those of the
    tier). A null or empty text is its end id alone. Rows with null or repeated
    ids are packed like any other; other columns are ignored. An empty table
    gives no rows.
    """
    ship_code(docs.sparkSession)
    names = [column.split()[0] for column in _PIECES.split(", ")]
    end = END_ID.to_bytes(4, "little")
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                         F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(WORD_BPE, tokenizer_folder).encode, Packer(TaskContext.get().partitionId())
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                for key, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    packer.add(key, ids + end)
                if packer.tokens > BUFFER_TOKENS:
                    packer.pack(BUFFER_TOKENS // 2)
                if packer.rows:
                    yield rows_to_batch(packer)
        packer.pack(0)
        if packer.rows:
            yield rows_to_batch(packer)

    def rows_to_batch(packer: Packer) -> pa.RecordBatch:
        columns, packer.rows = list(zip(*packer.rows)), []
        kinds = [pa.int32() if i in (7, 8) else pa.int64() for i in range(10)]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    pieces = source.mapInArrow(run, _PIECES)
    return _number_steps(written(pieces, "packing"))


def _number_steps(pieces: DataFrame) -> DataFrame:
    """Deal the sequences of a tier, in the order of their tasks, into steps of ``STEP_TOKENS``."""
    counts = pieces.groupBy("tier", "task").agg((F.max("tier_index") + 1).alias("sequences"))
    earlier = Window.partitionBy("tier").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("tier", "task", F.coalesce(F.sum("sequences").over(earlier), F.lit(0)).alias("before"))
    number = F.floor((F.col("before") + F.col("tier_index")) * F.col("tier") / STEP_TOKENS)
    return pieces.join(before, ["tier", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier",
        number.cast("long").alias("step"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a data folder, packed."""
    return pack_documents(read_documents(spark, folder))
