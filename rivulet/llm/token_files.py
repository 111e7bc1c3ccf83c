"""Token ids in files of independent zstandard frames with a seek table at the end.

Each document's ids (little-endian unsigned 32-bit, closed by an end id) are one
zstandard frame with its own checksum. A last, skippable frame lists the
documents of the file: id, offset, size, number of tokens and crc32 of the ids.
A reader fetches that table and then decompresses only the documents it wants.

Every frame is followed by an empty skippable frame of eight bytes, which is
how Spark's own text writer separates records here. So the files are plain
zstandard streams, and Spark commits, retries and cleans them up like any output.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, written
from rivulet.llm.tokenizing import BYTE_BPE, encoder
from rivulet.session import run_folder, ship_code

END_ID = 0
LEVEL = 1
TEXT_PER_FILE = 32_000_000  # bytes of text whose ids go to one file

_SKIPPABLE = 0x184D2A50
SEPARATOR = struct.pack("<II", _SKIPPABLE, 0)
_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("size", "<u4"),
                   ("n_tokens", "<u8"), ("ids_crc32", "<u4")])


def seek_table(entries: list[tuple]) -> bytes:
    """The last frame: the entries, their number and the crc32 of both."""
    body = np.array(entries, dtype=_ENTRY).tobytes() + struct.pack("<Q", len(entries))
    return struct.pack("<II", _SKIPPABLE, len(body) + 4) + body + struct.pack("<I", zlib.crc32(body))


def read_seek_table(file: BinaryIO) -> np.ndarray:
    """The documents in a file, in the order of their ids."""
    tail = len(SEPARATOR) + 12
    end = file.seek(-tail, 2)
    count, checksum = struct.unpack("<QI", file.read(12))
    file.seek(end - count * _ENTRY.itemsize)
    body = file.read(count * _ENTRY.itemsize + 8)
    if zlib.crc32(body) != checksum:
        raise ValueError("the seek table is damaged")
    return np.frombuffer(body[:-8], dtype=_ENTRY)


def read_ids(file: BinaryIO, entry: np.void) -> np.ndarray:
    """One document's ids; only its own frame is read. Raises if a checksum doesn't hold."""
    file.seek(int(entry["offset"]))
    ids = zstandard.ZstdDecompressor().decompress(
        file.read(int(entry["size"])), max_output_size=4 * int(entry["n_tokens"]))
    if zlib.crc32(ids) != entry["ids_crc32"]:
        raise ValueError(f"the ids of document {entry['doc_id']} are damaged")
    return np.frombuffer(ids, dtype="<u4")


def write_token_files(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                      tokenizer_folder: str | None = None) -> None:
    """Write the ids of all documents to new files below ``path``, in ascending order of ids.

    A null text has the end id alone. Null ids come first, repeated ids stay
    next to each other, other columns are ignored, and an empty table gives a
    folder without documents.
    """
    ship_code(docs.sparkSession)
    end = END_ID.to_bytes(4, "little")
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compressor = encoder(BYTE_BPE, tokenizer_folder).encode, zstandard.ZstdCompressor(
            level=LEVEL, write_checksum=True)
        entries, offset = [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, frames = batch.slice(at, 500), []
                for key, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += end
                    frames.append(compressor.compress(ids))
                    entries.append((key or 0, key is not None, offset, len(frames[-1]), len(ids) // 4, zlib.crc32(ids)))
                    offset += len(frames[-1]) + len(SEPARATOR)
                yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
        if entries:
            yield pa.RecordBatch.from_pydict({"frame": pa.array([seek_table(entries)], pa.binary())})

    ordered = source.repartitionByRange(size // TEXT_PER_FILE + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option(
        "lineSep", SEPARATOR.decode("ascii")).option("maxRecordsPerFile", 0).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, position, doc_id, n_tokens, ids_crc32) of every document, from its decompressed ids."""
    import io

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = io.BytesIO(content.as_buffer())
                table = read_seek_table(file)
                ids = (read_ids(file, entry) for entry in table)
                found = [(len(x), zlib.crc32(x.tobytes())) for x in ids]
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([name] * len(table), pa.string()), "position": np.arange(len(table)),
                    "doc_id": pa.array(table["doc_id"].astype("i8"), mask=table["has_id"] == 0),
                    "n_tokens": pa.array([n for n, _ in found], pa.int64()),
                    "ids_crc32": pa.array([c for _, c in found], pa.int64())})

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(run, "file string, position long, doc_id long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents of a data folder and describe them from the files.

    ``start`` counts the ids of all documents before one, over all files.
    """
    path = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder), path)
    docs = written(read_token_files(spark, path), "token-files")
    files = docs.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy(F.asc_nulls_first("first"), "file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    in_file = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))
    return docs.join(before, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
