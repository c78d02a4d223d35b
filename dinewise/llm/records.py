"""Token ids of documents in length-delimited binary records, with an offset index.

A record is framed as
    length of the body            unsigned 64-bit
    masked CRC-32 of the length   unsigned 32-bit
    body                          doc_id, ids before it in the file, its own
                                  offset in the file (64-bit each), token ids
                                  (unsigned 16-bit)
    masked CRC-32 of the body     unsigned 32-bit
    one zero byte, then ``MARK``
All numbers are little-endian.  A mask keeps checksums of data that itself
holds checksums apart.  No frame can hold ``MARK``: ids stay below 0xFF00, so a
body has no long run of 0xFF bytes.  That lets Spark's own file readers and
writers split, commit and recover the files on any storage.

Files are in ascending order of doc_id.  The index, a small Parquet table
beside them, says where each record lies, so that a loader can read documents
in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinewise.llm.shingles import text_slices
from dinewise.llm.tokens import checksum, tokenizer_path, word_encoder

MARK = b"\xff" * 24
END_ID = 2
_BODY, _BODY_SIZE, _LEAST_ID = "<qQQ", 24, -(1 << 63)
_TEXT_OPTIONS = {"lineSep": MARK.decode("latin-1"), "encoding": "ISO-8859-1"}


def masked(data: bytes) -> int:
    """CRC-32 of ``data``, rotated and shifted."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(body: bytes) -> bytes:
    """The frame of a record's body, without ``MARK``."""
    length = struct.pack("<Q", len(body))
    return b"".join([length, struct.pack("<I", masked(length)), body, struct.pack("<Ix", masked(body))])


def unframed(frame: bytes) -> bytes:
    """The body of a frame; raises if a length or checksum is wrong."""
    length, crc = struct.unpack_from("<QI", frame)
    if masked(frame[:8]) != crc or len(frame) != length + 17:
        raise ValueError("a record's length is damaged")
    body = frame[12:-5]
    if struct.unpack_from("<I", frame, len(frame) - 5)[0] != masked(body):
        raise ValueError("a record's content is damaged")
    return body


def write_records(docs: DataFrame, folder: str, path: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of every row of ``docs`` (``doc_id, text``), each followed by ``end_id``, to ``folder``/records."""
    path = path or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, offset = word_encoder(path), 0, 0
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                if len(ids) and ids.max() >= 0xFF00:
                    raise ValueError("token ids from 0xFF00 on don't fit this format")
                end, frames = 0, []
                for doc_id, count in zip(batch.column("doc_id").slice(first, len(texts)).to_pylist(), counts.tolist(), strict=True):
                    own = np.append(ids[end : end + count], end_id).astype("<u2").tobytes()
                    frames.append(framed(struct.pack(_BODY, _LEAST_ID if doc_id is None else doc_id, before, offset) + own))
                    end, before, offset = end + count, before + count + 1, offset + len(frames[-1]) + len(MARK)
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").repartitionByRange("doc_id")
    frames = rows.sortWithinPartitions("doc_id").mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.options(**_TEXT_OPTIONS).text(f"{folder}/records")


def read_records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``file, doc_id, before, offset, n_tokens, ids_crc32, ids`` of every record, with lengths and checksums verified.

    ``with_ids=False`` leaves the column ``ids`` null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for frame in batch.column("frame").to_pylist():
                body = unframed(frame)
                doc_id, before, offset = struct.unpack_from(_BODY, body)
                ids = np.frombuffer(body, "<u2", offset=_BODY_SIZE).astype("<u4")
                rows.append((None if doc_id == _LEAST_ID else doc_id, before, offset, len(ids), checksum(ids), ids.tobytes() if with_ids else None))
            *numbers, data = zip(*rows, strict=True) if rows else [()] * 6
            columns = [batch.column("file"), *(pa.array(x, pa.int64()) for x in numbers), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "doc_id", "before", "offset", "n_tokens", "ids_crc32", "ids"])

    lines = spark.read.options(**_TEXT_OPTIONS).text(f"{folder}/records")
    return lines.select(F.col("_metadata.file_name").alias("file"), F.col("value").cast("binary").alias("frame")).mapInArrow(
        run, "file string, doc_id long, before long, offset long, n_tokens long, ids_crc32 long, ids binary"
    )


def indexed_records(docs: DataFrame, folder: str, path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` as records with their index; returns the index, read from the files.

    ``doc_id, start, n_tokens, ids_crc32, file, offset``: ``start`` counts the
    ids of all documents before, ``file`` and ``offset`` say where the record
    lies.  Null and empty texts are records of one id, ``end_id``.  Rows that
    repeat a doc_id follow each other; null ids come first.  An empty table
    gives no record.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    write_records(docs, folder, path, end_id)
    read_records(spark, folder, with_ids=False).drop("ids").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file written.
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return index.join(F.broadcast(files), "file").selectExpr(
        "doc_id", "earlier + before AS start", "n_tokens", "ids_crc32", "file", "offset"
    )
