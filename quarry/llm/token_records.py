"""Token sequences as length-delimited binary records with an offset index.

A file is a run of records, each::

    payload length     8 bytes, little-endian
    length checksum    4 bytes
    payload            document id (1 byte present flag, 8 bytes), bytes per token (1 byte), token ids
    payload checksum   4 bytes
    line feed          1 byte

Checksums are CRC-32, rotated right by 15 bits with a constant added, so that a
checksum stored inside data that is checksummed again stays harmless.  Token
ids take two bytes where the vocabulary allows it, four otherwise.  Files are
written by Spark's own writer and committed with it: any file system Spark
reaches will do, and a retried task leaves no half-written record.

The index, a Parquet table beside the records, gives each record's file, byte
offset, length and position in the token stream, so a training loop can read
records in any order.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import Memo, read_documents
from quarry.operators.sinks import write_new
from quarry.session import new_location

HEAD = struct.Struct("<QI")
PAYLOAD = struct.Struct("<?qB")
MASK = 0xA282EAD8


def masked(crc: int) -> int:
    """A checksum fit to be stored inside checksummed data."""
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, width: int, ids: bytes) -> bytes:
    """One record without its closing line feed, which the writer adds."""
    payload = PAYLOAD.pack(doc_id is not None, doc_id or 0, width) + ids
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked(zlib.crc32(length)).to_bytes(4, "little"), payload, masked(zlib.crc32(payload)).to_bytes(4, "little")))


def records(content: bytes) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """Offset, length, document id and token ids of each record; fails on a damaged one."""
    at, view = 0, memoryview(content)
    while at < len(view):
        n, check = HEAD.unpack_from(view, at)
        if masked(zlib.crc32(view[at:at + 8])) != check:
            raise ValueError(f"damaged record length at byte {at}")
        start, end = at + HEAD.size, at + HEAD.size + n
        payload = view[start:end]
        if masked(zlib.crc32(payload)) != int.from_bytes(view[end:end + 4], "little"):
            raise ValueError(f"damaged record at byte {at}")
        known, doc_id, width = PAYLOAD.unpack_from(payload)
        yield at, end + 5 - at, doc_id if known else None, np.frombuffer(payload[PAYLOAD.size:], f"<u{width}")
        at = end + 5


class Encoder:
    """Token ids of whole texts, as packed bytes, for a byte-level tokenizer file.

    Such a tokenizer never joins characters across the start of white space, so
    a text is encoded run by run (white space and the characters after it) and
    every distinct run only once per worker.
    """

    RUN = re.compile(r"\s*\S+|\s+")
    #: One space and a word of ASCII letters, with one comma or full stop after it.
    WORD = re.compile(r"( ?)([A-Za-z]+)([,.]?)")

    def __init__(self, path: str, end: int):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 and end < 1 << 16 else 4
        self.end = self.pack([end])
        self.runs = Memo(self._run, 600_000)

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _run(self, run: str) -> bytes:
        if plain := self.WORD.fullmatch(run):
            space, word, tail = plain.groups()
            if tail:
                return self.runs[run[:-1]] + self.runs[tail]
            # byte-level vocabularies write a space as U+0120
            return self.pack([t.id for t in self.model.tokenize("\u0120" + word if space else word)])
        return self.pack(self.library.encode_batch_fast([run], add_special_tokens=False)[0].ids)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text with the end id appended."""
        # without other white space, a text falls apart at its spaces
        if text.isascii() and "  " not in text and text[-1:] != " " and not re.search(r"[\t-\r\x1c-\x1f]", text):
            first, *rest = text.split(" ")
            return b"".join((self.runs[first] if first else b"", *map(self.runs.__getitem__, [" " + x for x in rest]), self.end))
        return b"".join((*map(self.runs.__getitem__, self.RUN.findall(text)), self.end))


ENCODERS = Memo(lambda key: Encoder(*key), 4)


def write_records(docs: DataFrame, tokenizer: str, path: str, end: int) -> None:
    """Encode whole texts and write them in ascending ``doc_id`` order to the new folder ``path``.

    A null text is an empty sequence: its record holds the end id alone.  Null
    ids come first; rows with the same id are ordered by their text.  Part files
    are in id order.  Extra columns are ignored.
    """
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ENCODERS[tokenizer, end]
        for b in batches:
            ids, texts = b["doc_id"].to_pylist(), b["text"]
            for at in range(0, len(ids), 256):
                rows = [frame(i, encoder.width, encoder.encode(t)) for i, t in zip(ids[at:at + 256], texts[at:at + 256].to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["record"])

    ordered.mapInArrow(framed, "record binary").select(F.col("record").cast("string").alias("value")).write.mode("errorifexists").text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The record files under ``path`` with their content; a file fits in memory as a shuffle partition does."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``file, offset, length, doc_id, ids`` (the end id included)."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for file, content in zip(b["path"], b["content"]):
                for offset, length, doc_id, ids in records(content.as_buffer()):
                    yield pa.RecordBatch.from_pylist(
                        [{"file": file.as_py(), "offset": offset, "length": length, "doc_id": doc_id, "ids": ids.astype("i8")}], INDEX_IDS)

    return read_files(spark, path).mapInArrow(parsed, "file string, offset long, length long, doc_id long, ids array<long>")


INDEX_IDS = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))])
INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("doc_id", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def write_index(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Read the record files back, verify every checksum and write their offset index.

    Returns the index: ``file, offset, length, doc_id, start, n_tokens,
    ids_crc32``, where ``start`` counts the ids of all records before and
    ``ids_crc32`` is over the ids as little-endian 32-bit integers.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for file, content in zip(b["path"], b["content"]):
                rows, before = [], 0
                for offset, length, doc_id, ids in records(content.as_buffer()):
                    rows.append((offset, length, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4"))))
                    before += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array([file.as_py()] * len(rows)), *map(pa.array, zip(*rows))], schema=INDEX) \
                        if rows[0][2] is not None else pa.RecordBatch.from_pylist([dict(zip(INDEX.names, (file.as_py(), *r))) for r in rows], INDEX)

    fields = "file string, offset long, length long, doc_id long, before long, n_tokens long, ids_crc32 long"
    local = write_new(read_files(spark, path).mapInArrow(entries, fields), f"{index_path}-files")
    # one row per file: the running total over files is small whatever the number of documents
    totals = local.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    bases = totals.select("file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    index = local.join(bases, "file").select("file", "offset", "length", "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    return write_new(index, index_path)


def write_token_records(docs: DataFrame, tokenizer: str, end: int = 2) -> DataFrame:
    """Write records and index of ``docs`` to a fresh shared folder and return the index, read back from the files."""
    spark, path = docs.sparkSession, new_location(docs.sparkSession, "token_records")
    write_records(docs, tokenizer, f"{path}/records", end)
    return write_index(spark, f"{path}/records", f"{path}/index")


def document_token_records(spark: SparkSession, base: str) -> DataFrame:
    """Every stored document as a binary record of byte-level token ids: its place and checksum in the stream."""
    index = write_token_records(read_documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")
