"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.extract import ship_package
from quarry.session import table_path

#: Separates words: the ASCII white space characters, as ``bytes.split()`` has them.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The stored ``documents`` table under ``base``; also makes this package known to the session's Python workers."""
    ship_package(spark)
    return spark.read.parquet(table_path(base, "documents"))


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand Python at most ``rows`` rows at a time from now on; a lower limit stays.

    Spark's own limit is 10,000: a batch of so many texts is held several times over
    by the executor and by each of its Python workers.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of all ids kept out of training, by a checksum of the id as text."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def row_key() -> Column:
    """Identifies a document row by id and text, for joins where ids may be null or repeated."""
    return F.xxhash64(F.coalesce(F.col("doc_id"), F.lit(-1)), "text")


def unused(name: str, docs: DataFrame) -> str:
    """``name``, lengthened until no column of ``docs`` has it in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Memo(dict):
    """A dict that computes missing values with ``make`` and is emptied when it holds ``limit`` entries."""

    def __init__(self, make: Callable, limit: int = 1 << 17):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
