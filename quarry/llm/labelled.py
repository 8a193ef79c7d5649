"""A bounded, deduplicated sample of labelled documents to learn from."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import held_out
from quarry.operators.sinks import materialize


def lowest_pair(text: str, salt: int) -> int:
    """The lowest checksum among the pairs of neighbouring words: near copies mostly share it."""
    words = text.split()
    return min((zlib.crc32(f"{a} {b}".encode(), salt) for a, b in zip(words, words[1:])), default=zlib.crc32(text.encode(), salt))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, thinned: tuple = (0, 1)) -> DataFrame:
    """Whole texts with their label, at most ``per_class`` documents of each class: ``label, text``.

    Held-out documents never enter.  Rows are chosen by a checksum of their id,
    so reruns agree.  In the ``thinned`` classes only one document of a group of near
    copies stays, as copies would make chance words look meaningful.  Null labels, ids and texts
    and ids with contradicting labels are left out.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("most")).where("label = most").drop("most")
        .withColumn("luck", F.xxhash64("doc_id"))
    )
    chosen = known.where("label = 0").orderBy("luck").limit(per_class).unionAll(known.where("label = 1").orderBy("luck").limit(per_class))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "luck", "text")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = b["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*b.columns, *(pa.array([lowest_pair(t, salt) for t in text], pa.int64()) for salt in (1, 2))], names=[*b.schema.names, "one", "two"])

    sample = materialize(texts.mapInArrow(signed, "label int, luck long, text string, one long, two long"), "sample")
    whole, thin = sample.where(~F.col("label").isin(*thinned)), sample.where(F.col("label").isin(*thinned))
    for key in ("one", "two"):
        first = thin.groupBy(key).agg(F.min("luck").alias("luck"))
        thin = thin.join(first, [key, "luck"]).dropDuplicates([key])
    return thin.select("label", "text").unionAll(whole.select("label", "text"))
