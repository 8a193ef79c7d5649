"""Document fingerprints as threshold-scaled sketches, in built-in functions only.

Every five-word shingle is hashed and the hashes below a fixed share of the
hash range are kept.  Which hashes stay depends on nothing but the shingle, so
sketches can be merged by union and compared however unequal the documents:
shared hashes estimate both similarity and containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_documents
from quarry.operators.sinks import materialize

WORDS = 5
#: One in this many hashes is kept.
SCALE = 8


LOWEST = -(1 << 63)


def with_sketch(docs: DataFrame, text: str, name: str, words: int = WORDS, scale: int = SCALE) -> DataFrame:
    """``docs`` with the sketch of column ``text``: sorted distinct shingle hashes in the lowest ``1/scale`` of the range.

    A text of fewer words has one shingle, all of it, and a null or empty text
    the shingle of nothing.  If no hash is low enough the lowest one stays, so a
    sketch is never empty.
    """
    hashes = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    # past the end of a short text there is nothing, which hashing skips
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_hashes") - words, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(words))))
    low = F.filter("_shingles", lambda h: h < LOWEST + (1 << 64) // scale)
    return (
        docs.withColumn("_hashes", hashes).withColumn("_shingles", shingles).withColumn("_low", low)
        .withColumn(name, F.when(F.size("_low") > 0, F.sort_array(F.array_distinct("_low"))).otherwise(F.array(F.array_min("_shingles"))))
        .drop("_hashes", "_shingles", "_low")
    )


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two sketches."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def containment(a: str, b: str) -> Column:
    """Estimated share of the shingles behind ``a`` that are also behind ``b``."""
    return F.size(F.array_intersect(a, b)) / F.size(a)


def printed(sketch: str) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h.bitwiseXOR(F.lit(LOWEST))))), " ")


def following(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``key, next``: for each row the key of the one after it in ascending ``order``, the first after the last.

    ``rows`` hold the key and the ordering columns, each combination once.  Rows
    are dealt into ranges, written with their range's number, and numbered within
    it; only the first row of each range is looked at across ranges.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("range").orderBy(*order)
    firsts = ranges.groupBy("range").agg(F.min_by(key, F.struct(*order)).alias("first"))
    whole = Window.orderBy("range")
    after = firsts.select("range", F.coalesce(F.lead("first").over(whole), F.first("first").over(whole)).alias("first"))
    return (
        ranges.withColumn("next", F.lead(key).over(within)).join(F.broadcast(after), "range")
        .select(key, F.coalesce("next", "first").alias("next"))
    )


def fingerprint_edits(docs: DataFrame, words: int = WORDS, scale: int = SCALE) -> DataFrame:
    """Fingerprint every whole text and an edited version of it, and compare.

    The edit replaces the last third of the characters by the first as many of
    the next document in descending ``doc_id`` order (after the last, the first).
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, one row per input row.  A null text counts as
    empty; null ids come last; rows with one id are ordered by their text's hash,
    and repeated rows count as one document when looking for the next.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.xxhash64(F.coalesce(F.col("doc_id"), F.lit(-1)), F.col("doc_id").isNull(), F.col("text"))
    ids = texts.select(key.alias("key"), "doc_id", (-F.col("doc_id")).alias("down"), F.col("doc_id").isNull().alias("unknown"), F.floor(F.char_length("text") / 3).cast("int").alias("cut"))
    ids = materialize(ids.dropDuplicates(["key"]), "ids")
    pairs = following(ids.select("key", "unknown", "down"), "key", ["unknown", "down", "key"]).join(ids.select("key", "doc_id", "cut"), "key")
    # both joins read the same columns of the sketched documents, dealt by the same key: they are shuffled once
    sketched = with_sketch(texts.withColumn("key", key), "text", "sketch", words, scale).select("key", "text", "sketch")
    donors = pairs.select(F.col("next").alias("key"), F.col("key").alias("receiver"), "doc_id", "cut")
    given = (
        sketched.join(donors, "key").select("receiver", "doc_id", F.expr("left(text, cut)").alias("tail"), F.col("sketch").alias("next_sketch"))
        .groupBy(F.col("receiver").alias("key")).agg(F.first("doc_id").alias("doc_id"), F.first("tail").alias("tail"), F.first("next_sketch").alias("next_sketch"))
    )
    n = F.char_length("text")
    edited = sketched.join(given, "key").withColumn("edited", F.concat(F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 3) as int))"), "tail")).withColumn("n_chars", n.cast("long"))
    return with_sketch(edited, "edited", "edited_sketch", words, scale).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        printed("sketch").alias("fingerprint"), printed("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every stored document and of its edited text."""
    return fingerprint_edits(read_documents(spark, base))
