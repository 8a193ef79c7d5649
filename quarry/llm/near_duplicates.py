"""Near-duplicate documents by one-permutation MinHash with banded buckets.

Every shingle is hashed once; the hash picks a bin and the lowest value of each
bin forms the signature.  Empty bins borrow from a filled one in an order fixed
per bin (optimal densification), so short documents have full signatures too.
Documents that agree on a whole band of bins share a bucket.

Documents with equal shingle sets are one class and take part once.  A bucket
first links its members to a single centre; each link is confirmed on the full
sets.  Most buckets then lie within one component and are done; the few that
don't have the remaining pairs between their components confirmed as well, so no
link found by a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Memo, read_documents, row_key, unused
from quarry.llm.components import connected_components
from quarry.operators.sinks import materialize

#: Bands times bins per band: a pair of similarity 0.8 shares no bucket with a chance of 5 in a million.
BANDS, ROWS = 40, 6
_random = np.random.default_rng(20)
#: For each bin, the order in which it looks for a filled one.
BORROW = _random.permuted(np.tile(np.arange(BANDS * ROWS, dtype="u2"), (BANDS * ROWS, 1)), axis=1)
FACTORS = _random.integers(1, 1 << 62, (BANDS, ROWS), dtype="u8") * 2 + 1
#: Bits of the parity sketch that rules out pairs before they are compared.
CELLS = 512
PARITY = [f"parity_{k}" for k in range(CELLS // 64)]
STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingles:
    """Sorted distinct shingle hashes of texts, words in lower-case A-Z split at ASCII white space."""

    def __init__(self, words: int):
        self.words = words
        self.hashes = Memo(xxhash.xxh64_intdigest)

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, "u8")
        w = np.fromiter(map(self.hashes.__getitem__, words), "u8", len(words))
        n = min(self.words, len(w))
        h = np.zeros(len(w) - n + 1, "u8")
        for k in range(n):
            h = h * STEP + w[k:len(w) - n + 1 + k]
        return np.unique(scramble(h + np.uint64(n)))


def bands(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty set, one per band."""
    low = np.full(BANDS * ROWS, 1 << 40, "u8")
    np.minimum.at(low, (shingles >> np.uint64(32)) % np.uint64(len(low)), shingles & np.uint64(0xFFFFFFFF))
    filled = np.flatnonzero(low < 1 << 40)
    empty = np.flatnonzero(low == 1 << 40)
    if len(empty):
        low[empty] = low[filled[BORROW[np.ix_(empty, filled)].argmin(1)]]
    return scramble((low.reshape(BANDS, ROWS) * FACTORS).sum(1) + np.arange(BANDS, dtype="u8") * STEP).view("i8")


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, row, n_shingles, set, bands``: the identity of each row, its set and its bucket keys."""
    rows = docs.select("doc_id", row_key().alias("row"), "text")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for b in batches:
            sets = [shingles.of(t) for t in b["text"].to_pylist()]
            keys = [bands(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                b["doc_id"], b["row"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(scramble(s.sum(keepdims=True) + np.uint64(len(s))).view("i8")[0]) if len(s) else None for s in sets], pa.int64()),
                pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "row", "n_shingles", "set", "bands"])

    return rows.mapInArrow(signed, "doc_id long, row long, n_shingles long, set long, bands array<long>")


def spelled(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set, members``: the full sorted shingle set of each class in ``wanted`` (``set, row``)."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["set"], pa.array([shingles.of(t).tobytes() for t in b["text"].to_pylist()], pa.binary())], names=["set", "members"])

    texts = docs.select(row_key().alias("row"), "text").join(wanted, "row").select("set", "text")
    # repeated rows spell the same set more than once
    return materialize(texts.mapInArrow(spell, "set long, members binary").dropDuplicates(["set"]), "sets")


def own_shingles(sets: DataFrame) -> DataFrame:
    """``set, own``: how many shingles of each set no other of ``sets`` has."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, members in zip(b["set"].to_pylist(), b["members"]):
                shingles = np.frombuffer(members.as_buffer(), "i8")
                yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(np.full(len(shingles), name))], names=["shingle", "set"])

    once = sets.mapInArrow(listed, "shingle long, set long").groupBy("shingle").agg(F.count("*").alias("n"), F.min("set").alias("set")).where("n = 1")
    return once.groupBy("set").agg(F.count("*").alias("own"))


def parities(sets: DataFrame) -> DataFrame:
    """``set`` and the columns ``PARITY``: for each of ``CELLS`` cells, one bit that is set if it gets an odd number of the set's shingles.

    What two sets share cancels out, so they differ in at least as many shingles as bits.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.zeros((len(b), len(PARITY)), "i8")
            for row, m in zip(bits, b["members"]):
                cells = (np.frombuffer(m.as_buffer(), "u8") % np.uint64(CELLS)).astype("i8")
                row[:] = np.packbits((np.bincount(cells, minlength=CELLS) & 1).astype("u1")).view("i8")
            yield pa.RecordBatch.from_arrays([b["set"], *map(pa.array, bits.T.copy())], names=["set", *PARITY])

    return sets.mapInArrow(counted, ", ".join(f"{c} long" for c in ["set", *PARITY]))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) of classes whose full shingle sets are similar enough."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(b["left"], b["right"]):
                x, y = (np.frombuffer(s.as_buffer(), "u8") for s in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (
        pairs.join(sets.select(F.col("set").alias("b"), F.col("members").alias("right")), "b")
        .join(sets.select(F.col("set").alias("a"), F.col("members").alias("left")), "a").select("a", "b", "left", "right")
    )
    return materialize(both.mapInArrow(compared, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates every document belongs to.

    Documents are linked if their distinct ``words``-word shingles have
    ``100 * shared >= percent * all``; groups are what links connect.  Returns
    ``doc_id, row, n_shingles, component_id, kept`` with one row per input row:
    ``component_id`` is the smallest id of the group and ``kept`` marks the row
    with it.  ``row`` identifies a row by id and text.  A null or wordless text
    has no shingles and is alone.  Null ids belong to groups but name one only
    if all its ids are null.
    """
    signed = materialize(signatures(docs, words), "signatures")
    classes = materialize(
        signed.where("n_shingles > 0").groupBy("set", "n_shingles").agg(F.min("row").alias("row"), F.first("bands").alias("bands")), "classes")
    members = classes.select("set", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(sizes, "bucket"), "buckets")
    sets = spelled(docs, shared.select("set").distinct().join(classes.select("set", "row"), "set"), words)

    # the original of many edited copies is in the largest buckets: it makes the best centre
    weight = shared.groupBy("set").agg(F.sum("n").alias("weight"))
    weighed = shared.join(weight, "set")
    best = F.struct("weight", "set")
    centres = weighed.groupBy("bucket").agg(F.max_by("set", best).alias("centre"), F.max_by("n_shingles", best).alias("n_centre"))
    # a member's turn to be a centre, below the size of its bucket; the same documents come first everywhere
    turn = F.when(F.col("n") <= 4, 0).otherwise(F.pmod(F.xxhash64("set"), F.lit(1 << 31)) / (1 << 31) * F.col("n"))
    shared = materialize(shared.join(centres, "bucket").withColumn("turn", turn), "buckets")
    # similarity can't exceed what the sizes allow
    possible = lambda both, m, n: 100 * both >= percent * (m + n - both)
    stars = shared.where(F.col("set") != F.col("centre")).where(possible(F.least("n_shingles", "n_centre"), F.col("n_shingles"), F.col("n_centre")))
    links = confirmed(stars.select(F.col("centre").alias("a"), F.col("set").alias("b")).distinct(), sets, percent)
    found = connected_components(links)

    # buckets whose members are in several components get further centres, more each time, until all have been one
    tried, own = 0, None
    for wanted in (2 * 8**k for k in range(22)):
        labelled = shared.join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
        mixed = labelled.where((F.col("n") > tried) & (F.col("n") > 2)).groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("bucket")
        opened = materialize(labelled.join(mixed, "bucket"), "buckets")
        if opened.isEmpty():
            break
        shared = opened.drop("component")
        if own is None:
            candidates = sets.join(shared.select("set").distinct(), "set")
            own = materialize(parities(candidates).join(own_shingles(candidates), "set", "left"), "own")
        # shingles that no other candidate has can't be shared
        open_ = opened.where("set != centre").join(own, "set").withColumn("common", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
        chosen = open_.where((F.col("turn") >= tried) & (F.col("turn") < wanted)).select(
            "bucket", F.col("set").alias("a"), F.col("n_shingles").alias("n_a"), F.col("common").alias("common_a"), F.col("component").alias("c_a"), *(F.col(c).alias(f"{c}_a") for c in PARITY))
        differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_a"))) for c in PARITY)
        alike = possible(F.least("common", "common_a"), F.col("n_shingles"), F.col("n_a"))
        alike &= (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("n_a"))
        apart = (open_["bucket"] == chosen["bucket"]) & (open_["set"] != chosen["a"]) & (open_["component"] != chosen["c_a"]) & alike
        rest = open_.join(chosen, apart).select(F.least("a", "set").alias("a"), F.greatest("a", "set").alias("b")).distinct()
        more = confirmed(rest, sets, percent)
        tried = wanted
        if not more.isEmpty():
            links = links.unionAll(more)
            found = connected_components(links)

    placed = signed.join(found.withColumnRenamed("node", "set"), "set", "left").select("doc_id", "row", "n_shingles", F.coalesce("component", "set").alias("component"))
    # one row stands for a group even where ids repeat or are null
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    names = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"), F.min(order).alias("lowest"))
    named = placed.join(names, "component", "left")
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    first_row = F.col("component").isNull() | (F.col("row") == F.col("lowest.row"))
    return named.select("doc_id", "row", "n_shingles", component_id.alias("component_id"), first_row.alias("first_row")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; all columns stay.

    Of repeated rows one stays, and of a group's different texts under the smallest id, too.
    Documents without words are no one's duplicates.
    """
    row = unused("row", docs)
    kept = near_duplicates(docs, words, percent).where("first_row").select(F.col("row").alias(row)).distinct()
    # the join leaves equal rows side by side
    return docs.withColumn(row, row_key()).join(kept, row).dropDuplicates([row]).select(docs.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicates among the stored documents, on four-word shingles."""
    return near_duplicates(read_documents(spark, base), words=4).select("doc_id", "n_shingles", "component_id", "kept")
