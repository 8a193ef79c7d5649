"""Documents joined by the n-grams they share, as a blocked sparse matrix product.

Documents by n-grams is a sparse matrix, and its product with itself counts what
every two documents share.  Two similar documents also share one of their rarest
n-grams, so only those columns are multiplied; what two documents may share
beyond them is bounded by their sizes, and pairs that stay below the similarity
even then are discarded.  The few others are compared in full.

The product is taken in blocks of rows.  Only groups of linked documents are
wanted, so the first block holds the documents that stand for many others, and
documents that have found their group are not multiplied with each other again.
A block is small in every column, so a column that a third of all documents
have gives pairs in proportion to its length, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_documents, row_key
from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import Shingles, confirmed, scramble
from quarry.operators.sieve import possible
from quarry.operators.sinks import materialize

#: Counters that n-grams are counted in, and how many of them travel in one row.
COUNTERS, STRETCH = 1 << 20, 1 << 12


def described(docs: DataFrame, words: int) -> DataFrame:
    """One row per document, ``doc_id, row, n_shingles, set``, and rows ``stretch, counts`` that count all n-grams.

    N-grams share the counters, so a count is never too small and only common
    ones stand out.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, total = Shingles(words), np.zeros(COUNTERS, "i4")
        none = lambda n, kind: pa.nulls(n, kind)
        names = ["doc_id", "row", "n_shingles", "set", "stretch", "counts"]
        for b in batches:
            sets = [shingles.of(t) for t in b["text"].to_pylist()]
            total += np.bincount(np.concatenate([*sets, np.empty(0, "u8")]) % np.uint64(COUNTERS), minlength=COUNTERS).astype("i4")
            name = [int(scramble(s.sum(keepdims=True) + np.uint64(len(s))).view("i8")[0]) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["row"], pa.array(map(len, sets), pa.int64()), pa.array(name, pa.int64()), none(len(b), pa.int32()), none(len(b), pa.binary())], names=names)
        parts = [(k, part) for k, part in enumerate(total.reshape(-1, STRETCH)) if part.any()]
        yield pa.RecordBatch.from_arrays([*(none(len(parts), pa.int64()) for _ in range(4)), pa.array([k for k, _ in parts], pa.int32()), pa.array([p.tobytes() for _, p in parts], pa.binary())], names=names)

    return docs.select("doc_id", row_key().alias("row"), "text").mapInArrow(describe, "doc_id long, row long, n_shingles long, set long, stretch int, counts binary")


def frequencies(counts: DataFrame) -> np.ndarray:
    """All counters, summed over the rows ``stretch, counts`` in two steps so that no task gets a long column of them."""
    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(STRETCH, "i8")
        for c in rows["counts"]:
            total += np.frombuffer(c.as_buffer(), "i4")
        return pa.table({"stretch": rows["stretch"][:1], "counts": pa.array([np.minimum(total, 2**31 - 1).astype("i4").tobytes()], pa.binary())})

    part = F.pmod(F.xxhash64("counts"), F.lit(16)).alias("part")
    some = counts.select("stretch", "counts", part).groupBy("stretch", "part").applyInArrow(add, "stretch int, counts binary")
    out = np.zeros(COUNTERS, "i4")
    for r in some.groupBy("stretch").applyInArrow(add, "stretch int, counts binary").collect():
        out[r.stretch * STRETCH:(r.stretch + 1) * STRETCH] = np.frombuffer(r.counts, "i4")
    return out


def rarest(docs: DataFrame, words: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """``set, n_shingles, grams``: of every document the rarest n-grams, so many that similar documents share one."""
    known = docs.sparkSession.sparkContext.broadcast(frequency)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, count = Shingles(words), known.value
        for b in batches:
            sets = [s for s in map(shingles.of, b["text"].to_pylist()) if len(s)]
            name = [int(scramble(s.sum(keepdims=True) + np.uint64(len(s))).view("i8")[0]) for s in sets]
            # sets are sorted, so equally common n-grams keep one order everywhere
            grams = [s[np.argsort(count[s % np.uint64(COUNTERS)], kind="stable")[:len(s) - (percent * len(s) + 99) // 100 + 1]].view("i8") for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(name, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(grams, pa.list_(pa.int64()))], names=["set", "n_shingles", "grams"])

    return docs.select("text").mapInArrow(choose, "set long, n_shingles long, grams array<long>")


def spelled(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set, members``: all n-grams of each document in ``wanted`` (``set, row``), sorted."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["row"], pa.array([shingles.of(t).tobytes() for t in b["text"].to_pylist()], pa.binary())], names=["row", "members"])

    # few texts are wanted: the others stay where they are
    texts = possible(docs.select(row_key().alias("row"), "text"), wanted, "row")
    sets = texts.mapInArrow(spell, "row long, members binary").join(wanted, "row")
    return materialize(sets.dropDuplicates(["row"]).select("set", "members"), "sets")


def chance(shared: Column, x: str, y: str, percent: int) -> Column:
    """Whether sets of sizes ``x`` and ``y`` can be similar if they share ``shared`` of their rarest n-grams.

    Beyond those a set has just below ``percent`` of its size left to share.
    """
    rest = F.ceil(percent * F.greatest(x, y) / F.lit(100)) - 1
    return shared + rest >= F.ceil(percent * (F.col(x) + F.col(y)) / F.lit(100 + percent))


def opened(entries: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The documents that can still link groups: ``set, n_shingles, component, columns, grams, keys``.

    ``entries`` is the incidence (``set, n_shingles, gram, times``).  Columns within one
    group go, and so do documents that hold too few columns to be similar to any
    size of document met there.  ``columns`` are the others, shortest first, with
    their length ``open``.  Similar documents share so many that the first one they
    share is among both their ``keys``.
    """
    placed = entries.join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    column = placed.groupBy("gram").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("open"), F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    mixed = placed.join(column.where("x != y").drop("x", "y"), "gram")
    n, whole = F.col("n_shingles"), 100 + percent
    columns = F.array_sort(F.collect_list(F.struct("open", "gram", "times")))  # never more than the document's own n-grams
    own = mixed.groupBy("set", "n_shingles", "component").agg(columns.alias("columns"), F.sum("times").alias("held"), F.min("low").alias("low"), F.max("high").alias("high"))
    low, high = F.greatest(100 * F.col("low"), percent * n), F.least(percent * F.col("high"), 100 * n)  # 100 and ``percent`` times the size
    least = F.least(percent * (100 * n + low) - percent * whole * n, 100 * (percent * n + high) - whole * high)
    own = own.withColumn("least", least).where(100 * whole * F.col("held") > F.col("least"))

    def passed(state: Column, c: Column) -> Column:
        enough = 100 * whole * state["rest"] > F.col("least")
        return F.struct((state["rest"] - c["times"]).alias("rest"), (state["n"] + enough.cast("int")).alias("n"))

    # a first shared column has all that is shared in it and behind it
    keys = F.aggregate("columns", F.struct(F.col("held").alias("rest"), F.lit(0).alias("n")), passed)["n"]
    return own.select("set", "n_shingles", "component", "columns", F.col("columns.gram").alias("grams"), F.slice("columns", F.lit(1), keys).alias("keys"))


def multiplied(documents: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of the ``documents`` marked ``now`` and all others whose shared n-grams leave them a chance to be similar.

    A pair meets in every key it shares; the first column shared adds up all and decides.
    """
    def decided(shared: Column) -> Column:
        total = F.aggregate("columns_a", F.lit(0).cast("long"), lambda n, c: n + F.when(F.array_contains(shared, c["gram"]), c["times"]).otherwise(0))
        return (F.get(shared, F.lit(0)) == F.col("gram")) & chance(total, "n_shingles_a", "n_shingles", percent)

    met = documents.select("set", "n_shingles", "component", "grams", "now", F.explode("keys.gram").alias("gram"))
    rows = documents.where("now").select(
        *(F.col(c).alias(f"{c}_a") for c in ("set", "n_shingles", "component", "grams", "columns")), F.explode("keys.gram").alias("gram_a"))
    once = ~F.col("now") | (F.col("set_a") < F.col("set"))
    sizes = F.least("n_shingles_a", "n_shingles") * 100 >= percent * F.greatest("n_shingles_a", "n_shingles")
    on = (F.col("gram_a") == F.col("gram")) & (F.col("component_a") != F.col("component")) & once & sizes
    pairs = rows.join(met, on & F.exists(F.array(F.array_intersect("grams_a", "grams")), decided))
    return pairs.select(F.col("set_a").alias("a"), F.col("set").alias("b"))


def leading(documents: DataFrame) -> DataFrame:
    """``set`` of the documents that stand for the most others in the longest of their columns."""
    weight = F.aggregate("columns", F.lit(0).cast("long"), lambda n, c: n + c["times"] * c["open"])
    weighed = documents.select(weight.alias("weight"), "set", F.explode("grams").alias("gram"))
    leaders = weighed.groupBy("gram").agg(F.max(F.struct("weight", "set")).alias("leader"))
    longest = documents.select("set", F.element_at("grams", -1).alias("gram"))
    return longest.join(leaders, "gram").where("set = leader.set").select("set")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by ``100 * shared >= percent * all`` distinct ``words``-grams.

    Returns ``doc_id, n_shingles, component_id``, one row per input row;
    ``component_id`` is the smallest id that links lead to.  A document of fewer
    words has one n-gram, all of it.  A null or wordless text has none and is
    alone.  Missing ids name a group only if it has no other.
    """
    all_rows = materialize(described(docs, words), "described")
    signed = all_rows.where("stretch is null").drop("stretch", "counts")
    frequency = frequencies(all_rows.where("stretch is not null").select("stretch", "counts"))
    classes = materialize(rarest(docs, words, percent, frequency).groupBy("set", "n_shingles").agg(F.first("grams").alias("grams")), "classes")

    # columns with one document link nothing; columns with the same documents are one, counted as often as they occur
    entries = classes.select("set", "n_shingles", F.explode("grams").alias("gram"))
    columns = entries.groupBy("gram").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("who")).where("n > 1")
    columns = materialize(columns.groupBy("n", "who").agg(F.min("gram").alias("gram"), F.count("*").alias("times")), "columns").select("gram", "times")
    entries = possible(entries, columns, "gram").join(columns, "gram")
    representatives = signed.where("set is not null").groupBy("set").agg(F.min("row").alias("row"))

    found = docs.sparkSession.createDataFrame([], "node long, component long")
    links, sets, block = None, None, 1
    known = waiting = 0  # links that ``found`` has and has not yet
    while True:
        documents = materialize(opened(entries, found, percent), "incidence")
        if documents.isEmpty():
            break
        if block == 1:
            first = materialize(leading(documents), "rows").withColumn("now", F.lit(True))
            documents = documents.join(first, "set", "left").withColumn("now", F.coalesce("now", F.lit(False)))
        else:
            # on average no more than ``block`` of a column's documents, however long it is
            turn = F.pmod(F.xxhash64("set", F.lit(block)), F.lit(1 << 31)) / (1 << 31)
            documents = documents.withColumn("now", turn * F.element_at("keys", -1)["open"] < block)
        pairs = materialize(multiplied(documents, percent), "pairs")
        wanted = pairs.select(F.col("a").alias("set")).unionAll(pairs.select("b")).distinct()
        missing = wanted if sets is None else wanted.join(sets.select("set"), "set", "left_anti")
        new = spelled(docs, materialize(missing.join(representatives, "set"), "wanted"), words)
        sets = new if sets is None else sets.unionAll(new)
        more = confirmed(pairs, sets, percent)
        # all links of these documents are known now
        entries = documents.where("not now").select("set", "n_shingles", F.inline("columns")).drop("open")
        links = more if links is None else links.unionAll(more)
        waiting += more.count()
        if waiting > known // 8:  # a few links more would hardly change which groups are open
            found, known, waiting = connected_components(links), known + waiting, 0
        block *= 64
    if waiting:
        found = connected_components(links)

    grouped = signed.join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return grouped.join(first, "component", "left").select("doc_id", "n_shingles", component_id.alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of stored documents that share four fifths of their five-word sequences."""
    return similar_groups(read_documents(spark, base))
