"""Ranked lexical search: the best documents for every item, found by a search over two trees.

Items and documents are vectors over the items' terms.  Both are gathered into
small and then larger groups that hold the largest value of each coordinate, so
the product of two groups bounds the score of every item and document in them.
A pair of groups whose bound is below the weakest tenth score of its items is
left out as a whole, and at the bottom the bound is the score itself.  Scores
are whole numbers: nothing is lost to rounding and ties are true ties.

Documents are read once per block of items, counted, and searched where they
lie; each task passes on its best few per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_documents
from quarry.operators.sinks import materialize
from quarry.session import table_path

#: Items are searched in blocks of about this many bytes of text.
BLOCK_BYTES = 1 << 20
#: Members of a group, and cells of the table of documents by terms that a task holds.
GROUP, CELLS = 16, 1 << 23
#: Bytes of a text to themselves: ASCII letters in lower case, digits and all beyond ASCII stay, the rest separates terms.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(TERMS).split()


def alike(vectors: list[np.ndarray], size: int) -> list[int]:
    """An order of term lists that puts similar ones together: halves are split off by the term nearest to half of them."""
    def split(members: list[int]) -> list[int]:
        if len(members) <= 2:
            return members
        uses = np.bincount(np.concatenate([vectors[k] for k in members]), minlength=size)
        term = int(np.abs(2 * uses - len(members)).argmin())
        if not 0 < uses[term] < len(members):
            return members
        having = [term in held[k] for k in members]
        parts = [k for k, h in zip(members, having) if h], [k for k, h in zip(members, having) if not h]
        # a term that few have would only shave them off
        return split(parts[0]) + split(parts[1]) if min(map(len, parts)) * 8 > len(members) else parts[0] + parts[1]

    held = [set(v.tolist()) for v in vectors]
    return split(list(range(len(vectors))))


class Items:
    """A block of items: their terms, numbered, and how often each item has them."""

    def __init__(self, rows: list[tuple[int, str]]):
        counted = [(i, terms_of((text or "").encode())) for i, text in rows]
        self.number = {t: k for k, t in enumerate(sorted({t for _, terms in counted for t in terms}))}
        found = [np.unique(np.array([self.number[t] for t in terms], "i8"), return_counts=True) for _, terms in counted]
        order = alike([f[0] for f in found], len(self.number))
        self.ids = [counted[k][0] for k in order]
        self.terms, self.counts = ([found[k][part] for k in order] for part in (0, 1))

    def groups(self, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, range]]:
        """Terms, largest weighted counts and members of each group of items."""
        out = []
        for at in range(0, len(self.ids), GROUP):
            members = range(at, min(at + GROUP, len(self.ids)))
            most = np.zeros(len(weights), "i8")
            for k in members:
                most[self.terms[k]] = np.maximum(most[self.terms[k]], self.counts[k] * weights[self.terms[k]])
            terms = np.flatnonzero(most)
            out.append((terms, most[terms], members))
        return out


def counted_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: each document's length in terms and the numbered terms it has, for documents with any term."""
    size = len(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, keys = [], []
            for k, text in enumerate(b["text"].cast(pa.binary()).to_pylist()):
                words = terms_of(text)
                lengths.append(len(words))
                known = np.fromiter(map(number.get, words, repeat(-1)), "i8", len(words))
                keys.append(known[known >= 0] + k * size)
            cells, counts = np.unique(np.concatenate([*keys, np.empty(0, "i8")]), return_counts=True)
            ends = np.searchsorted(cells, np.arange(1, len(lengths)) * size)
            lists = [pa.array([part.tobytes() for part in np.split(x.astype("i4"), ends)][:len(lengths)], pa.binary()) for x in (cells % max(1, size), counts)]
            out = pa.RecordBatch.from_arrays([b["doc_id"], pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])
            yield out.filter(pa.array([n > 0 for n in lengths], pa.bool_()))

    return materialize(docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms binary, counts binary"), "terms")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents have each of ``size`` terms."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "i8")
        for b in batches:
            total += np.bincount(np.frombuffer(b"".join(b["terms"].to_pylist()), "i4"), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = counted.select("terms").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, "i8")
    out[found["term"].to_numpy("i8")] = found["n"].to_numpy("i8")
    return out


class Best:
    """The ``k`` best documents of every item so far: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.weakest = k, np.ones(items, "i8")  # a score must be above 0
        self.found = [(np.empty(0, "i8"), np.empty(0, "i8"))] * items

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.found[item][0], scores)), np.concatenate((self.found[item][1], ids))
        order = np.lexsort((ids, -scores))[:self.k]
        self.found[item] = scores[order], ids[order]
        if len(order) == self.k:
            self.weakest[item] = scores[order[-1]]


def search_chunk(table: np.ndarray, ids: np.ndarray, items: Items, weights: np.ndarray, groups: list, best: Best) -> None:
    """Score the documents of ``table`` (documents by terms) that can still be among an item's best."""
    # documents that suit the same items go together
    suits = np.stack([table[:, terms] @ most.astype("f4") for terms, most, _ in groups], 1)
    order = np.lexsort((-suits.max(1), suits.argmax(1)))
    table, ids = table[order], ids[order]
    starts = np.arange(0, len(table), GROUP)
    bounds = np.maximum.reduceat(table, starts)
    for terms, most, members in groups:
        open_ = np.flatnonzero(bounds[:, terms].astype("i8") @ most >= best.weakest[members].min())
        if not len(open_):
            continue
        near = bounds[open_]
        for item in members:
            own, weighted = items.terms[item], items.counts[item] * weights[items.terms[item]]
            chosen = open_[near[:, own].astype("i8") @ weighted >= best.weakest[item]]
            rows = (starts[chosen][:, None] + np.arange(GROUP)).ravel()
            rows = rows[rows < len(table)]
            scores = table[np.ix_(rows, own)].astype("i8") @ weighted
            good = scores >= best.weakest[item]
            if good.any():
                best.add(item, scores[good], ids[rows[good]])


def search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The ``k`` best documents of each item of a block: ``item_id, rank, doc_id, score``."""
    size = len(items.number)
    counted = counted_terms(docs, items.number)
    total = counted.agg(F.count("*").alias("n"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["n"], total["terms"] or 1
    df = document_frequencies(counted, size)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], "i8")
    groups = items.groups(weights)
    # the largest id stands for a missing one: it comes last
    missing = np.iinfo("i8").max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows = Best(len(items.ids), k), max(GROUP, CELLS // max(1, size))
        for b in batches:
            for at in range(0, len(b), rows):
                part = b.slice(at, rows)
                terms, counts = ([np.frombuffer(x, "i4").astype("i8") for x in part[c].to_pylist()] for c in ("terms", "counts"))
                # how much a document's length tells against it
                m = 25 + 75 * part["n"].to_numpy().astype("i8") * n_docs // n_terms
                row = np.repeat(np.arange(len(part)), [len(t) for t in terms])
                tf = np.concatenate(counts)
                table = np.zeros((len(part), size), "f4")
                # at most a million, which a float holds exactly
                table[row, np.concatenate(terms)] = 1_000_000_000 * tf // (1000 * tf + 8 * m[row])
                search_chunk(table, part["doc_id"].fill_null(missing).to_numpy(), items, weights, groups, best)
        found = [(item, int(d), int(s)) for item, (scores, ids) in enumerate(best.found) for s, d in zip(scores, ids)]
        item, ids, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array([items.ids[k] for k in item], pa.int64()), pa.array([None if d == missing else d for d in ids], pa.int64()), pa.array(scores, pa.int64())], names=["item", "item_id", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = counted.mapInArrow(search, "item int, item_id long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, benchmark: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for every item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    A-Z in lower case.  A rare term weighs more, further occurrences in one
    document count less and less, and long documents are held back.  Equal
    scores rank by ascending ``doc_id``, a missing id last, and a score is above
    0.  Null and empty texts match nothing; repeated documents are ranked one by
    one, a repeated item once, and texts under one ``item_id`` each get their own ranking.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) / BLOCK_BYTES)
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = Items(sorted(((r.item_id, r.text) for r in rows), key=str))
        if found.number:
            out = out.unionAll(search_block(docs, found, k))
    return out


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ten stored documents nearest in wording to each benchmark item."""
    return best_documents(read_documents(spark, base), spark.read.parquet(table_path(base, "benchmark")))
