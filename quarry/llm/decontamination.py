"""Benchmark decontamination by latent semantic retrieval.

Benchmark items and overlapping passages of the documents are weighted word
vectors.  A randomised singular value decomposition of all passages, computed
where they lie, gives a space of few dimensions in which reworded text stays
close to its source.  Passages near an item there are candidates; they count as
contaminated if they keep enough of the item's words in order (longest common
subsequence) and of its answer, the closing words.

Words weigh by how few items have them, never by how few documents: where an item
stands in many copies, the words they share are common and tell it all the same.
The match is judged on all words of the item and the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_documents, row_key, unused
from quarry.operators.sinks import materialize
from quarry.session import table_path

RANK = 64
#: Words in a passage and from one passage to the next.
PASSAGE, STRIDE = 64, 16
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: What ``EDGES`` takes off, as far as it is ASCII.
MARKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def plain(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    return EDGES.sub("", word.lower())


class Items:
    """Benchmark items as sequences of word numbers.

    The first ``telling`` numbers are the words to search by: those few items
    share, and all words of an item that has fewer than six of those.
    """

    def __init__(self, rows: list[tuple[int, str]], common: float = 0.1):
        split = [(i, words) for i, words in ((i, [w for w in map(plain, text.split()) if w]) for i, text in rows) if len(words) > 2]
        uses: dict[str, int] = {}
        for _, words in split:
            for w in set(words):
                uses[w] = uses.get(w, 0) + 1
        limit = max(3, common * len(split))
        telling = {w for w, n in uses.items() if n <= limit}
        telling |= {w for _, words in split if sum(uses[w] <= limit for w in words) < 6 for w in words}
        self.telling = len(telling)
        self.number = {w: k for k, w in enumerate([*sorted(telling), *sorted(uses.keys() - telling)])}
        self.weights = np.log((len(split) + 1) / (np.array([uses[w] for w in sorted(telling)]) + 1)) + 0.1
        self.ids = [i for i, _ in split]
        self.sequences = [np.array([self.number[w] for w in words], "i4") for _, words in split]


def word_numbers(texts: list[str], number: dict[str, int]) -> Iterator[np.ndarray]:
    """For each text the numbers of its words, -1 for those without; ``number`` counts up from 0."""
    split = pc.utf8_split_whitespace(pa.array([t.lower() for t in texts], pa.string()))
    words = pc.utf8_trim(split.flatten(), characters=MARKS)
    # marks without a letter or digit are no words
    known = pa.array([*number, ""], pa.string())
    found = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy(zero_copy_only=False).astype("i4")
    # other alphabets have marks of their own
    odd = np.flatnonzero((found < 0) & ~pc.string_is_ascii(words).to_numpy(zero_copy_only=False))
    found[odd] = [number.get(w, -1) if w else len(number) for w in map(plain, words.take(pa.array(odd)).to_pylist())]
    ends = split.offsets.to_numpy()
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        w = found[a:b]
        yield w[w < len(number)]


def numbered_words(docs: DataFrame, items: Items) -> DataFrame:
    """``doc_id, row, words``: every word's number, or -1, for each document with three telling words."""
    rows = docs.where("text is not null").select("doc_id", row_key().alias("row"), "text")
    telling = items.telling

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.slice(at, 1000)
                found = [w.tobytes() if len(places_of(w, telling)) > 2 else None for w in word_numbers(part["text"].to_pylist(), items.number)]
                out = pa.RecordBatch.from_arrays([part["doc_id"], part["row"], pa.array(found, pa.binary())], names=["doc_id", "row", "words"])
                yield out.filter(out["words"].is_valid())

    return rows.mapInArrow(numbered, "doc_id long, row long, words binary")


def places_of(words: np.ndarray, telling: int) -> np.ndarray:
    """Where the telling words of a document stand."""
    return np.flatnonzero((words >= 0) & (words < telling))


def passages(places: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and summed vectors of a document's passages that hold at least three telling words."""
    starts = np.arange(0, places[-1] + 1, STRIDE)
    a, b = np.searchsorted(places, starts), np.searchsorted(places, starts + PASSAGE)
    full = b - a > 2
    a, b = a[full], b[full]
    sums = np.concatenate((np.zeros((1, vectors.shape[1])), np.cumsum(vectors, 0, dtype="f8")))
    return starts[full], sums[b] - sums[a]


def decoded(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for w in batch["words"]:
        yield np.frombuffer(w.as_buffer(), "i4")


def product(hits: DataFrame, basis: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``A' A basis`` for the matrix ``A`` of all weighted passages, summed where the passages are."""
    weighted, (size, rank) = (basis * weights[:, None]).astype("f4"), basis.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank))

        def add(docs: list[np.ndarray]) -> None:
            sizes, words = np.array([len(w) for w in docs]), np.concatenate(docs)
            # here passages don't overlap: each word belongs to one
            count, before = sizes // PASSAGE + 1, np.cumsum(sizes) - sizes
            passage = np.repeat(np.cumsum(count) - count, sizes) + (np.arange(len(words)) - np.repeat(before, sizes)) // PASSAGE
            there = places_of(words, size)
            words, passage = words[there], passage[there]
            new = np.diff(passage, prepend=-1) != 0
            near = np.add.reduceat(weighted[words], np.flatnonzero(new))
            order = np.argsort(words, kind="stable")
            first = np.flatnonzero(np.diff(words[order], prepend=-1))
            total[words[order[first]]] += np.add.reduceat(near[(np.cumsum(new) - 1)[order]], first)

        docs, held = [], 0
        for b in batches:
            for words in decoded(b):
                docs.append(words)
                held += len(places_of(words, size))
                if held > 20_000:
                    add(docs)
                    docs, held = [], 0
        if docs:
            add(docs)
        total *= weights[:, None]
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(rank))], names=["word", *(f"c{k}" for k in range(rank))])

    columns = [f"c{k}" for k in range(rank)]
    rows = hits.mapInArrow(partial, "word long, " + ", ".join(f"{c} double" for c in columns)).groupBy("word").agg(*(F.sum(c).alias(c) for c in columns))
    out, found = np.zeros((size, rank)), rows.toPandas()
    out[found["word"].to_numpy()] = found[columns].to_numpy()
    return out


def latent_space(hits: DataFrame, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Right singular vectors of all passages by a randomised range finder, one row per word.

    The driver holds a matrix of benchmark words by ``rank``, whatever the size of the corpus.
    """
    rank = min(rank, len(weights))
    start = np.random.default_rng(5).normal(size=(len(weights), rank))
    basis, _ = np.linalg.qr(product(hits, start, weights))
    _, turn = np.linalg.eigh(basis.T @ product(hits, basis, weights))
    return basis @ turn[:, ::-1]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one vector step per element of ``a``."""
    row = np.zeros(len(b) + 1, "i4")
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], np.where(b == x, row[:-1] + 1, 0)))
    return int(row[-1])


class Bound:
    """Tells where a document has too few of an item's telling words for ``kept`` of all its words to be there."""

    def __init__(self, items: Items, kept: float):
        own = [s[s < items.telling] for s in items.sequences]
        size = np.array([len(s) for s in items.sequences])
        # at worst, all words that don't tell are there
        self.least = kept * size - (size - np.array([len(s) for s in own])) - 1e-6
        words, owners = np.concatenate(own), np.repeat(np.arange(len(own)), [len(s) for s in own])
        order = np.argsort(words, kind="stable")
        self.owners, self.first = owners[order], np.searchsorted(words[order], np.arange(items.telling + 1))
        self.reach = -(-(int(size.max()) * 3 // 2 + 1) // PASSAGE)

    def held(self, parts: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
        """How many of each item's telling words are in each of ``size`` parts, given the part of every word."""
        # a word counts once per part
        parts, words = np.divmod(np.unique(parts * (len(self.first) - 1) + words), len(self.first) - 1)
        n = self.first[words + 1] - self.first[words]
        owners = self.owners[np.repeat(self.first[words] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        items = len(self.least)
        return np.bincount(np.repeat(parts * items, n) + owners, minlength=size * items).reshape(size, items)

    def anywhere(self, docs: list[np.ndarray]) -> np.ndarray:
        """For each document, given by its telling words, and item, whether the item can stand in the document."""
        return self.held(np.repeat(np.arange(len(docs)), [len(d) for d in docs]), np.concatenate(docs), len(docs)) >= self.least

    def possible(self, places: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each passage and item, whether the item can stand around the passage."""
        blocks = int(places[-1]) // PASSAGE + 1
        count = self.held(places // PASSAGE, words, blocks)
        total = np.concatenate((np.zeros((1, len(self.least)), "i8"), np.cumsum(count, 0)))
        at = starts // PASSAGE
        return total[np.minimum(at + self.reach + 2, blocks)] - total[np.maximum(at - self.reach, 0)] >= self.least


def best_match(item: np.ndarray, words: np.ndarray, starts: np.ndarray, kept: float, answer: float) -> tuple[float, float] | None:
    """Shares of an item's words and of its closing quarter in the best stretch around the passages at ``starts``.

    A stretch is half as long again as the item, and one begins every quarter of
    the item's length, so a copy with some words added lies whole in one.
    """
    size, step = len(item) * 3 // 2 + 1, max(1, len(item) // 4)
    part = words[max(0, int(starts[0]) - size):int(starts[-1]) + PASSAGE + size]
    own = np.zeros(max(int(item.max()), int(part.max())) + 2, bool)
    own[item] = True
    # -1, a word of no item, reads the last entry
    count = np.concatenate(([0], np.cumsum(own[part])))
    begin = np.arange(0, max(1, len(part) - size + step), step)
    # no stretch has more of the item in order than it has of its words
    begin = begin[count[np.minimum(begin + size, len(part))] - count[begin] >= kept * len(item)]
    best = None
    for a in begin.tolist():
        stretch = part[a:a + size]
        own[:] = False
        own[stretch] = True
        there = own[item]
        closing = float(there[-max(1, len(item) // 4):].mean())
        if closing >= answer and there.mean() >= kept:
            share = common_subsequence(item, stretch) / len(item)
            if share >= kept:
                best = max(best or (0.0, 0.0), (share, closing))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, near: float = 0.4, kept: float = 0.6, answer: float = 0.5, block: int = 20_000) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, row, item_id, similarity, kept_share, answer_share``.

    One row per document and item, with the best passage's figures.  ``near`` is
    the least part of the item's vector that a passage holds in latent space,
    ``similarity`` their cosine, ``kept`` the least share of the item's words
    in order, ``answer`` that of its closing quarter.  ``row`` identifies a
    document by id and text; repeated rows are reported once.  Null and empty
    texts and items with fewer than three words never match.  A benchmark
    of more than ``block`` items is searched in blocks.
    """
    rows = sorted({(r.item_id, r.text) for r in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator()})
    found = [search(docs, Items(rows[at:at + block]), near, kept, answer) for at in range(0, max(1, len(rows)), block)]
    whole = found[0]
    for f in found[1:]:
        whole = whole.unionAll(f)
    return whole


def search(docs: DataFrame, items: Items, near: float, kept: float, answer: float) -> DataFrame:
    """``contaminated`` for one block of items."""
    schema = "doc_id long, row long, item_id long, similarity double, kept_share double, answer_share double"
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    hits, telling = materialize(numbered_words(docs, items), "numbered_words"), items.telling

    weights = items.weights
    space = (latent_space(hits, weights) * weights[:, None]).astype("f4")
    bound = Bound(items, kept)
    targets = np.stack([space[s[s < telling]].sum(0) for s in items.sequences])
    lengths = np.maximum(np.linalg.norm(targets, axis=1), 1e-9)
    together = max(1, 50_000 // len(items.ids))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for docs in batched(zip(decoded(b), b["doc_id"].to_pylist(), b["row"].to_pylist()), together):
                places_in = [places_of(words, telling) for words, _, _ in docs]
                # only items with enough words in a document can be confirmed there
                likely = bound.anywhere([words[places] for (words, _, _), places in zip(docs, places_in)])
                for k in np.flatnonzero(likely.any(1)).tolist():
                    (words, doc_id, row), places = docs[k], places_in[k]
                    starts, sums = passages(places, space[words[places]])
                    if not len(starts):
                        continue
                    along = sums.astype("f4") @ targets.T / lengths
                    # other words of the passage don't make the item in it less near
                    alike = along / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
                    close = (along >= near * lengths) & likely[k]
                    if not close.any():
                        continue
                    # all of a short document is around each of its passages
                    if places[-1] // PASSAGE > bound.reach:
                        close &= bound.possible(places, words[places], starts)
                    for i in np.flatnonzero(close.any(0)).tolist():
                        found = best_match(items.sequences[i], words, starts[close[:, i]], kept, answer)
                        if found:
                            out.append((doc_id, row, items.ids[i], float(alike[close[:, i], i].max()), *found))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()] * 3)], names=["doc_id", "row", "item_id", "similarity", "kept_share", "answer_share"])

    return hits.mapInArrow(matched, schema).dropDuplicates(["row", "item_id"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns and other rows stay.

    Null and empty texts hold none and stay.
    """
    row = unused("row", docs)
    found = contaminated(docs, benchmark).select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, row_key()).join(found, row, "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents that hold a benchmark passage, word for word or reworded."""
    return contaminated(read_documents(spark, base), spark.read.parquet(table_path(base, "benchmark"))).drop("row")
