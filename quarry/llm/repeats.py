"""Repeated passages by longest previous factors over a sampled suffix array.

A byte is removed if a string of ``length`` bytes covering it also starts in an
earlier document.  In suffix order such a string stands next to its copies: the
nearest neighbours from smaller documents share its longest earlier match.  All
suffixes of a corpus are far too many to sort, and most never repeat, so:

1. Every window of ``length`` bytes names one of its positions, an anchor, by the
   lowest hash inside it.  Equal windows name the same place, whatever surrounds
   them, and neighbouring windows mostly share theirs.
2. Anchors whose following bytes occur only once in the corpus are dropped.
3. The windows around the others are dealt by anchor, put in suffix order, and
   their previous factors of full length found.

Documents are handled in groups of a few megabytes.  Copies within a group are
settled there, and of equal surroundings only the earliest is passed on, so a
passage that a third of all documents share sends one row per group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_documents, row_key
from quarry.llm.near_duplicates import STEP, scramble
from quarry.operators.sinks import materialize

GROUP_BYTES = 12 << 20
#: Bytes after an anchor that identify it; the other positions of a window are free for it to lie in.
KEY = 20
CHUNK = 1 << 18
#: Windows that are put in suffix order at once.
SORTED = 1 << 18


def words_at(buffer: bytes) -> np.ndarray:
    """The eight bytes from every position as a big-endian number; the buffer is padded by 64 bytes."""
    n = len(buffer) - 64
    out = np.empty((n + 7) // 8 * 8 + 48, "u8")
    for k in range(8):
        out[k::8] = np.frombuffer(buffer, ">u8", len(out) // 8, k)
    return out


def anchors(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text with a full window: its number, then key, first and last window start of its anchors."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK):
            size += len(texts[end])
            end += 1
        buffer = b"".join(texts[at:end]) + bytes(64)
        starts = np.cumsum([0, *map(len, texts[at:end])])
        x = words_at(buffer)
        bits = np.uint64(max(1, len(x) - 1).bit_length())
        h = ((x * STEP) ^ (x >> np.uint64(31))) * STEP
        h = (h >> bits << bits) | np.arange(len(h), dtype="u8")
        reach, wide = length - KEY + 1, 1
        while 2 * wide <= reach:
            h = np.minimum(h[:-wide], h[wide:])
            wide *= 2
        if wide < reach:
            h = np.minimum(h[:len(h) - (reach - wide)], h[reach - wide:])
        place = (h & ((np.uint64(1) << bits) - np.uint64(1))).astype("i8")
        for k in range(at, end):
            a, b = starts[k - at], starts[k - at + 1] - length + 1
            if b <= a:
                continue
            p = place[a:b]
            first = np.flatnonzero(np.concatenate(([True], p[1:] != p[:-1])))
            last = np.append(first[1:], len(p)) - 1
            p = p[first]
            yield k, scramble(x[p] * STEP + scramble(x[p + 8] + STEP * (x[p + KEY - 8]))).view("i8"), first, last
        at = end


def text_bytes(table: pa.Table) -> tuple[list, list[bytes], list]:
    """Rows of a group in document order: order number, text and row identity."""
    rows = sorted(zip(table["doc"].to_pylist(), table["row"].to_pylist(), table["text"].to_pylist()))
    return [r[0] for r in rows], [r[2].encode() for r in rows], [r[1] for r in rows]


def cut(text: bytes, starts: list[int], stops: list[int], length: int) -> tuple[int, int, str]:
    """Removed bytes, maximal removed runs and checksum of the rest, given runs of repeated window starts."""
    edge = np.zeros(len(text) + 1, "i4")
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.asarray(stops, "i8") + length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0]) if len(gone) else 0
    return int(gone.sum()), runs, hashlib.sha256(np.frombuffer(text, "u1")[~gone].tobytes()).hexdigest()


def previous_factors(doc: np.ndarray, sizes: np.ndarray, counts: np.ndarray, context: bytes, length: int) -> np.ndarray:
    """Which windows have a full-length match in an earlier document.

    ``context`` joins pieces of ``sizes`` bytes with ``counts`` windows each, from
    documents ``doc``.  Windows are sorted as suffixes, those that agree on all
    ``length`` bytes by document; the previous smaller position of one is then the
    first of its run.
    """
    begin, before = np.cumsum(sizes) - sizes, np.cumsum(counts) - counts
    total = int(counts.sum())
    x = words_at(context + bytes(64))

    def places(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window's piece and where it starts in ``context``."""
        piece = np.searchsorted(before, windows, "right") - 1
        return piece, begin[piece] + windows - before[piece]

    # equal windows have equal hashes: classes are sorted one after another, in bounded memory
    classes = -(-total // SORTED)
    which = np.zeros(total, "u2")
    for k in range(0, total if classes > 1 else 0, SORTED):
        _, at = places(np.arange(k, min(k + SORTED, total)))
        which[k:k + SORTED] = scramble(x[at] * STEP + x[at + length - 8]) % np.uint64(classes)
    found = np.zeros(total, bool)
    for k in range(classes):
        windows = np.flatnonzero(which == k)
        if not len(windows):
            continue
        piece, at = places(windows)
        own = doc[piece]
        keys = [x[at + j] for j in [*range(0, length - 7, 8), length - 8]]
        order = np.lexsort((own, *keys[::-1]))
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([key[order[1:]] != key[order[:-1]] for key in keys])
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        found[windows[order]] = own[order] > own[order[first]]
    return found


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each whole text without passages that an earlier document has.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, one row per
    input row.  Texts are taken as UTF-8 and a null one as empty.  Earlier means a
    smaller id; null ids come last, and rows with the same id never remove each
    other's text.  ``length`` must be at least 28.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = math.ceil(total / GROUP_BYTES) or 1
    row = row_key()
    dealt = texts.select(F.pmod(row, F.lit(groups)).cast("int").alias("g"), "doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), row.alias("row"), "text")

    # whole copies of an earlier document are settled at once and take no part in the search
    whole = dealt.select("g", "row", "doc", F.xxhash64("text").alias("text"), F.octet_length("text").alias("size")).where(F.col("size") >= length)
    least = whole.groupBy("text", "size").agg(F.min("doc").alias("least"))
    copies = materialize(whole.join(least, ["text", "size"]).where("doc > least").select("g", "row", F.lit(0).alias("first"), (F.col("size") - length).alias("last")), "copies")

    def without(table: pa.Table, copies: pa.ChunkedArray) -> pa.Table:
        return table.filter(pa.compute.invert(pa.compute.is_in(table["row"], copies.combine_chunks())))

    def keys(left: pa.Table, right: pa.Table) -> pa.Table:
        """Distinct anchor keys of a group, twice if two of its documents have them."""
        table = without(left, right["row"])
        doc, text, _ = text_bytes(table)
        found = [(np.unique(k), n) for n, k, _, _ in anchors(text, length)]
        g = left["g"][0].as_py() if len(left) else 0
        every, n = np.unique(np.concatenate([k for k, _ in found] or [np.empty(0, "i8")]), return_counts=True)
        every = np.repeat(every, np.minimum(n, 2))
        return pa.table({"key": every, "g": np.full(len(every), g, "i4")})

    # one shuffle by key: a key held by one document only is dropped
    repeated = (
        dealt.groupBy("g").cogroup(copies.groupBy("g")).applyInArrow(keys, "key long, g int")
        .selectExpr("key", "g", "count(*) over (partition by key) as n").where("n > 1").select("g", "key", F.lit(None).cast("long").alias("row"))
    )
    known = repeated.unionAll(copies.select("g", F.lit(None).cast("long").alias("key"), "row"))

    def surroundings(left: pa.Table, right: pa.Table) -> pa.Table:
        """Windows around repeated anchors; those settled within the group carry no text."""
        out = []
        if len(left) and len(right):
            wanted = np.unique(right["key"].drop_null().to_numpy())
            doc, text, rows = text_bytes(without(left, right["row"].drop_null()) if len(wanted) else left[:0])
            seen: dict[bytes, int] = {}
            for n, key, first, last in anchors(text, length):
                hit = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
                for k in np.flatnonzero(wanted[hit] == key).tolist():
                    a, b = int(first[k]), int(last[k])
                    context = text[n][a:b + length]
                    known = seen.setdefault(context, doc[n]) < doc[n]
                    out.append((int(key[k]), rows[n], doc[n], a, b, None if known else context))
        g = left["g"][0].as_py() if len(left) else 0
        columns = list(zip(*out)) or [[]] * 6
        part = np.asarray(columns[0], "i8") % groups
        return pa.table([pa.array(part.astype("i4")), pa.array(np.full(len(part), g, "i4")),
                         *(pa.array(c, t) for c, t in zip(columns[1:], (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())))],
                        names=["part", "g", "row", "doc", "first", "last", "context"])

    def factors(table: pa.Table) -> pa.Table:
        """Runs of window starts that repeat an earlier document."""
        open_ = table.filter(pa.compute.is_valid(table["context"]))
        settled = table.filter(pa.compute.is_null(table["context"])).select(["g", "row", "first", "last"])
        first, last = (open_[c].to_numpy().astype("i8") for c in ("first", "last"))
        counts = last - first + 1
        found = previous_factors(open_["doc"].to_numpy(), counts + length - 1, counts, b"".join(open_["context"].to_pylist()), length)
        hit = np.flatnonzero(found)
        before = np.cumsum(counts) - counts
        piece = np.searchsorted(before, hit, "right") - 1
        start = first[piece] + hit - before[piece]
        # neighbouring starts of one piece make a run
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (np.diff(piece) != 0)
        ends = np.append(np.flatnonzero(new)[1:], len(hit)) - 1 if len(hit) else hit
        own = open_.select(["g", "row"]).take(pa.array(piece[new]))
        runs = pa.table({"g": own["g"], "row": own["row"], "first": start[new].astype("i4"), "last": start[ends].astype("i4")})
        return pa.concat_tables([settled.cast(runs.schema), runs]).combine_chunks()

    def cleaned(left: pa.Table, right: pa.Table) -> pa.Table:
        marks: dict[int, tuple[list, list]] = {}
        for r, a, b in zip(*(right[c].to_pylist() for c in ("row", "first", "last"))):
            starts, stops = marks.setdefault(r, ([], []))
            starts.append(a)
            stops.append(b)
        text = [t.encode() for t in left["text"].to_pylist()]
        out = [cut(t, *marks.get(r, ([], [])), length) for t, r in zip(text, left["row"].to_pylist())]
        removed, spans, digest = zip(*out) if out else ((), (), ())
        return pa.table([left["doc_id"].combine_chunks(), pa.array(map(len, text), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digest, pa.string())],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    windows = dealt.groupBy("g").cogroup(known.groupBy("g")).applyInArrow(
        surroundings, "part int, g int, row long, doc long, first int, last int, context binary")
    runs = windows.groupBy("part").applyInArrow(factors, "g int, row long, first int, last int").unionAll(copies)
    return dealt.groupBy("g").cogroup(runs.groupBy("g")).applyInArrow(
        cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """The stored documents without their passages of 50 bytes and more that an earlier document has."""
    return remove_repeats(read_documents(spark, base))
