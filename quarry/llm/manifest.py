"""Merkle manifest of a dataset: every document can be proved to belong to it by a few digests.

Documents are the leaves of one tree per language, whose roots are the leaves of
the tree above them.  The digests are stored by content in pages: a record maps
the digest at the top of a small subtree to the digests at its foot, so a proof
of a billion documents looks up a handful of records.  To prove documents, their
requests go down from the root by the digits of their rank: each page hands on
the chosen children together with the siblings passed on the way, and the path,
collected from the root, is reversed at the leaf.

No page holds more than ``WIDTH`` digests and every document is numbered within a
range of rows, so one language may hold all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sinks import materialize

#: Digests at the foot of a page, at most, unless a single node has more children.
WIDTH = 1 << 10
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    """SHA-256 of the joined parts, in lower-case hexadecimal."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)).cast("binary"), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` within ``tree`` in ascending ``order`` and the tree's size ``n``.

    Rows are dealt into sorted ranges and written with their place there; only
    the number of rows per tree and range is looked at across ranges.
    """
    placed = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("range")) - F.col("size")
    runs = runs.select("tree", "range", (F.col("first") - before).alias("shift"), F.sum("size").over(tree).alias("n"))
    return placed.join(runs, ["tree", "range"]).withColumn("rank", F.col("place") - F.col("shift")).drop("place", "range", "shift")


def levels_above(digests: list[str], fanout: int, height: int) -> list[list[str]]:
    """The digests of a page level by level, from its foot to the single one at its top."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest(*below[k:k + fanout]) for k in range(0, len(below), fanout)])
    return levels


def steps(levels: list[list[str]], place: int, fanout: int) -> list[str]:
    """From one place at a page's foot upwards: what stands left and right of it in its run, level by level."""
    path = []
    for level in levels[:-1]:
        first = place - place % fanout
        path += ["".join(level[first:place]), "".join(level[place + 1:first + fanout])]
        place //= fanout
    return path


def page_span(fanout: int) -> int:
    """Tree levels in a page."""
    span = 1
    while fanout ** (span + 1) <= WIDTH:
        span += 1
    return span


def page_width(fanout: int) -> int:
    """Digests at the foot of a full page."""
    return fanout ** page_span(fanout)


def grow(leaves: DataFrame, fanout: int) -> DataFrame:
    """Pages of the trees over ``leaves`` (``tree, rank, n, digest``), from the foot up.

    Returns ``tree, level, page, digest, children, height, above``: ``height`` is
    the number of tree levels in the page and ``above`` the number of pages of
    its level, 1 for the page with the root.
    """
    span, width = page_span(fanout), page_width(fanout)

    def page(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        n, digests = rows["n"][0].as_py(), rows["digest"].to_pylist()
        height = span
        if n <= width:  # the whole tree: it ends when one node remains
            height = 0
            while fanout**height < n:
                height += 1
        top = levels_above(digests, fanout, height)[-1][0]
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "page": pa.array([key[1].as_py()], pa.int64()), "digest": [top], "children": pa.array([digests], pa.list_(pa.string())),
                         "height": pa.array([height], pa.int32()), "above": pa.array([-(-n // width)], pa.int64())})

    nodes, pages, level = leaves.select("tree", "rank", "n", "digest"), None, 0
    while True:
        grown = nodes.groupBy("tree", F.expr(f"rank div {width}").alias("page")).applyInArrow(
            page, "tree string, page long, digest string, children array<string>, height int, above long")
        grown = materialize(grown.withColumn("level", F.lit(level)), "pages")
        pages = grown if pages is None else pages.unionAll(grown)
        nodes = grown.where("above > 1").select("tree", F.col("page").alias("rank"), F.col("above").alias("n"), "digest")
        if nodes.isEmpty():
            return pages
        level += 1


def open_pages(found: DataFrame, fanout: int) -> DataFrame:
    """``tree, rank, digest, path``: every child of the pages ``found``, with the siblings passed from the root down to it."""
    width = page_width(fanout)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                levels, n = levels_above(r["children"], fanout, r["height"]), len(r["children"])
                paths = [r["path"] + steps(levels, k, fanout)[::-1] for k in range(n)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["tree"]] * n, pa.string()), pa.array(range(r["page"] * width, r["page"] * width + n), pa.int64()),
                    pa.array(r["children"], pa.string()), pa.array(paths, pa.list_(pa.string()))], names=["tree", "rank", "digest", "path"])

    return found.mapInArrow(choose, "tree string, rank long, digest string, path array<string>")


def descend(starts: DataFrame, pages: DataFrame, requests: DataFrame, fanout: int) -> DataFrame:
    """Pages at the foot of the trees that hold requested ranks, with the path from the root to each.

    ``starts`` gives each tree's root ``digest`` and the ``path`` above it,
    ``requests`` the wanted ``tree, rank``.  Records are found by their digest,
    once per page however many requests pass it.  Returns ``tree, page, children, height, path``.
    """
    # equal pages are one record
    store = pages.select("level", "digest", "children", "height").dropDuplicates(["level", "digest"])
    tops = pages.where("above = 1").select("tree", "level", "page").join(starts, "tree")
    on_level = lambda rows, level: rows.where(F.col("level") == level).drop("level")
    records = lambda here, level: here.join(on_level(store, level), "digest").select("tree", "page", "children", "height", "path")
    level = tops.agg(F.max("level")).first()[0] or 0
    here = on_level(tops, level)
    while level:
        wanted = requests.select("tree", F.expr(f"rank div {page_width(fanout)**level}").alias("page")).distinct()
        chosen = open_pages(records(here, level), fanout).withColumnRenamed("rank", "page").join(wanted, ["tree", "page"])
        level -= 1
        here = chosen.unionByName(on_level(tops, level))
    return records(here, 0)


def fold(requests: DataFrame, found: DataFrame, fanout: int) -> DataFrame:
    """Prove each request (``tree, rank, doc_id, digest, claimed``) from the page that holds it.

    Returns ``tree, doc_id, leaf, proof_sha256, folded_root``, the last from the claimed digest.
    """
    width = page_width(fanout)

    def prove(asked: pa.Table, page: pa.Table) -> pa.Table:
        proofs, folded = [], []
        if len(asked):
            record = page.to_pylist()[0]
            levels, above = levels_above(record["children"], fanout, record["height"]), record["path"][::-1]
            for rank, node in zip(asked["rank"].to_pylist(), asked["claimed"].to_pylist()):
                path = steps(levels, rank % width, fanout) + above
                proofs.append(digest(*path))
                for left, right in zip(path[::2], path[1::2]):
                    node = digest(left, node, right)
                folded.append(node)
        return pa.table([*(asked[c] for c in ("tree", "doc_id", "digest")), pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                        names=["tree", "doc_id", "leaf", "proof_sha256", "folded_root"])

    asked = requests.select("tree", F.expr(f"rank div {width}").alias("page"), "rank", "doc_id", "digest", "claimed")
    return asked.groupBy("tree", "page").cogroup(found.groupBy("tree", "page")).applyInArrow(
        prove, "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string")


def audit(docs: DataFrame, received: dict[str, str], fanout: int = 2) -> DataFrame:
    """Check documents as received against the manifest of the documents as stored.

    ``docs`` holds the stored columns ``doc_id, source, lang, n_chars, text``;
    ``received`` maps those that came with another value to the column of ``docs``
    that has it.  Returns one row per input row: ``doc_id``, its ``leaf``, the
    ``subroot`` of its language, the ``root``, the ``proof_sha256`` of the
    siblings from leaf to root, the ``folded_root`` that the received document
    and these siblings give, and ``verified``, whether it is the root.

    Leaves stand in ascending ``doc_id`` order, null ids first and repeated ones
    by digest; a null language comes before all others.  Null and empty texts
    have different leaves.  No documents, no rows.
    """
    stored, came = (leaf_digest([F.col(c) for c in names]) for names in (FIELDS, [received.get(c, c) for c in FIELDS]))
    # a null language is a tree of its own, and first
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = ranked(docs.select(tree.alias("tree"), "doc_id", stored.alias("digest"), came.alias("claimed")), ["doc_id", "digest", "claimed"])
    pages = grow(leaves, fanout)

    languages = ranked(pages.where("above = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    upper = grow(languages, fanout)
    root = upper.where("above = 1").select("tree", "digest", F.array().cast("array<string>").alias("path"))
    paths = open_pages(descend(root, upper, languages, fanout), fanout).select("rank", "path")
    starts = materialize(languages.join(paths, "rank").select(F.col("name").alias("tree"), "digest", "path"), "subroots")

    proofs = fold(leaves, descend(starts, pages, leaves, fanout), fanout).join(starts.select("tree", F.col("digest").alias("subroot")), "tree")
    top = F.lit((root.first() or {"digest": None})["digest"])
    return proofs.select("doc_id", "leaf", "subroot", top.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == top).alias("verified"))
