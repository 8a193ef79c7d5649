"""Following next-page links across stored pages, as a distributed graph job.

Each stored page has at most one next link, so the pages form a functional
graph and every chain from a seed is a path that either ends (no link, or a
link to a page that is not stored) or runs into a page already reached (a
cycle or self link).  Chains are followed with pointer doubling:

1. ``J[0](v)`` is the stored successor of ``v``; ``J[k+1](v) = J[k](J[k](v))``,
   one self-join per level, ``K = ceil(log2(n))`` levels for groups of at most
   ``n`` pages.
2. From each seed the positions ``0 .. 2^K - 1`` of its path are enumerated
   top-down: a frontier row ``(seed, v, d)`` at level ``k`` stands for
   positions ``d .. d + 2^k - 1`` and splits into ``(seed, v, d)`` and
   ``(seed, J[k](v), d + 2^k)``.  Rows of one seed at the same page are merged
   to the smallest ``d`` at every level, which is exact and keeps the
   frontier no larger than the set of pages the seed reaches.

The smallest ``d`` per ``(seed, page)`` is the page's depth on the chain, and
the pages kept are exactly those reached before the first revisit.  The work
is ``O(K)`` joins over rows spread by page, so a long chain or a crawl holding
a large share of all pages does not concentrate in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sieve import sieved
from quarry.operators.sinks import materialize


def _levels(largest: int) -> int:
    """Number of doubling levels needed for groups of at most ``largest`` pages."""
    return max(0, math.ceil(math.log2(largest))) if largest > 1 else 0


def follow_links(nodes: DataFrame, seeds: DataFrame, group: list[str] | None = None,
                 url: str = "url", next_url: str = "next_url",
                 weight: str | None = None) -> DataFrame:
    """Pages reached from each seed by following next links, each once, with depth.

    ``nodes``: one row per stored page (``group`` columns, ``url``, ``next_url``);
    ``next_url`` may be null or name a page that is not stored, either of
    which ends the chain.  ``seeds``: ``group`` columns and ``url`` of the
    chain starts; seeds that are not stored reach nothing.

    Returns ``group`` columns, ``seed``, ``url`` and ``depth`` (0 for the seed).
    With ``weight`` (a numeric column of ``nodes``) also ``offset``: the sum of
    the weights of the pages before this one on the seed's chain, e.g. the
    position of a page's first record when records are numbered along a chain.
    """
    group = list(group or [])
    w = F.col(weight).cast("bigint") if weight else F.lit(0).cast("bigint")
    n = nodes.select(*group, F.col(url).alias("_v"), F.col(next_url).alias("_n"), w.alias("_w"))
    stored = n.select(*group, F.col("_v").alias("_n"), F.lit(True).alias("_ok"))
    jump0 = (n.join(stored, on=[*group, "_n"], how="left")
             .select(*group, "_v", F.when(F.col("_ok"), F.col("_n")).alias("_j"), "_w"))

    seed_rows = seeds.select(*group, F.col(url).alias("_v"))
    out = [*group, "seed", F.col("_v").alias(url), F.col("_d").cast("int").alias("depth")]
    if weight:
        out.append(F.col("_o").alias("offset"))

    largest = (n.groupBy(*group).count().agg(F.max("count")).first()[0] or 0) if group else n.count()
    levels = _levels(largest)
    jumps = [materialize(jump0, "jumps")]
    ahead = None
    while len(jumps) < levels:
        prev = jumps[-1]
        if not group:
            # chains are far shorter than a whole table: see how many pages are still ahead
            before, ahead = ahead, prev.where("_j is not null").agg(F.count_distinct("_j")).first()[0]
            if not ahead:
                levels = max(1, len(jumps) - 1)
                break
            if ahead == before:
                # only cycles go on, and none has more pages than that
                levels = min(levels, _levels((1 << (len(jumps) - 1)) + ahead))
                if len(jumps) >= levels:
                    break
        nxt = prev.join(
            prev.select(*group, F.col("_v").alias("_j"), F.col("_j").alias("_jj"), F.col("_w").alias("_ww")),
            on=[*group, "_j"], how="left",
        ).select(*group, "_v", F.col("_jj").alias("_j"),
                 (F.col("_w") + F.coalesce(F.col("_ww"), F.lit(0))).alias("_w"))
        jumps.append(materialize(nxt, "jumps"))

    frontier = (seed_rows
                .join(n.select(*group, "_v"), on=[*group, "_v"], how="left_semi")
                .select(*group, F.col("_v").alias("seed"), "_v", F.lit(0).alias("_d"),
                        F.lit(0).cast("bigint").alias("_o")))
    for k in range(levels - 1, -1, -1):
        step = 1 << k
        # Each row keeps its own position and, when the jump exists, adds the
        # position 2^k further on; one join per level, one reference to the
        # previous frontier, so the plan grows linearly with the levels.
        halves = F.array_compact(F.array(
            F.struct(F.col("_d").alias("d"), F.col("_o").alias("o"), F.col("_v").alias("v")),
            F.when(F.col("_j").isNotNull(),
                   F.struct((F.col("_d") + F.lit(step)).alias("d"), (F.col("_o") + F.col("_w")).alias("o"),
                            F.col("_j").alias("v")))))
        # The copy with the smallest depth also has the smallest offset.
        frontier = (frontier.join(jumps[k], on=[*group, "_v"], how="left")
                    .select(*group, "seed", F.explode(halves).alias("_e"))
                    .groupBy(*group, "seed", F.col("_e.v").alias("_v"))
                    .agg(F.min(F.struct("_e.d", "_e.o")).alias("_m"))
                    .select(*group, "seed", "_v", F.col("_m.d").alias("_d"), F.col("_m.o").alias("_o")))
    return frontier.select(*out)


def _cycles(edges: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, _v, _size, _last`` for links ``_v`` to ``_j`` that are all part of cycles: its pages, and the one before it."""
    found = materialize(edges.select(*keys, "_v", "_j", F.least("_v", "_j").alias("_low")), "cycles")
    while True:
        ahead = found.select(*keys, F.col("_v").alias("_j"), F.col("_j").alias("_jj"), F.col("_low").alias("_next"))
        wider = materialize(found.join(ahead, [*keys, "_j"]).select(
            *keys, "_v", F.col("_jj").alias("_j"), F.least("_low", "_next").alias("_low"), (F.col("_next") < F.col("_low")).alias("_moved")), "cycles")
        if wider.where("_moved").isEmpty():  # every page knows the first of its cycle
            break
        found = wider.drop("_moved")
    sizes = found.groupBy(*keys, "_low").agg(F.count("*").alias("_size"))
    before = edges.select(*keys, F.col("_j").alias("_v"), F.col("_v").alias("_last"))
    return found.join(sizes, [*keys, "_low"]).select(*keys, "_v", "_size").join(before, [*keys, "_v"])


def chain_ends(nodes: DataFrame, seeds: DataFrame, group: list[str] | None = None,
               url: str = "url", next_url: str = "next_url") -> DataFrame:
    """How the chain from each stored seed ends: ``group`` columns, ``seed``, ``pages``, ``last_url`` and ``cycle``.

    ``pages`` counts the pages reached, each once, ``last_url`` is the one reached
    last and ``cycle`` tells whether it links to a page already reached.  Takes
    the same tables as :func:`follow_links` but never lists a chain: every page
    adds up twice as many pages in each step, so however many seeds share a tail,
    the work is a few joins of the table of pages with itself.
    """
    keys = list(group or [])
    n = nodes.select(*keys, F.col(url).alias("_v"), F.col(next_url).alias("_j"))
    stored = n.select(*keys, F.col("_v").alias("_j"), F.lit(True).alias("_ok"))
    links = n.join(stored, [*keys, "_j"], "left").select(*keys, "_v", F.when(F.col("_ok"), F.col("_j")).alias("_j"))

    def doubled(state: DataFrame, until=lambda ahead, before: not ahead) -> DataFrame:
        """Add up ``_n`` pages and take the last row's ``_last`` and ``_entry`` until all chains have ended."""
        ahead = None
        while True:
            before, ahead = ahead, state.where("_j is not null").select(*keys, "_j").distinct().count()
            if until(ahead, before):
                return state
            after = state.select(*keys, F.col("_v").alias("_j"), *(F.col(c).alias(f"{c}2") for c in ("_j", "_n", "_last", "_entry")))
            further = state.where("_j is not null").join(after, [*keys, "_j"]).select(
                *keys, "_v", F.col("_j2").alias("_j"), (F.col("_n") + F.col("_n2")).alias("_n"), F.col("_last2").alias("_last"), F.col("_entry2").alias("_entry"))
            state = materialize(further.unionByName(state.where("_j is null")), "chain_ends")

    one = F.lit(1).cast("long").alias("_n")
    # the pages still ahead grow fewer until only those on cycles are left
    state = doubled(materialize(links.select(*keys, "_v", "_j", one, F.col("_v").alias("_last"), F.lit(None).cast("string").alias("_entry")), "chain_ends"),
                    lambda ahead, before: not ahead or ahead == before)
    ends = state.where("_j is null").select(*keys, "_v", "_n", "_last", F.lit(False).alias("cycle"))
    endless = state.where("_j is not null")
    if not endless.isEmpty():
        on_cycle = materialize(endless.select(*keys, F.col("_j").alias("_v")).distinct(), "on_cycle")
        cycles = materialize(_cycles(links.join(on_cycle, [*keys, "_v"]), keys), "cycles")
        entries = on_cycle.select(*keys, F.col("_v").alias("_j"), F.lit(True).alias("_in"))
        tails = links.join(endless.select(*keys, "_v"), [*keys, "_v"], "left_semi").join(on_cycle, [*keys, "_v"], "left_anti").join(entries, [*keys, "_j"], "left")
        tails = doubled(materialize(tails.select(
            *keys, "_v", F.when(F.col("_in").isNull(), F.col("_j")).alias("_j"), one, F.col("_v").alias("_last"), F.when(F.col("_in"), F.col("_j")).alias("_entry")), "chain_ends"))
        entered = cycles.select(*keys, F.col("_v").alias("_entry"), "_size", F.col("_last").alias("_end"))
        ends = ends.unionAll(cycles.select(*keys, "_v", "_size", "_last", F.lit(True))).unionAll(
            tails.join(entered, [*keys, "_entry"]).select(*keys, "_v", F.col("_n") + F.col("_size"), "_end", F.lit(True)))
    return seeds.select(*keys, F.col(url).alias("_v")).join(ends, [*keys, "_v"]).select(
        *keys, F.col("_v").alias("seed"), F.col("_n").alias("pages"), F.col("_last").alias("last_url"), "cycle")


def unvisited(candidates: DataFrame, visited: DataFrame, on: str = "url") -> DataFrame:
    """Candidate rows whose ``on`` value is not among ``visited``.

    A bitmap of the visited values tells most new ones at once; only rows that
    may have been visited are shuffled for the exact join.
    """
    marked = sieved(candidates, visited, on)
    unsure = marked.where("_possible").drop("_possible")
    return marked.where("not _possible").drop("_possible").unionByName(
        unsure.join(visited.select(on), on=on, how="left_anti").select(*candidates.columns))
