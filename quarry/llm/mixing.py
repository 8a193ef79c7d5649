"""Mixing document sources to target weights by balanced sampling.

Every document of a source is wanted equally often: target words over the
source's words.  The whole part of that rate is taken outright; the fraction is
an inclusion probability that the cube method rounds to 0 or 1.  It moves the
probabilities of a few documents at a time along the null space of the
constraints (number of documents, number of words), so both totals stay put,
until one of them is decided.  What is left of each block, a handful of
documents, goes on to the next level; the last few are settled by the choice
whose words come nearest the total still owed.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD_PATTERN, read_documents, row_key, unused
from quarry.operators.sinks import materialize

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken at most.
MOST = 3
BLOCK = 4096


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: float = MOST) -> DataFrame:
    """Target words per source: ``source, docs, source_size, target``.

    The words of all sources are shared by weight; a target stops at ``most``
    times its source's words and the excess is shared again among the others.  A
    source is capped exactly if its cap per weight lies below the final share
    per weight, so sorting by that ratio finds the shares without iterating.
    There is one row per source, whatever the number of documents.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).cast("double")
    ratio = most * F.col("source_size") / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    levelled = totals.withColumn("weight", weight).withColumn("level", level).withColumn("ratio", ratio)
    # past the right source the level only falls
    share = F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(everything)
    return levelled.withColumn("share", share).select(
        "source", "docs", "source_size",
        F.when(F.col("ratio") <= F.col("share"), (most * F.col("source_size")).cast("double"))
        .otherwise(F.col("share") * F.col("weight")).alias("target"))


def flight(size: np.ndarray, p: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """Move probabilities until at most two are undecided, keeping their sum and the sum of words."""
    p, active, tiny = p.copy(), [], 1e-9
    for new in range(len(p)):
        if not tiny < p[new] < 1 - tiny:
            p[new] = round(p[new])
            continue
        active.append(new)
        if len(active) < 3:
            continue
        a, b, c = active
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / x if x > 0 else -p[k] / x for k, x in zip(active, u) if x)
        down = min(p[k] / x if x > 0 else (p[k] - 1) / x for k, x in zip(active, u) if x)
        # steps chosen so that every probability stays what it was on average
        step = up if luck[new] * (up + down) < down else -down
        for k, x in zip(active, u):
            p[k] += step * x
        for k in active:
            if not tiny < p[k] < 1 - tiny:
                p[k] = round(p[k])
        active = [k for k in active if 0 < p[k] < 1]
    return p


def landing(size: np.ndarray, wanted: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Settle the last undecided documents by the choice nearest the words still owed.

    ``wanted`` are the probabilities before the flight.  If a large document was
    left over, a few others change sides until no single change comes nearer.
    """
    left = np.flatnonzero((p > 0) & (p < 1))
    owed = size[left] @ p[left]
    best = min(itertools.product((0.0, 1.0), repeat=len(left)), key=lambda take: abs(size[left] @ take - owed))
    p[left], owed = best, owed - size[left] @ best
    free = np.flatnonzero((wanted > 0) & (wanted < 1) & (size > 0))
    for _ in range(8):
        if not len(free):
            break
        after = np.abs(owed - size[free] * (1 - 2 * p[free]))
        k = int(after.argmin())
        if after[k] >= abs(owed):
            break
        owed -= size[free[k]] * (1 - 2 * p[free[k]])
        p[free[k]] = 1 - p[free[k]]
    return p


def rounding(last: bool):
    """Function that rounds one block, its last documents too if ``last``."""
    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        # large documents come first: what stays open to the end is small
        pdf = pdf.sort_values(["size", "luck", "doc_id"], ascending=[False, True, True], ignore_index=True)
        size = pdf["size"].to_numpy("f8")
        wanted = pdf["p"].to_numpy()
        p = flight(size, wanted, (pdf["luck"].to_numpy() & 0xFFFFFFFF) / 2.0**32)
        return pdf.assign(p=landing(size, wanted, p) if last else p)

    return decide


def balanced(units: DataFrame, most_units: int, block: int = BLOCK) -> DataFrame:
    """Round the column ``p`` of ``units`` to 0 or 1 by the cube method within each source.

    ``most_units`` bounds the rows of the largest source and sets the number of
    levels.  No task holds more than about ``block`` rows of a source.
    """
    decided, level = [], 0
    while True:
        groups = math.ceil(most_units / block)
        last = groups <= 1

        part = F.pmod(F.shiftright("luck", 32) + level, F.lit(groups))
        done = units.withColumn("part", part).groupBy("source", "part").applyInPandas(rounding(last), units.withColumn("part", part).schema).drop("part")
        if last:
            return union_all([*decided, done])
        done = materialize(done, "mixing")
        decided.append(done.where("p in (0, 1)"))
        units, most_units, level = done.where("p not in (0, 1)"), 2 * groups + 2, level + 1


def union_all(frames: list[DataFrame]) -> DataFrame:
    whole, *rest = frames
    for f in rest:
        whole = whole.unionByName(f)
    return whole


def mix(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often each document is taken so that its source nears its target.

    Returns ``doc_id, row, source, size, source_size, target, copies, taken`` with one
    row per input row: ``size`` is the number of words (null text: 0), ``copies``
    how often the document is taken, at most ``most`` times (``row`` identifies it by id and text), and ``taken`` the
    words that makes.  A null source is a source of its own, the last one.
    Documents without words are taken no more often than the rest and add
    nothing.  Chance comes from the ids alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = materialize(docs.select("doc_id", row_key().alias("row"), "source", size.alias("size")), "mixing")
    targets = materialize(source_targets(sizes, weights, most), "mixing")
    largest = targets.agg(F.max("docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    units = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("rate", rate).withColumn("whole", F.floor("rate")).withColumn("p", F.col("rate") - F.col("whole"))
        .withColumn("luck", F.xxhash64("doc_id", F.lit("mix")))
        .select("doc_id", "row", "source", "size", "source_size", "target", "whole", "p", "luck")
    )
    copies: Column = (F.col("whole") + F.round("p")).cast("int")
    return balanced(units, largest).select(
        "doc_id", "row", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST) -> DataFrame:
    """The mixed corpus: every document as often as ``mix`` takes it, with all its columns.

    Null and empty texts have no words to add, but may be taken too.
    """
    row, times = unused("row", docs), unused("copies", docs)
    copies = mix(docs, weights, most).groupBy(F.col("row").alias(row)).agg(F.sum("copies").cast("int").alias(times)).where(F.col(times) > 0)
    # repeated rows have their copies added up, so one of them stands for all
    once = docs.withColumn(row, row_key()).join(copies, row).dropDuplicates([row])
    return once.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The stored documents mixed 5 : 2 : 1 by source: words each document contributes."""
    return mix(read_documents(spark, base)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
