"""A bitmap that keeps rows out of joins in which they can't match.

Keys are hashed into a bitmap of fixed size, merged by a partial aggregate and
held by every task.  A row whose bit is not set has no partner for certain; the
others may have one and still need the exact join.  However many keys there are,
the bitmap has at most ``SLOTS`` bits, in rows of 64 each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap; it is sent to every executor in half a million rows of two numbers at most.
SLOTS = 1 << 25


def sieved(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``rows`` with ``_possible``: false where column ``on`` is certainly not among ``keys``.

    Null is never among them.
    """
    slot = F.xxhash64(on).bitwiseAND(F.lit(SLOTS - 1))
    bit = F.when(F.col(on).isNotNull(), slot)
    words = (
        keys.where(F.col(on).isNotNull()).select(slot.alias("_slot"))
        .groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(_slot & 63 as int))")).alias("_bits"))
    )
    marked = rows.withColumn("_slot", bit).withColumn("_word", F.shiftright("_slot", 6))
    held = F.expr("coalesce(shiftrightunsigned(_bits, cast(_slot & 63 as int)) & 1L, 0L) = 1L")
    return marked.join(F.broadcast(words), "_word", "left").withColumn("_possible", held).select(*rows.columns, "_possible")


def possible(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The ``rows`` whose column ``on`` may be among ``keys``: all that are and a few more."""
    return sieved(rows, keys, on).where("_possible").drop("_possible")
