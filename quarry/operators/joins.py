"""Joins that replace the lookup loops of a crawler: detail pages, positional pairing, visited sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.pagination import unvisited

__all__ = ["attach_detail", "zip_by_position", "unvisited"]


def attach_detail(listing: DataFrame, details: DataFrame, on: str, value_cols: list[str]) -> DataFrame:
    """Each listing row with the ``value_cols`` of the detail row whose ``on`` equals its own.

    ``details`` must hold one row per ``on`` value (e.g. the latest stored copy
    of each detail page); listing rows without a detail get nulls.
    """
    return listing.join(details.select(on, *value_cols), on=on, how="left")


def zip_by_position(left: DataFrame, right: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Pair two lists by index within ``keys``: a full outer equi-join on ``keys + [pos]``.

    A position present on one side only keeps its row with nulls on the
    other, so length mismatches stay visible instead of raising.
    """
    return left.join(right, on=[*keys, pos], how="full_outer")


def zip_arrays(a: str, b: str, names: tuple[str, str] = ("left", "right"), pos: str = "i"):
    """Row-wise pairing of two array columns by index, the shorter padded with nulls.

    Returns a generator expression for ``select``: ``pos`` and the two values.
    """
    pairs = F.arrays_zip(F.col(a).alias(names[0]), F.col(b).alias(names[1]))
    return F.posexplode(pairs).alias(pos, "_pair")
