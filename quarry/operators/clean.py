"""Projection, filtering, cleaning, ordering and counting operators.

All are DataFrame -> DataFrame (or a small aggregate DataFrame) built from
native expressions, so Catalyst can push filters and prune columns through
them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def find(df: DataFrame, condition: Column) -> DataFrame:
    """Whole rows matching a predicate, e.g. ``find(movies, F.col('rank') > 1)``."""
    return df.filter(condition)


def find_one(df: DataFrame, key: str, value, order_by: list) -> DataFrame:
    """The first row (by ``order_by``) whose ``key`` equals ``value``; empty if none."""
    return df.filter(F.col(key) == F.lit(value)).orderBy(*order_by).limit(1)


def first_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The first row per key by ``order_by`` (ascending), as one aggregate pass."""
    payload = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*payload), F.struct(*order_by)).alias("_first"))
            .select(*keys, "_first.*"))


def select_features(df: DataFrame, keep: list[str] | None = None,
                    drop: list[str] | None = None, rename: dict | None = None) -> DataFrame:
    """Keep or drop columns, optionally renaming some."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any of ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=subset)


def since(df: DataFrame, col: str, start) -> DataFrame:
    """Rows whose ``col`` is on or after ``start``; null dates are excluded."""
    return df.filter(F.col(col) >= F.lit(start).cast("date"))


def in_facets(df: DataFrame, col: str, facets) -> DataFrame:
    """Rows whose ``col`` equals one of ``facets`` (a list, or a one-column DataFrame)."""
    if isinstance(facets, DataFrame):
        return df.join(facets.toDF(col), on=col, how="left_semi")
    return df.filter(F.col(col).isin(list(facets)))


def split_invalid(df: DataFrame, rules: dict[str, Column], exclusive: dict[str, Column] | None = None,
                  reasons_col: str = "reasons") -> DataFrame:
    """Attach a sorted array of failed rule codes and a ``valid`` flag.

    ``rules`` maps a code to a condition that is true when the row fails it.
    ``exclusive`` rules are checked first: when one fails, only its code is
    reported.  Good rows are ``valid``; ``reasons`` is empty for them.  Use
    ``good(df)`` / ``rejected(df)`` to split; together they hold every row once.
    """
    def codes(rs):
        return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(k))
                                         for k, c in rs.items()]))
    reasons = F.array_sort(F.array_distinct(codes(rules)))
    if exclusive:
        first = codes(exclusive)
        reasons = F.when(F.size(first) > 0, F.array_sort(first)).otherwise(reasons)
    return df.withColumn(reasons_col, reasons).withColumn("valid", F.size(reasons_col) == 0)


def good(df: DataFrame) -> DataFrame:
    return df.filter(F.col("valid"))


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("valid"))


def fail_on_invalid(df: DataFrame, reasons_col: str = "reasons") -> DataFrame:
    """Strict mode: the job fails at the first invalid row, naming its reasons."""
    # as a filter the check runs whatever columns are read later
    broken = F.raise_error(F.concat(F.lit("invalid row: "), F.array_join(reasons_col, ","))).cast("boolean")
    return df.filter(F.when(F.size(reasons_col) > 0, broken).otherwise(F.lit(True)))


def drop_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove repeated rows (equal on ``subset``; nulls compare equal)."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def head(df: DataFrame, order_by: list, n: int = 5, pos_col: str | None = None) -> DataFrame:
    """First ``n`` rows in source order, optionally numbered 1..n in ``pos_col``."""
    return top_k(df, order_by, n, pos_col)


def top_k(df: DataFrame, order_by: list, k: int, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` first rows by ``order_by``, numbered 1..k in ``rank_col``.

    Planned as a per-partition top-k followed by one final merge of k rows.
    """
    top = df.orderBy(*order_by).limit(k)
    if not rank_col:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def sort_page(df: DataFrame, order_by: list, skip: int, limit: int,
              pos_col: str | None = None) -> DataFrame:
    """Sort, skip ``skip`` rows, keep ``limit``; ``pos_col`` numbers them from skip + 1."""
    page = df.orderBy(*order_by).offset(skip).limit(limit)
    if not pos_col:
        return page
    return page.withColumn(
        pos_col, (F.row_number().over(Window.orderBy(*order_by)) + F.lit(skip)).cast("int"))


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """Union of batches with the same columns (by name); duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One-row DataFrame with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_report(df: DataFrame, cols: list[str] | None = None, total_col: str = "rows") -> DataFrame:
    """One row per column: ``field``, ``null_count`` (null or NaN), ``any_null``, ``rows``.

    Computed in a single aggregate pass over ``df``.
    """
    cols = cols or df.columns
    types = dict(df.dtypes)

    def missing(c):
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        return F.count_if(cond)

    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[missing(c).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return wide.select(stacked.alias("_r"), F.col("_rows").alias(total_col)).select(
        "_r.field", "_r.null_count", (F.col("_r.null_count") > 0).alias("any_null"), total_col)
