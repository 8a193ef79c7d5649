"""Collection queries as DataFrame operators.

These cover the query families a document-store user reaches for (filters
on values, paths, types, patterns and arrays; projection; grouping; sorting
and paging; unwinding arrays; lookups; bucketing; facets; window fields;
unions; computed fields), each as a function that takes and returns a
DataFrame and is built only from native Spark expressions.  They compose
with ``DataFrame.transform``.

Document columns are Spark ``VARIANT`` values; :func:`field` and
:func:`json_type` read them strictly, so a string ``"9.2"`` is never taken
for the number 9.2.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- filters -------------------------------------------------------------------


def where_compare(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is true; a null (unknown) comparison does not match."""
    return df.filter(F.coalesce(cond, F.lit(False)))


def not_equal(c, value) -> Column:
    """Document-store "not equal": also true when the value is missing or null."""
    return F.coalesce(_col(c) != F.lit(value), F.lit(True))


def not_in(c, values) -> Column:
    """Document-store "not in": also true when the value is missing or null."""
    return F.coalesce(~_col(c).isin(list(values)), F.lit(True))


def where_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches the Java regular expression ``pattern`` (null never matches)."""
    return df.filter(F.coalesce(F.col(col).rlike(pattern), F.lit(False)))


def where_array(df: DataFrame, col: str, contains=None, contains_all=None,
                any_match=None, min_size: int | None = None, size: int | None = None) -> DataFrame:
    """Array tests: contains a value, contains all values, any element matching, length."""
    a = F.col(col)
    cond = a.isNotNull()
    if contains is not None:
        cond = cond & F.array_contains(a, F.lit(contains))
    if contains_all is not None:
        cond = cond & (F.size(F.array_except(F.array(*[F.lit(v) for v in contains_all]), a)) == 0)
    if any_match is not None:
        cond = cond & F.exists(a, any_match)
    if min_size is not None:
        cond = cond & (F.size(a) >= min_size)
    if size is not None:
        cond = cond & (F.size(a) == size)
    return df.filter(F.coalesce(cond, F.lit(False)))


# --- document fields -----------------------------------------------------------


def path_of(path: str) -> str:
    """'meta.awards.wins' -> '$.meta.awards.wins' (variant path syntax)."""
    return path if path.startswith("$") else "$." + ".".join(
        f"['{p}']" if not p.replace("_", "").isalnum() else p for p in path.split("."))


def sub(doc, path: str) -> Column:
    """The variant at ``path`` (null when the path is missing)."""
    return F.variant_get(_col(doc), path_of(path), "variant")


def json_type(v) -> Column:
    """JSON type of a variant value: string, number, boolean, null, object, array; null if missing."""
    t = F.schema_of_variant(_col(v))
    return (F.when(_col(v).isNull(), F.lit(None))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def is_integer_type(v) -> Column:
    t = F.schema_of_variant(_col(v))
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | (t.startswith("DECIMAL") & t.endswith(",0)"))


def field(doc, path: str, kind: str) -> Column:
    """Strict typed read of ``path``: null when missing, null, or of another JSON type.

    ``kind`` is 'string', 'number' (as double), 'integer' (as bigint),
    'boolean', 'object' or 'array' (as variant).
    """
    v = sub(doc, path)
    jt = json_type(v)
    if kind == "string":
        return F.when(jt == "string", F.variant_get(v, "$", "string"))
    if kind == "number":
        return F.when(jt == "number", F.try_variant_get(v, "$", "double"))
    if kind == "integer":
        return F.when((jt == "number") & is_integer_type(v), F.try_variant_get(v, "$", "bigint"))
    if kind == "boolean":
        return F.when(jt == "boolean", F.variant_get(v, "$", "boolean"))
    if kind in ("object", "array"):
        return F.when(jt == kind, v)
    raise ValueError(f"unknown kind {kind!r}")


def has_field(doc, path: str) -> Column:
    """Whether ``path`` exists (a JSON null counts as present)."""
    return sub(doc, path).isNotNull()


def where_field(df: DataFrame, doc: str, path: str, exists: bool | None = None,
                json_kind: str | None = None) -> DataFrame:
    """Filter on a nested path: existence and/or JSON type."""
    cond = F.lit(True)
    if exists is not None:
        cond = cond & (has_field(doc, path) == F.lit(exists))
    if json_kind is not None:
        cond = cond & F.coalesce(json_type(sub(doc, path)) == json_kind, F.lit(False))
    return df.filter(cond)


# --- shaping ---------------------------------------------------------------------


def reshape(df: DataFrame, keep: list | None = None, drop: list[str] | None = None,
            flatten: str | None = None, **exprs: Column) -> DataFrame:
    """Project, add computed fields, remove fields, or lift a struct's fields to the top."""
    out = df.select(*keep) if keep else df
    if exprs:
        out = out.withColumns(exprs)
    if drop:
        out = out.drop(*drop)
    if flatten:
        others = [c for c in out.columns if c != flatten]
        out = out.select(*others, f"{flatten}.*")
    return out


compute = reshape


def group(df: DataFrame, keys: list, **aggs: Column) -> DataFrame:
    """Group and aggregate: ``group(df, ['genre'], titles=F.count('*'), best=F.max('r'))``."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def unwind(df: DataFrame, col: str, keep_empty: bool = False, index: str = "index",
           value: str | None = None) -> DataFrame:
    """One row per array element with its 0-based index; empty or null arrays drop the row
    unless ``keep_empty``."""
    value = value or col
    others = [c for c in df.columns if c != col]
    fn = F.posexplode_outer if keep_empty else F.posexplode
    return df.select(*others, fn(col).alias(index, value)).withColumn(index, F.col(index).cast("int"))


def lookup(df: DataFrame, other: DataFrame, local: str, foreign: str, name: str) -> DataFrame:
    """Left join nesting the matching ``other`` rows as an array (empty, never null)."""
    fields = other.columns
    nested = other.groupBy(F.col(foreign).alias("_lk")).agg(
        F.collect_list(F.struct(*fields)).alias(name))
    j = df.join(nested, df[local] == nested["_lk"], "left").drop("_lk")
    empty = F.array().cast(nested.schema[name].dataType)
    return j.withColumn(name, F.coalesce(F.col(name), empty))


def bucket(df: DataFrame, col: str, boundaries: list, name: str = "lower") -> DataFrame:
    """Count rows per half-open range ``[b_i, b_{i+1})`` (last range open); values below the first bound drop."""
    expr = None
    for lo in reversed(boundaries):
        cond = F.col(col) >= F.lit(lo)
        expr = F.when(cond, F.lit(lo)) if expr is None else expr.when(cond, F.lit(lo))
    return (df.select(expr.alias(name)).filter(F.col(name).isNotNull())
            .groupBy(name).agg(F.count(F.lit(1)).alias("rows")))


def facet_counts(df: DataFrame, cols: list[str], count_name: str = "count") -> DataFrame:
    """Several group-and-count summaries in one pass (grouping sets).

    One row per (facet, value); rows whose facet value is null are not counted.
    """
    g = df.groupingSets([[c] for c in cols], *cols).agg(
        F.count(F.lit(1)).alias(count_name), F.grouping_id().alias("_gid"))
    n = len(cols)
    facet = None
    value = None
    for i, c in enumerate(cols):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        facet = F.when(F.col("_gid") == gid, F.lit(c)) if facet is None else facet.when(F.col("_gid") == gid, F.lit(c))
        value = F.when(F.col("_gid") == gid, F.col(c)) if value is None else value.when(F.col("_gid") == gid, F.col(c))
    out = g.select(facet.alias("facet"), value.cast("string").alias("value"), count_name)
    return out.filter(F.col("value").isNotNull())


def window_fields(df: DataFrame, keys: list, order_by: list, **exprs) -> DataFrame:
    """Add ranking, previous-value and running/moving aggregates over a per-key window.

    Each value in ``exprs`` is a function of the window spec, e.g.
    ``prev=lambda w: F.lag('close').over(w)``.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns({n: f(w) for n, f in exprs.items()})


def union_with(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Append collections with different fields; missing fields are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), others, df)


def run_stages(df: DataFrame, *stages) -> DataFrame:
    """Apply a pipeline of DataFrame -> DataFrame stages in order (match, unwind, group, sort, ...)."""
    return reduce(lambda acc, stage: acc.transform(stage), stages, df)
