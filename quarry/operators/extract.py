"""Extraction of records from stored web pages, as distributed Spark jobs.

Every operator here takes a ``pages`` DataFrame (one row per stored page,
with at least ``url`` and ``html``) and returns a DataFrame.  Pages are parsed
in Python workers, which get them a few at a time and so need as much memory for
a large table as for a small one.  Each page is parsed once per job, all
requested extractors read the same tree, and the results come back as typed
columns, so everything after the parse (typing, filtering, joins, aggregation)
stays in the JVM.

Filter and prune ``pages`` before calling these (status, dates, columns):
Catalyst cannot push predicates through the Python boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import html as H


_SHIPPED: set = set()


def ship_package(spark) -> None:
    """Make this package importable in the session's Python workers (once per application).

    Deployments that install the package on every executor (or pass it with
    ``--py-files``) need nothing else.  When the shared folder is a plain file
    system path, the package is zipped into it and added with ``addPyFile``;
    a shared folder on a distributed store (``hdfs://``, ``s3a://`` ...) is
    left alone and the package is expected to be installed.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    import quarry
    from quarry.session import shared_dir

    try:
        root = shared_dir(spark)
    except RuntimeError:
        _SHIPPED.add(app)
        return
    scheme, _, rest = root.partition(":") if "://" in root or root.startswith("file:") else ("", "", root)
    if scheme not in ("", "file"):
        _SHIPPED.add(app)
        return
    root = rest[2:] if rest.startswith("//") else rest
    pkg_dir = os.path.dirname(quarry.__file__)
    target_dir = os.path.join(root, "quarry", "code", app)
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, "quarry.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread(df: DataFrame) -> DataFrame:
    """Give a small single-split input one partition per core.

    Large inputs already arrive in many splits and are left alone, so this
    never adds a shuffle of the page bodies at scale.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def extract_fields(
    pages: DataFrame,
    fields: dict[str, H.Extractor],
    keep: list[str] | None = None,
    html_col: str = "html",
    url_col: str = "url",
) -> DataFrame:
    """One output row per page: ``keep`` columns plus one column per extractor.

    A page whose html is null yields nulls for every extractor.  The output
    rows line up one to one with the input rows.
    """
    if keep is None:
        keep = [c for c in pages.columns if c != html_col]
    src_cols = list(dict.fromkeys(keep + [url_col, html_col]))
    ship_package(pages.sparkSession)
    src = spread(pages.select(*src_cols))
    found_type = T.StructType([T.StructField(n, T._parse_datatype_string(ex.spark_type), True) for n, ex in fields.items()])
    extractors = list(fields.values())

    def read(url, body):
        if body is None:
            return None
        root = H.parse_html(body)
        found = tuple(ex(root, url) for ex in extractors)
        H.release(root)
        return found

    # Arrow would hand a worker thousands of pages at once.  Marked as not deterministic, or Spark
    # may copy the call into filters and parse a page again.
    found = F.udf(read, found_type, useArrow=False).asNondeterministic()
    return src.select(*keep, found(url_col, html_col).alias("_found")).select(*keep, *(F.col("_found")[n].alias(n) for n in fields))


def extract_table(pages: DataFrame, selector: str, keep: list[str] | None = None,
                  row: str = "tbody tr", cell: str = "td") -> DataFrame:
    """Rows of the first table matching ``selector``: one row per table row.

    Output: ``keep`` columns, ``row_no`` (0-based position in the table) and
    ``cells array<string>`` (cell texts, entities decoded, untrimmed).
    Pages without a matching table give no rows.
    """
    per_page = extract_fields(pages, {"_rows": H.TableRows(selector, row, cell)}, keep)
    keep_cols = [c for c in per_page.columns if c != "_rows"]
    return per_page.select(
        *keep_cols, F.posexplode("_rows").alias("row_no", "cells")
    ).withColumn("row_no", F.col("row_no").cast("int"))


def extract_elements(pages: DataFrame, selector: str, attr: str | None = None,
                     first: bool = False, keep: list[str] | None = None,
                     name: str = "value") -> DataFrame:
    """Text (or ``attr``) of elements matching ``selector``.

    With ``first`` one row per page holding the first match (null if none);
    otherwise one row per match with its 0-based document position ``pos``.
    """
    if first:
        return extract_fields(pages, {name: H.FirstValue(selector, attr)}, keep)
    per_page = extract_fields(pages, {"_vals": H.AllValues(selector, attr)}, keep)
    keep_cols = [c for c in per_page.columns if c != "_vals"]
    return per_page.select(*keep_cols, F.posexplode("_vals").alias("pos", name)).withColumn(
        "pos", F.col("pos").cast("int"))


def extract_records(pages: DataFrame, container: str, fields: dict,
                    keep: list[str] | None = None, pos_name: str = "record_no") -> DataFrame:
    """One row per element matching ``container``, with one string column per field.

    ``fields`` maps column name to ``selector`` or ``(selector, attr)``; the
    first match inside the container supplies the value.
    """
    spec = {k: (v, None) if isinstance(v, str) else tuple(v) for k, v in fields.items()}
    per_page = extract_fields(pages, {"_recs": H.Records(container, spec)}, keep)
    keep_cols = [c for c in per_page.columns if c != "_recs"]
    return per_page.select(*keep_cols, F.posexplode("_recs").alias(pos_name, "_r")).select(
        *keep_cols, F.col(pos_name).cast("int").alias(pos_name), "_r.*")


def extract_links(pages: DataFrame, selector: str = "a", first: bool = False,
                  keep: list[str] | None = None) -> DataFrame:
    """Links of elements matching ``selector`` that carry an ``href``.

    One row per link: ``link_no`` (0-based among such links), ``href``
    (entities decoded), ``target`` (resolved against the page url by RFC 3986
    rules) and ``host`` (lower-cased, null if none).  With ``first`` only the
    first matching element is looked at.
    """
    per_page = extract_fields(pages, {"_links": H.Links(selector, first)}, keep)
    keep_cols = [c for c in per_page.columns if c != "_links"]
    return per_page.select(*keep_cols, F.posexplode("_links").alias("link_no", "_l")).select(
        *keep_cols, F.col("link_no").cast("int").alias("link_no"),
        F.col("_l.href").alias("href"), F.col("_l.url").alias("target"),
        F.col("_l.host").alias("host"))


def split_fields(df: DataFrame, col: str | Column, names: list[str]) -> DataFrame:
    """Split white-space separated text into named string fields.

    Runs of Unicode white space separate tokens; token ``i`` becomes column
    ``names[i]``; missing tokens are null and extra tokens are ignored.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(c, F.lit(r"(?U)\S+"), F.lit(0))
    return df.withColumn("_tokens", tokens).withColumns(
        {n: F.get(F.col("_tokens"), i) for i, n in enumerate(names)}
    ).drop("_tokens")
