"""Paged daily price history: crawled pages -> reached pages -> raw rows -> features.

A crawl walks one symbol's history pages: the first page has no ``?page=``
in its url, every page lists up to ten days in ``table#tblPriceHistory`` and
links to the next page from ``div#divPricePager``.  Chains are followed per
crawl with the pointer-doubling job of :mod:`quarry.operators.pagination`;
each stored url counts once per crawl (its latest copy), and a revisit or a
link to a page that was never stored ends the chain.

Each page is parsed once: the parse (next link and table rows) is
written once to the shared work area and shared by the chain walk and
the row extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import html as H
from quarry.operators import clean, extract, pagination, sinks, tables
from quarry.session import new_location
from quarry.sources.tables import read_table

HISTORY_TABLE = "table#tblPriceHistory"
NEXT_LINK = "div#divPricePager li.next a"
# The eleven row tokens, in order.
RAW_FIELDS = ["sn", "date", "txns", "high", "low", "close", "volume", "turnover",
              "previous_close", "change", "percent_change"]
# Tokens 2-10 lose their thousands commas; sn and date keep theirs.
COMMA_FREE_FIELDS = RAW_FIELDS[2:]
INTEGER_FIELDS = ["sn", "txns"]
DECIMAL_FIELDS = ["high", "low", "close", "volume", "turnover", "previous_close", "change",
                  "percent_change"]
NON_DATE_FIELDS = [f for f in RAW_FIELDS if f != "date"]
FEATURES = ["high", "low", "close", "volume", "percent_change"]
# Start of the cleaned history.
HISTORY_START = "2010-01-01"


def parse_history_pages(pages: DataFrame) -> DataFrame:
    """One row per stored page with its ``next_url`` and table ``rows``.

    Pages with status 400 or more, or no body, have neither.  The result is
    written once to the shared work area so later steps never parse a page twice.
    """
    src = pages.select("page_id", "crawl_id", "symbol", "url", "fetched_at", "status",
                       F.when(F.col("status") < 400, F.col("html")).alias("html"))
    parsed = extract.extract_fields(
        src, {"next_url": H.FirstLink(NEXT_LINK), "rows": H.TableRows(HISTORY_TABLE)},
        keep=["page_id", "crawl_id", "symbol", "url", "fetched_at", "status"])
    return sinks.materialize(parsed, "history_pages")


def crawl_chains(parsed: DataFrame) -> DataFrame:
    """Per crawl, the urls reached from its first page, with depth and the standing copy."""
    latest = tables.latest_by_key(
        parsed.select("crawl_id", "url", "next_url", "fetched_at", "page_id"),
        ["crawl_id", "url"], ["fetched_at", "page_id"])
    seeds = latest.filter(~F.col("url").contains("?page=")).select("crawl_id", "url")
    reached = pagination.follow_links(latest, seeds, group=["crawl_id"])
    return reached.join(latest.select("crawl_id", "url", "page_id"), on=["crawl_id", "url"]) \
        .select("crawl_id", "url", "depth", "page_id")


def raw_rows(parsed: DataFrame, chains: DataFrame) -> DataFrame:
    """Eleven string tokens per table row of every reached page.

    Row text is the cell texts joined by single spaces, split on runs of
    Unicode white space; commas are removed from tokens 2-10.
    """
    pages = parsed.select("page_id", "symbol", "fetched_at", "rows")
    rows = chains.select("crawl_id", "page_id", "depth").join(pages, on="page_id").select(
        "crawl_id", "symbol", "page_id", "depth", "fetched_at",
        F.posexplode("rows").alias("row_no", "cells"))
    rows = rows.withColumn("row_no", F.col("row_no").cast("int"))
    split = extract.split_fields(rows, F.concat_ws(" ", "cells"), RAW_FIELDS).drop("cells")
    return split.withColumns({f: C.without_commas(F.col(f)) for f in COMMA_FREE_FIELDS})


def type_raw(raw: DataFrame) -> DataFrame:
    """Typed history fields: integers for sn and txns, plain decimals, ISO dates; else null."""
    typed = {f: C.plain_long(F.col(f), trim=False) for f in INTEGER_FIELDS}
    typed.update({f: C.plain_double(F.col(f), trim=False) for f in DECIMAL_FIELDS})
    typed["date"] = C.parse_date(F.col("date"))
    return raw.withColumns(typed)


def history_raw(spark: SparkSession, base: str):
    """(parsed pages, reached chains, raw rows) for the stored history pages."""
    parsed = parse_history_pages(read_table(spark, base, "history_pages"))
    chains = sinks.materialize(crawl_chains(parsed), "history_chains")
    return parsed, chains, raw_rows(parsed, chains)


def clean_features(raw: DataFrame, keep_date: bool = True, dedupe: bool = True) -> DataFrame:
    """Deduplicate raw rows, type them, drop incomplete ones, keep the five features.

    Repeated rows are rows equal in symbol and all eleven tokens (nulls
    equal).  A null in any non-date field drops the row; a null date alone
    does not.  The result is a multiset.
    """
    rows = clean.drop_duplicates(raw, ["symbol", *RAW_FIELDS]) if dedupe else raw
    typed = clean.drop_incomplete(type_raw(rows), subset=NON_DATE_FIELDS)
    cols = ["symbol", "date", *FEATURES] if keep_date else ["symbol", *FEATURES]
    return typed.select(*cols)


def complete_typed(raw: DataFrame) -> DataFrame:
    """Typed raw rows whose ten non-date fields and date are all present."""
    return clean.drop_incomplete(type_raw(raw), subset=[*NON_DATE_FIELDS, "date"])


def close_series(raw: DataFrame) -> DataFrame:
    """One trusted row per (symbol, date): from the most recently fetched page, then the first row."""
    rows = complete_typed(raw).withColumn("_neg_row", -F.col("row_no"))
    best = tables.latest_by_key(rows.select("symbol", "date", *FEATURES, "fetched_at", "page_id", "_neg_row"),
                                ["symbol", "date"], ["fetched_at", "page_id", "_neg_row"])
    return best.select("symbol", "date", *FEATURES)


def daily_series(spark: SparkSession, base: str) -> DataFrame:
    """The trusted daily close series: one row per (symbol, date).

    The per-symbol windows below run over this series, so one symbol's window
    partition holds at most one row per calendar day of its history, however
    many crawls or copies of its pages are stored.
    """
    _, _, raw = history_raw(spark, base)
    return close_series(raw)


# --- queries -------------------------------------------------------------------


def pagination_chains(spark: SparkSession, base: str) -> DataFrame:
    """Per history crawl, the pages reached from its first page, each once, with depth."""
    _, chains, _ = history_raw(spark, base)
    return chains


def page_table_cells(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each usable history page's price table as arrays of cell texts.

    Usable pages have status below 400 and a body.  ``row_no`` is the 0-based
    position among the first matching table's body rows; cell texts are
    entity-decoded and untrimmed.  Pages without the table give no rows.
    """
    pages = read_table(spark, base, "history_pages").select("page_id", "url", "status", "html") \
        .filter((F.col("status") < 400) & F.col("html").isNotNull())
    return extract.extract_table(pages, HISTORY_TABLE, keep=["page_id"])


def price_history_raw(spark: SparkSession, base: str) -> DataFrame:
    """All daily price rows of the reached history pages as eleven untyped fields."""
    _, _, raw = history_raw(spark, base)
    return raw.select("crawl_id", "symbol", "page_id", "depth", "row_no", *RAW_FIELDS)


def price_features_job(spark: SparkSession, base: str, keep_date: bool = True,
                       dedupe: bool = True, start: str | None = None) -> DataFrame:
    """The cleaning job: stage raw rows, clean them, write the features as CSV.

    Writes under a fresh folder (never over the input) and returns the
    features read back from the CSV with an explicit schema.
    """
    _, _, raw = history_raw(spark, base)
    run = new_location(spark, "price_features")
    staged = sinks.write_new(raw, f"{run}/raw_rows")
    features = clean_features(staged, keep_date=keep_date, dedupe=dedupe)
    if start is not None and keep_date:
        features = clean.since(features, "date", start)
    sinks.write_csv(features, f"{run}/features")
    from quarry.sources.tables import read_csv
    return read_csv(spark, f"{run}/features", schema=features.schema)


def price_features(spark: SparkSession, base: str) -> DataFrame:
    """Paged price history cleaned into daily feature rows, date kept."""
    return price_features_job(spark, base)


def price_history_since(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned price features from 2010-01-01 onward."""
    _, _, raw = history_raw(spark, base)
    return clean.since(clean_features(raw), "date", HISTORY_START)


def null_report_of(raw: DataFrame) -> DataFrame:
    """Per field of the typed raw rows: missing values, whether any, and the row count."""
    return clean.null_report(type_raw(raw).select(*RAW_FIELDS))


def history_null_report(spark: SparkSession, base: str) -> DataFrame:
    """Per field of the typed raw history, how many values are missing."""
    _, _, raw = history_raw(spark, base)
    return null_report_of(raw)


def history_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows occurring more than once for a symbol, with how often."""
    _, _, raw = history_raw(spark, base)
    text = F.concat_ws(" ", *[F.coalesce(F.col(f), F.lit("")) for f in RAW_FIELDS])
    return (raw.select("symbol", text.alias("row_text"))
            .groupBy("symbol", "row_text").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") >= 2))


def history_head(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned feature rows in source order (crawl, depth, row)."""
    _, _, raw = history_raw(spark, base)
    first = (raw.groupBy("symbol", *RAW_FIELDS)
             .agg(F.min(F.struct("crawl_id", "depth", "row_no")).alias("_pos")))
    kept = clean.drop_incomplete(type_raw(first), subset=NON_DATE_FIELDS)
    top = clean.head(kept, [F.col("_pos")], n, pos_col="pos")
    return top.select("pos", "symbol", "date", *FEATURES)


def crawl_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: pages reached, rows collected and rows complete after typing."""
    parsed, chains, raw = history_raw(spark, base)
    crawls = parsed.groupBy("crawl_id").agg(F.min("symbol").alias("symbol"))
    reached = chains.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages_reached"))
    complete = F.greatest(*[F.col(f).isNull() for f in NON_DATE_FIELDS])
    rows = type_raw(raw).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(~complete).alias("complete_rows"))
    j = crawls.join(reached, on="crawl_id", how="left").join(rows, on="crawl_id", how="left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select("crawl_id", "symbol", z("pages_reached"), z("raw_rows"), z("complete_rows"))


def daily_close_series(spark: SparkSession, base: str) -> DataFrame:
    """One trusted close per symbol and trading date, preferring the latest fetched page."""
    return daily_series(spark, base)


def price_moving_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and date: previous close, five-row moving average, running max, close rank."""
    s = daily_series(spark, base)
    by_date = Window.partitionBy("symbol").orderBy("date")
    return s.select(
        "symbol", "date", "close",
        F.lag("close").over(by_date).alias("prev_close"),
        F.avg("close").over(by_date.rowsBetween(-4, 0)).alias("ma5"),
        F.max("close").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_max_close"),
        F.dense_rank().over(Window.partitionBy("symbol").orderBy(F.col("close").desc()))
        .cast("int").alias("close_rank"))


def symbol_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: count, mean and sample standard deviation of day-to-day close returns."""
    s = daily_series(spark, base)
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    r = s.select("symbol", F.when(prev != 0, F.col("close") / prev - 1).alias("ret"))
    return r.groupBy("symbol").agg(
        F.count("ret").alias("n_returns"),
        F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("stddev_return"))


def history_gaps(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Stretches of more than ``days`` calendar days without a price row for a symbol."""
    s = daily_series(spark, base)
    nxt = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    g = s.select("symbol", F.col("date").alias("gap_start"), nxt.alias("gap_end"))
    g = g.withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("int"))
    return g.filter(F.col("gap_days") > days)


# Histogram boundaries for closes: [0,100), [100,500), [500,1000), [1000,5000), [5000, inf).
PRICE_BOUNDARIES = [0.0, 100.0, 500.0, 1000.0, 5000.0]


def bucket_lower(c, boundaries) -> F.Column:
    """Lower bound of the half-open bucket holding ``c``; null below the first bound."""
    expr = None
    for lo in reversed(boundaries):
        cond = F.col(c) >= F.lit(lo)
        expr = F.when(cond, F.lit(lo)) if expr is None else expr.when(cond, F.lit(lo))
    return expr


def price_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of daily closes over fixed half-open price ranges."""
    s = daily_series(spark, base)
    b = s.select("symbol", bucket_lower("close", PRICE_BOUNDARIES).alias("lower"))
    return (b.filter(F.col("lower").isNotNull()).groupBy("lower")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")))


def symbol_history_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each listed symbol with its daily close history nested by date (empty when none)."""
    s = daily_series(spark, base)
    nested = s.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", "close"))).alias("history"))
    listings = read_table(spark, base, "listings").select("symbol", "company_name")
    empty = F.array().cast("array<struct<date:date,close:double>>")
    j = listings.join(nested, on="symbol", how="left")
    h = F.coalesce(F.col("history"), empty)
    return j.select("symbol", "company_name", h.alias("history"), F.size(h).cast("int").alias("days"))


def history_refetch_changes(spark: SparkSession, base: str) -> DataFrame:
    """History urls stored more than once within a crawl, and whether their rows changed.

    One row per (crawl_id, url) with two or more stored copies: ``copies``,
    ``usable_copies`` (status below 400 with a body), ``distinct_tables``
    (different row sets among the usable copies) and ``changed`` (more than
    one).  A crawl that re-fetches a page and sees different rows is a sign of
    a moving window or a partial page.
    """
    return refetch_changes(parse_history_pages(read_table(spark, base, "history_pages")))


def refetch_changes(parsed: DataFrame) -> DataFrame:
    """Per (crawl_id, url) stored twice or more: copies, usable copies, distinct row sets, changed."""
    usable = F.col("rows").isNotNull()
    g = parsed.groupBy("crawl_id", "url").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(usable).alias("usable_copies"),
        F.count_distinct(F.when(usable, F.sha2(F.to_json("rows"), 256))).alias("distinct_tables"))
    return g.filter(F.col("copies") >= 2).withColumn("changed", F.col("distinct_tables") > 1)
