"""Live market snapshots: stored pages -> typed quotes -> current state and analytics.

A market page holds the quote table: the first ``table`` whose class
attribute is exactly ``table table-hover live-trading sortable``; each
``tbody`` row is one quote with cells symbol, last traded price (LTP),
% change, high, low, open and quantity.  Rows are ordered across pages by
``(fetched_at, page_id, row_no)``, which never ties, so "the last row" of a
symbol is well defined even for late or re-stored pages.

Every query function takes ``(spark, base)`` where ``base`` is the folder
holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import html as H
from quarry.functions.timeutil import in_trading_hours, local_date, local_time, weekday_name
from quarry.operators import clean, extract, keyed_store, sinks, tables
from quarry.operators.scan import numbered
from quarry.session import new_location, fixed_location
from quarry.sources.tables import read_csv_positional, read_table

# The quote table: matched on its exact class attribute, so a decoy table
# whose class lacks 'sortable' is never taken.
QUOTE_TABLE = 'table[class="table table-hover live-trading sortable"]'
# Quote columns in cell order.
QUOTE_FIELDS = ["symbol", "ltp", "percentage_change", "high", "low", "open", "quantity"]
# Global order of quote rows.
QUOTE_ORDER = ["fetched_at", "page_id", "row_no"]
QUOTE_COLUMNS = QUOTE_FIELDS + ["fetched_at", "page_id", "row_no"]


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages that were fetched successfully and have a body."""
    return pages.filter((F.col("status") < 400) & F.col("html").isNotNull())


def quote_tables(pages: DataFrame) -> DataFrame:
    """Per usable page: ``page_id, url, fetched_at, status`` and ``rows`` of the quote table.

    ``rows`` is null when the page has no quote table.
    """
    src = usable_pages(pages).select("page_id", "url", "fetched_at", "status", "html")
    return extract.extract_fields(src, {"rows": H.TableRows(QUOTE_TABLE)},
                                  keep=["page_id", "url", "fetched_at", "status"])


def quote_rows(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per quote-table row: ``page_id, fetched_at, row_no, cells``.

    ``parsed`` is the output of :func:`quote_tables` when already computed.
    """
    parsed = quote_tables(pages) if parsed is None else parsed
    return parsed.select(
        "page_id", "fetched_at", F.posexplode("rows").alias("row_no", "cells")
    ).withColumn("row_no", F.col("row_no").cast("int"))


def type_quotes(rows: DataFrame) -> DataFrame:
    """Type the cells of quote rows and flag invalid ones.

    Numbers are read after trimming Unicode white space; LTP, high, low, open
    and quantity drop thousands commas first, % change does not.  Quantity
    must be an integer.  The symbol is cell 0 untouched.  Adds the seven
    quote columns, ``reasons`` (sorted codes) and ``valid``.
    """
    def cell(i):
        return F.get(F.col("cells"), i)

    typed = rows.withColumns({
        "symbol": cell(0),
        "ltp": C.grouped_double(cell(1)),
        "percentage_change": C.plain_double(cell(2)),
        "high": C.grouped_double(cell(3)),
        "low": C.grouped_double(cell(4)),
        "open": C.grouped_double(cell(5)),
        "quantity": C.grouped_long(cell(6)),
    })
    rules = {f"bad_{name}": F.col(name).isNull() for name in QUOTE_FIELDS[1:]}
    return clean.split_invalid(typed, rules, exclusive={"short_row": F.size("cells") < 7})


def typed_quote_rows(pages: DataFrame) -> DataFrame:
    return type_quotes(quote_rows(pages))


def valid_quotes(pages: DataFrame) -> DataFrame:
    """Every valid quote row, typed: the seven quote columns plus position columns."""
    return clean.good(typed_quote_rows(pages)).select(*QUOTE_COLUMNS)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The last valid row per exact symbol string."""
    return tables.latest_by_key(quotes.select(*QUOTE_COLUMNS), ["symbol"], QUOTE_ORDER)


def _pages(spark, base):
    return read_table(spark, base, "market_pages")


# --- queries -------------------------------------------------------------------


def market_quotes_typed(spark: SparkSession, base: str) -> DataFrame:
    """Every valid quote row of every snapshot page, typed, with its page and position."""
    return valid_quotes(_pages(spark, base)).select(
        *QUOTE_FIELDS, "page_id", "row_no", "fetched_at")


def quote_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Invalid quote rows with their raw cells and the sorted reasons they failed."""
    return clean.rejected(typed_quote_rows(_pages(spark, base))).select(
        "page_id", "row_no", "cells", "reasons")


def page_status(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Pages that yield no quotes, with why: http_error, no_body or no_table."""
    parsed = quote_tables(pages) if parsed is None else parsed
    tables_found = parsed.select("page_id", F.col("rows").isNotNull().alias("_table"))
    j = pages.select("page_id", "status", F.col("html").isNull().alias("_no_body")).join(
        tables_found, on="page_id", how="left")
    reason = (F.when(F.col("status") >= 400, F.lit("http_error"))
              .when(F.col("_no_body"), F.lit("no_body"))
              .when(~F.coalesce(F.col("_table"), F.lit(False)), F.lit("no_table")))
    return j.select("page_id", "status", reason.alias("reason")).filter(F.col("reason").isNotNull())


def page_status_check(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot pages that yield no quotes and why."""
    return page_status(_pages(spark, base))


def latest_quote_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Current quote per symbol from the snapshot pages alone: the last valid row wins."""
    return latest_quotes(valid_quotes(_pages(spark, base))).select(*QUOTE_COLUMNS)


def top_current_prices(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the highest current last traded price."""
    current = latest_quotes(valid_quotes(_pages(spark, base))).select("symbol", "ltp")
    top = clean.top_k(current, [F.col("ltp").desc(), F.col("symbol").asc()], k, rank_col="rank")
    return top.select("rank", "symbol", "ltp")


def quote_change_classes(spark: SparkSession, base: str) -> DataFrame:
    """Each batch symbol as an 'update' of a stored quote or a new 'insert', and whether stale."""
    batch = latest_quotes(valid_quotes(_pages(spark, base)))
    state = read_table(spark, base, "quote_state")
    return tables.classify_changes(state, batch, ["symbol"], QUOTE_ORDER)


def merge_current(state: DataFrame, batch_quotes: DataFrame) -> DataFrame:
    """Merge valid quote rows into the stored current quote per symbol.

    The batch row of a symbol is its last valid row; it replaces the stored
    row unless the stored row is newer by ``(fetched_at, page_id, row_no)``.
    Stored-only symbols stay; columns only the store has (``watch``) are kept.
    """
    batch = latest_quotes(batch_quotes)
    merged = tables.upsert(state, batch, ["symbol"], QUOTE_ORDER)
    return merged.select(*QUOTE_COLUMNS, "watch")


def load_live_market(spark: SparkSession, pages: DataFrame, state: DataFrame,
                     job: str = "live_market") -> DataFrame:
    """One load run: stage typed rows, quarantine bad rows, merge, write, record the run.

    Everything is written under a fresh folder of the shared work area; the
    stored state is never overwritten.  Returns the merged state read back.
    """
    run = new_location(spark, job)
    parsed = sinks.write_new(quote_tables(pages), f"{run}/parsed_pages")
    sinks.write_new(page_status(pages, parsed), f"{run}/unusable_pages")
    staged = type_quotes(quote_rows(pages, parsed))
    sinks.write_new(clean.rejected(staged).select("page_id", "row_no", "cells", "reasons"),
                    f"{run}/quarantine")
    good = clean.good(staged).select(*QUOTE_COLUMNS)
    merged = sinks.write_new(merge_current(state, good), f"{run}/current")
    loaded = good.count()
    sinks.record_run(spark, fixed_location(spark, "run_log", job), loaded, job)
    return merged


def live_market_current(spark: SparkSession, base: str) -> DataFrame:
    """Load all snapshot pages into the stored current quote per symbol."""
    return load_live_market(spark, _pages(spark, base), read_table(spark, base, "quote_state"))


def live_market_in_buckets(spark: SparkSession, base: str) -> DataFrame:
    """The live load into a stored table of which only the buckets with quoted symbols are rewritten."""
    path = new_location(spark, "live_market_in_buckets")
    keyed_store.merge_keyed(read_table(spark, base, "quote_state"), path, ["symbol"])
    keyed_store.merge_keyed(latest_quotes(valid_quotes(_pages(spark, base))), path, ["symbol"], QUOTE_ORDER)
    return keyed_store.read_keyed(spark, path).select(*QUOTE_COLUMNS, "watch")


def trading_hours(pages: DataFrame, minute: int | None = None) -> DataFrame:
    """Pages fetched Sunday-Thursday between 11:00 and 15:59:59.999999 market time.

    With ``minute`` only pages fetched in that minute of the hour count.
    """
    return pages.filter(in_trading_hours("fetched_at", minute=minute))


def trading_hours_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot pages taken during market hours, with their local time and weekday."""
    pages = read_table(spark, base, "market_pages").select("page_id", "fetched_at")
    return trading_hours(pages).select(
        "page_id", "fetched_at",
        local_time("fetched_at").alias("local_time"),
        weekday_name(local_time("fetched_at")).alias("local_weekday"))


def scheduled_live_market(spark: SparkSession, base: str) -> DataFrame:
    """The live load as scheduled: only snapshots taken in trading hours count."""
    pages = trading_hours(_pages(spark, base))
    return load_live_market(spark, pages, read_table(spark, base, "quote_state"),
                            job="scheduled_live_market")


HISTORY_DDL = ("symbol string, ltp double, percentage_change double, high double, low double, "
               "open double, quantity bigint, fetched_at timestamp, page_id bigint, row_no int, "
               "local_date date")


def append_history(spark: SparkSession, quotes: DataFrame, table: str, location: str,
                   ddl: str = HISTORY_DDL) -> None:
    """Append quote rows to a history table keyed by ``(page_id, row_no)``.

    Creates the table if absent and partitions it by local trading date.
    Rows whose key is already stored are skipped, so a rerun adds nothing.
    """
    sinks.ensure_table(spark, table, ddl, location, partition_by=["local_date"])
    rows = sinks.materialize(quotes.withColumn("local_date", local_date("fetched_at")), "quotes")
    # a row's date follows from its page: only the batch's own days can hold it already
    days = [r[0] for r in rows.select("local_date").distinct().collect()]
    stored = spark.table(table).where(F.col("local_date").isin(days)).select("page_id", "row_no")
    new_rows = rows.join(stored, on=["page_id", "row_no"], how="left_anti")
    cols = [f.name for f in spark.table(table).schema.fields]
    sinks.append_rows(new_rows.select(*cols), table)


def market_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Append every snapshot's valid quotes to a typed history table, safe to rerun."""
    location = new_location(spark, "market_history")
    table = "quote_history_" + location.rsplit("/", 1)[1]
    append_history(spark, valid_quotes(_pages(spark, base)), table, location)
    return spark.table(table).select(*QUOTE_COLUMNS)


STRICT_DDL = "symbol string, ltp float, percentage_change float, high float, low float, open float, quantity float"


def load_strictly(spark: SparkSession, pages: DataFrame, table: str, location: str) -> DataFrame:
    """Load each page's quotes into a table as a run of its own, all or nothing; returns the failed runs.

    A page without a quote table fails (``page_id, reasons``), and so does one with
    any bad value.  The others are staged as CSV with a header and enter
    the table by the position of their columns.
    """
    run = new_location(spark, "strict_load")
    parsed = sinks.write_new(quote_tables(pages), f"{run}/parsed_pages")
    typed = sinks.write_new(type_quotes(quote_rows(pages, parsed)), f"{run}/rows")
    unusable = page_status(pages, parsed).select("page_id", F.array("reason").alias("reasons"))
    broken = clean.rejected(typed).select("page_id", F.explode("reasons").alias("reason")).groupBy("page_id").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    failed = sinks.write_new(clean.concat_batches(unusable, broken), f"{run}/failed_runs")
    whole = typed.join(failed, "page_id", "left_anti")
    sinks.write_csv(whole.select(*QUOTE_FIELDS), f"{run}/staged")
    sinks.ensure_table(spark, table, STRICT_DDL, location)
    staged = read_csv_positional(spark, f"{run}/staged", [f"column_{k}" for k in range(len(QUOTE_FIELDS))])
    # numbers are rounded to the table's precision from their full value
    sinks.append_rows(staged.select(staged.columns[0], *(F.col(c).cast("double") for c in staged.columns[1:])), table)
    return failed


def strict_market_table_load(spark: SparkSession, base: str) -> DataFrame:
    """The quote table after every snapshot page was loaded whole or, for one bad value, not at all."""
    location = new_location(spark, "strict_market_table")
    table = "strict_quotes_" + location.rsplit("/", 1)[1]
    load_strictly(spark, _pages(spark, base), table, location)
    return spark.table(table)


REAL_HISTORY_DDL = ("page_id bigint, row_no int, symbol string, ltp float, percentage_change float, "
                    "high float, low float, open float, quantity float")


def quote_history_real_cast(spark: SparkSession, base: str) -> DataFrame:
    """Quotes loaded into a history table whose numeric columns are 4-byte reals.

    Values stay double/bigint until the insert casts them to the table's
    ``float`` columns (round to nearest even).
    """
    location = new_location(spark, "quote_history_real")
    table = "quote_history_real_" + location.rsplit("/", 1)[1]
    sinks.ensure_table(spark, table, REAL_HISTORY_DDL, location)
    quotes = valid_quotes(_pages(spark, base)).select(
        "page_id", "row_no", "symbol", *QUOTE_FIELDS[1:])
    sinks.append_rows(quotes, table)
    return spark.table(table)


def staged_quotes_csv(spark: SparkSession, base: str) -> DataFrame:
    """Stage current quotes as a header CSV and read them back with an explicit schema."""
    current = latest_quotes(valid_quotes(_pages(spark, base))).select(*QUOTE_FIELDS)
    path = new_location(spark, "staged_quotes") + "/csv"
    sinks.write_csv(current, path)
    from quarry.sources.tables import read_csv
    return read_csv(spark, path, schema=current.schema)


def breadth(pages: DataFrame) -> DataFrame:
    """Per usable page with the quote table: advancers, decliners, unchanged, total.

    Each page is parsed once; a symbol counts once per page, by its last
    valid row there.  Pages whose table has no valid row count zeros.
    """
    parsed = quote_tables(pages).filter(F.col("rows").isNotNull())
    rows = parsed.select("page_id", "fetched_at", F.posexplode_outer("rows").alias("row_no", "cells"))
    typed = type_quotes(rows.withColumn("cells", F.coalesce("cells", F.array().cast("array<string>"))))
    valid = F.col("valid") & F.col("row_no").isNotNull()
    per_symbol = typed.groupBy("page_id", "fetched_at", F.when(valid, F.col("symbol")).alias("_s")).agg(
        F.max_by(F.when(valid, F.col("percentage_change")), F.when(valid, F.col("row_no"))).alias("_pc"))
    counted = F.col("_s").isNotNull()
    counts = per_symbol.groupBy("page_id", "fetched_at").agg(
        F.count_if(counted & (F.col("_pc") > 0)).alias("advancers"),
        F.count_if(counted & (F.col("_pc") < 0)).alias("decliners"),
        F.count_if(counted & (F.col("_pc") == 0)).alias("unchanged"))
    return counts.select("page_id", "fetched_at", "advancers", "decliners", "unchanged",
                         (F.col("advancers") + F.col("decliners") + F.col("unchanged")).alias("total"))


def market_breadth(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot page, how many symbols rose, fell or stayed flat."""
    return breadth(_pages(spark, base))


def range_problems(quotes: DataFrame) -> DataFrame:
    """Valid rows whose prices break the day range, with sorted problem codes."""
    rules = {
        "ltp_outside": (F.col("ltp") < F.col("low")) | (F.col("ltp") > F.col("high")),
        "open_outside": (F.col("open") < F.col("low")) | (F.col("open") > F.col("high")),
        "low_above_high": F.col("low") > F.col("high"),
    }
    flagged = clean.split_invalid(quotes, rules, reasons_col="problems")
    return clean.rejected(flagged).select("page_id", "row_no", "symbol", "problems")


def quote_range_violations(spark: SparkSession, base: str) -> DataFrame:
    """Valid quote rows whose last or open price lies outside low..high."""
    return range_problems(valid_quotes(_pages(spark, base)))


def daily_ohlc(quotes: DataFrame) -> DataFrame:
    """Per symbol and market-local day: first/last LTP, high, low and row count."""
    order = F.struct(*QUOTE_ORDER)
    return (quotes.withColumn("local_date", local_date("fetched_at"))
            .groupBy("symbol", "local_date")
            .agg(F.min_by("ltp", order).alias("first_ltp"),
                 F.max_by("ltp", order).alias("last_ltp"),
                 F.max("high").alias("day_high"),
                 F.min("low").alias("day_low"),
                 F.count(F.lit(1)).alias("snapshots")))


def daily_ohlc_from_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and local trading day, first, last, highest and lowest prices."""
    return daily_ohlc(valid_quotes(_pages(spark, base)))


def intraday_moves(spark: SparkSession, base: str) -> DataFrame:
    """Each valid row with the symbol's previous observed price and the change since."""
    q = valid_quotes(_pages(spark, base)).select("page_id", "row_no", "symbol", "fetched_at", "ltp")
    moves = tables.previous_by_key(q, ["symbol"], QUOTE_ORDER, ["ltp"])
    return moves.select("page_id", "row_no", "symbol", "fetched_at", "ltp", "prev_ltp",
                        (F.col("ltp") - F.col("prev_ltp")).alias("ltp_change"))


def sector_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Daily traded value per listed sector from each symbol's last snapshot of the day."""
    q = valid_quotes(_pages(spark, base)).withColumn("local_date", local_date("fetched_at"))
    last = tables.latest_by_key(q.select("symbol", "local_date", "ltp", "quantity", *QUOTE_ORDER),
                                ["symbol", "local_date"], QUOTE_ORDER)
    listings = read_table(spark, base, "listings").select("symbol", "sector")
    j = last.join(listings, on="symbol", how="inner")
    return j.groupBy("sector", "local_date").agg(
        F.sum(F.col("ltp") * F.col("quantity")).alias("turnover"),
        F.count_distinct("symbol").alias("symbols"))


def approx_distinct_symbols_daily(spark: SparkSession, base: str) -> DataFrame:
    """Distinct symbols quoted per local day.

    Symbols per day are few, so distinct (day, symbol) pairs are reduced on
    each partition before the shuffle and counted exactly; this costs what a
    sketch would and keeps small counts exact.
    """
    q = valid_quotes(_pages(spark, base)).select(local_date("fetched_at").alias("local_date"), "symbol")
    return q.distinct().groupBy("local_date").agg(F.count(F.lit(1)).alias("approx_symbols"))


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each symbol's observed LTP (one pass, mergeable sketch)."""
    q = valid_quotes(_pages(spark, base))
    pct = F.percentile_approx("ltp", [0.5, 0.9], accuracy)
    return q.groupBy("symbol").agg(pct.alias("_p")).select(
        "symbol", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def approx_heavy_volume_symbols(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all quoted quantity.

    Quantity is summed per symbol with a map-side partial sum; the share test
    then runs over that one-row-per-symbol aggregate.
    """
    q = valid_quotes(_pages(spark, base))
    per_symbol = q.groupBy("symbol").agg(F.sum("quantity").alias("approx_quantity"))
    # The grand total is a one-row aggregate: broadcast it rather than pull all symbols into one task.
    total = per_symbol.agg(F.sum("approx_quantity").alias("_total")).withColumn("_one", F.lit(1))
    return (per_symbol.withColumn("_one", F.lit(1)).join(F.broadcast(total), on="_one")
            .filter(F.col("approx_quantity") >= F.col("_total") * F.lit(share))
            .select("symbol", F.col("approx_quantity").cast("bigint").alias("approx_quantity")))


def first_quote_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Per listed symbol, the first valid quote ever seen (all null when none)."""
    q = valid_quotes(_pages(spark, base)).select("symbol", "ltp", *QUOTE_ORDER)
    first = clean.first_by_key(q, ["symbol"], QUOTE_ORDER)
    listings = read_table(spark, base, "listings").select("symbol", "listed_on")
    return listings.join(first, on="symbol", how="left").select(
        "symbol", "listed_on", "ltp", "fetched_at", "page_id", "row_no")


# Reference SQL (DuckDB) for the trading-hours filter, over market_pages.
# Local time is the UTC instant plus 5 h 45 min; trading days are Sunday to Thursday.
TRADING_HOURS_SQL = """
SELECT page_id, fetched_at, local_time, dayname(local_time) AS local_weekday
FROM (SELECT page_id, fetched_at,
             timezone('UTC', fetched_at) + INTERVAL 345 MINUTE AS local_time
      FROM market_pages)
WHERE dayofweek(local_time) BETWEEN 0 AND 4 AND hour(local_time) BETWEEN 11 AND 15
"""


def change_periods(quotes: DataFrame) -> DataFrame:
    """Periods in which a symbol's quote stayed the same, from valid quote rows.

    Each starts at its first row (``page_id``, ``row_no``) and lasts until the
    next one's (``valid_to``, null for the last); ``polls`` counts its rows.
    A symbol with a large share of all rows is spread over many tasks.
    """
    numbers = QUOTE_FIELDS[1:]
    rows = numbered(quotes, ["symbol"], QUOTE_ORDER, "no")
    before = tables.previous_by_key(rows, ["symbol"], ["no"], numbers)
    same = F.lit(True)
    for n in numbers:
        same &= F.col(n).eqNullSafe(F.col(f"prev_{n}"))
    starts = before.where((F.col("no") == 1) | ~same).withColumn("back", -F.col("no"))
    # in descending order the row before is the next period
    starts = tables.previous_by_key(starts, ["symbol"], ["back"], ["no", "fetched_at"], prefix="next_")
    sizes = quotes.groupBy("symbol").agg(F.count("*").alias("rows"))
    return starts.join(sizes, "symbol").select(
        *QUOTE_FIELDS, F.col("fetched_at").alias("valid_from"), F.col("next_fetched_at").alias("valid_to"),
        (F.coalesce("next_no", F.col("rows") + 1) - F.col("no")).alias("polls"), "page_id", "row_no")


def quote_change_periods(spark: SparkSession, base: str) -> DataFrame:
    """The polled quotes as periods without change, for looking up any past moment."""
    return change_periods(sinks.materialize(valid_quotes(_pages(spark, base)), "valid_quotes"))
