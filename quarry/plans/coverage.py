"""Cross-checks between the listings, live snapshots and the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sinks
from quarry.plans import history, market
from quarry.sources.tables import read_table


def listing_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per listed symbol (and per quoted symbol missing from the listings): coverage flags and counts."""
    listed = read_table(spark, base, "listings").select("symbol", F.lit(True).alias("listed"))
    quotes = market.valid_quotes(read_table(spark, base, "market_pages"))
    quoted = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("quote_rows"))
    series = history.daily_series(spark, base).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("history_days"))
    keys = listed.join(quoted, on="symbol", how="full_outer")
    j = keys.join(series, on="symbol", how="left")
    return j.select(
        "symbol",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.col("quote_rows").isNotNull().alias("quoted"),
        F.col("history_days").isNotNull().alias("has_history"),
        F.coalesce("quote_rows", F.lit(0)).cast("bigint").alias("quote_rows"),
        F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"))


def history_vs_live_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Each day's history close against the last live price of that market-local day."""
    series = history.daily_series(spark, base).select("symbol", "date", "close")
    live = market.daily_ohlc(market.valid_quotes(read_table(spark, base, "market_pages"))).select(
        "symbol", F.col("local_date").alias("date"), "last_ltp")
    j = series.join(live, on=["symbol", "date"], how="inner")
    diff = F.col("last_ltp") - F.col("close")
    return j.select("symbol", "date", "close", "last_ltp", diff.alias("diff"),
                    F.when(F.col("close") != 0, F.lit(100.0) * diff / F.col("close")).alias("diff_pct"))


def factsheets(listings: DataFrame, latest: DataFrame, series: DataFrame) -> DataFrame:
    """Each listing with its current quote and its last year of daily prices; null where there are none."""
    last = series.groupBy("symbol").agg(F.max("date").alias("last_date"))
    year = series.join(last, "symbol").where(F.col("date") > F.date_sub("last_date", 365)).groupBy("symbol").agg(
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"), F.max("high").alias("year_high"),
        F.min("low").alias("year_low"), F.avg("volume").alias("avg_volume"), F.min_by("close", "date").alias("_first"))
    quotes = latest.select("symbol", "ltp", F.col("fetched_at").alias("quoted_at"))
    year_return = F.when(F.col("_first") != 0, F.col("last_close") / F.col("_first") - 1)
    return listings.select("symbol", "company_name", "sector").join(quotes, "symbol", "left").join(year, "symbol", "left").select(
        "symbol", "company_name", "sector", "ltp", "quoted_at", "last_date", "last_close", "year_high", "year_low", "avg_volume",
        year_return.alias("year_return"))


def listing_factsheet(spark: SparkSession, base: str) -> DataFrame:
    """One fact sheet per listed company: current price, last close and the year's range, volume and return."""
    latest = market.latest_quotes(market.valid_quotes(read_table(spark, base, "market_pages")))
    series = sinks.materialize(history.daily_series(spark, base), "daily_series")
    return factsheets(read_table(spark, base, "listings"), latest, series)
