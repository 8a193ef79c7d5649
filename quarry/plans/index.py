"""The whole market as one index, followed through every snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tables
from quarry.operators.scan import scan
from quarry.plans.market import valid_quotes
from quarry.sources.tables import read_table

#: Prices are added up without rounding, so that what cancels out is gone.
EXACT = "decimal(38,10)"


def index_levels(quotes: DataFrame) -> DataFrame:
    """Symbols priced so far, the sum of their prices and the index level after each page of ``quotes``.

    The index starts at 100 and moves by what the symbols already priced gain or
    lose; a symbol's first price never moves it.  A page only changes the
    symbols it shows, so each page adds up its own changes and the pages are
    then one long running total, taken in blocks.
    """
    last = tables.latest_by_key(quotes.select("symbol", "page_id", "fetched_at", "row_no", "ltp"), ["symbol", "page_id"], ["row_no"])
    moved = tables.previous_by_key(last.withColumn("ltp", F.col("ltp").cast(EXACT)), ["symbol"], ["fetched_at", "page_id"], ["ltp"])
    nothing = F.lit(0).cast(EXACT)
    pages = moved.groupBy("page_id", "fetched_at").agg(
        F.sum(F.when(F.col("prev_ltp").isNull(), 1).otherwise(0)).alias("new"),
        F.sum("ltp").cast(EXACT).alias("shown"),
        F.sum(F.coalesce("prev_ltp", nothing)).cast(EXACT).alias("replaced"),
        F.sum(F.when(F.col("prev_ltp").isNotNull(), F.col("ltp") - F.col("prev_ltp")).otherwise(nothing)).cast(EXACT).alias("gained"))
    order = ["fetched_at", "page_id"]
    totals = scan(pages.withColumn("change", (F.col("shown") - F.col("replaced")).cast(EXACT)), [], order, {"symbols": ("sum", "new"), "price_sum": ("sum", "change")})
    before = (F.col("price_sum") - F.col("change")).cast("double")
    factor = F.when(before == 0, 1.0).otherwise((before + F.col("gained").cast("double")) / before)
    levels = scan(totals.withColumn("factor", factor), [], order, {"level": ("product", "factor")})
    return levels.select("page_id", "fetched_at", "symbols", F.col("price_sum").cast("double").alias("price_sum"), (100 * F.col("level")).alias("index_level"))


def market_index(spark: SparkSession, base: str) -> DataFrame:
    """The market index after every stored snapshot page."""
    return index_levels(valid_quotes(read_table(spark, base, "market_pages")))
