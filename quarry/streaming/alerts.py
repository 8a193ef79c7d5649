"""Price alerts that fire once, while market snapshots stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import query as Q
from quarry.operators import sinks
from quarry.plans import documents, market
from quarry.session import new_location
from quarry.sources.tables import read_table
from quarry.streaming import state
from quarry.streaming.market import read_page_stream, source_path

#: An alert, and what is kept of the quote that fired it.
ALERT = {"request_id": "bigint", "position": "int", "symbol": "string", "above": "double"}
QUOTE = {"page_id": "bigint", "row_no": "int", "fetched_at": "timestamp", "ltp": "double"}


def price_alerts(requests: DataFrame) -> DataFrame:
    """Alerts that users have set: ``request_id, position, symbol, above, set_at``; those without a symbol or price are none."""
    docs = documents.documents(documents.parse_requests(requests)).where("collection = 'alerts' and not duplicate")
    return docs.select("request_id", "position", Q.field("doc", "Symbol", "string").alias("symbol"),
                       Q.field("doc", "above", "number").alias("above"), F.col("sent_at").alias("set_at")).dropna()


def watch(pages: DataFrame, alerts: DataFrame, checkpoint: str, available_now: bool = True):
    """Fire every alert on the first quote above its price that was fetched after it was set.

    Quotes are taken in page order; one that arrives later never changes an alert
    that has fired.  The state has one row per fired alert.
    """
    quotes = market.valid_quotes(pages).select("symbol", "page_id", "row_no", "fetched_at", "ltp")
    hits = quotes.join(alerts, "symbol").where("fetched_at > set_at and ltp > above")
    # all numbers, so that a task holds one row per alert instead of sorting every quote above its price
    turn = F.expr(f"cast(page_id as decimal(19)) * {1 << 32} + row_no")
    first = [F.min_by(c, turn).alias(f"_{c}") for c in QUOTE]
    return state.keep(hits.groupBy(*ALERT).agg(*first), checkpoint, available_now)


def fired(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The alerts fired so far, each with the quote that did it."""
    held = ", ".join(f"{c} {kind}, {c}_turn decimal(38)" for c, kind in QUOTE.items())
    return state.read(spark, checkpoint, ", ".join(f"{c} {kind}" for c, kind in ALERT.items()), held).select(*ALERT, *QUOTE)


def stream_price_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Each user's price alert with the streamed quote that fired it."""
    checkpoint = new_location(spark, "stream_price_alerts")
    alerts = sinks.materialize(price_alerts(read_table(spark, base, "doc_requests")), "price_alerts")
    watch(read_page_stream(spark, source_path(base, "market_pages")), alerts, checkpoint)
    return fired(spark, checkpoint)
