"""Document insert requests -> document collections -> collection queries.

A request carries a JSON body: one object, or with ``many`` an array of
objects.  Retried or doubly logged requests share a ``request_id`` and count
once (their earliest row).  Bodies must be strict JSON (single-quoted or
truncated text rejects the whole request).  Each document keeps a supplied
string ``_id`` or gets one derived from its request and position, so ids are
stable across reruns.  Documents are Spark ``VARIANT`` values, read with the
strict accessors of :mod:`quarry.operators.query`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.operators import query as Q
from quarry.operators import sinks, tables
from quarry.plans import market
from quarry.session import new_location
from quarry.sources.documents import strict_json
from quarry.sources.tables import read_stored, read_table


def first_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest row by sent_at."""
    return (requests.groupBy("request_id")
            .agg(F.min_by(F.struct("collection", "body", "many", "sent_at"), "sent_at").alias("_r"),
                 F.count_distinct("sent_at").alias("_sends"))
            .select("request_id", "_r.*", "_sends"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``parsed`` (variant or null), ``accepted`` and a rejection ``reason``."""
    reqs = first_requests(requests)
    parsed = strict_json(C.strip_text(F.col("body")))
    t = F.schema_of_variant(F.col("parsed"))
    items = F.try_variant_get(F.col("parsed"), "$", "array<variant>")
    all_objects = F.forall(items, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    reason = (F.when(F.col("parsed").isNull(), F.lit("invalid_json"))
              .when(~F.col("many") & ~t.startswith("OBJECT"), F.lit("not_an_object"))
              .when(F.col("many") & ~t.startswith("ARRAY"), F.lit("not_an_array"))
              .when(F.col("many") & ~F.coalesce(all_objects, F.lit(False)), F.lit("not_an_array_of_objects")))
    return (reqs.withColumn("parsed", parsed)
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()))


def explode_documents(parsed: DataFrame) -> DataFrame:
    """One row per document of each accepted request: ``position`` and the raw document."""
    ok = parsed.filter(F.col("accepted"))
    items = F.when(F.col("many"), F.try_variant_get(F.col("parsed"), "$", "array<variant>")) \
        .otherwise(F.array(F.col("parsed")))
    return ok.select("request_id", "collection", "sent_at",
                     F.posexplode(items).alias("position", "_raw")).withColumn(
        "position", F.col("position").cast("int"))


def without_id(doc) -> F.Column:
    """The document object with its top-level ``_id`` removed."""
    as_map = F.col(doc).cast("map<string,variant>") if isinstance(doc, str) else doc.cast("map<string,variant>")
    return F.to_variant_object(F.map_filter(as_map, lambda k, v: k != "_id"))


def documents(parsed: DataFrame) -> DataFrame:
    """Accepted documents with ``_id`` and ``doc``; repeated supplied ids are marked ``duplicate``."""
    docs = explode_documents(parsed)
    supplied = Q.field("_raw", "_id", "string")
    generated = tables.row_id(F.lit("doc"), "request_id", "position")
    docs = docs.withColumns({"_supplied": supplied.isNotNull(),
                             "_id": F.coalesce(supplied, generated)})
    # The first document per (collection, _id) by an aggregate, which reduces map-side
    # even when one id repeats across a large share of all documents; the flag is
    # joined back on (request_id, position), which is unique per document.
    firsts = docs.groupBy("collection", "_id").agg(
        F.min(F.struct("sent_at", "request_id", "position")).alias("_f")).select(
        F.col("_f.request_id").alias("request_id"), F.col("_f.position").alias("position"),
        F.lit(True).alias("_first"))
    docs = docs.join(firsts, on=["request_id", "position"], how="left").withColumn(
        "duplicate", F.col("_first").isNull()).drop("_first")
    return docs.withColumn("doc", without_id("_raw")).drop("_raw")


def accepted_documents(requests: DataFrame) -> DataFrame:
    """Documents that an insert of every request stores: ``request_id, position, collection, _id, doc``."""
    docs = documents(parse_requests(requests))
    return docs.filter(~F.col("duplicate")).select("request_id", "position", "collection", "_id", "doc")


def insert_documents(spark: SparkSession, requests: DataFrame, store: str) -> DataFrame:
    """Append the documents of ``requests`` to the collections under ``store``.

    Rejected requests go to ``store/_rejected`` with their reason; documents
    whose id is already stored are skipped, so a rerun adds nothing.  Returns
    the inserted ids per request (``request_id, collection, ids``).
    """
    parsed = parse_requests(requests)
    docs = documents(parsed)
    new = docs.filter(~F.col("duplicate")).select("request_id", "position", "collection", "_id", "doc")
    existing = read_stored(spark, f"{store}/collections")
    if existing is not None:
        new = new.join(existing.select("collection", "_id"), on=["collection", "_id"], how="left_anti")
    new = sinks.materialize(new, "new_documents")
    new.write.mode("append").partitionBy("collection").parquet(f"{store}/collections")
    rejected = parsed.filter(~F.col("accepted")).select("request_id", "collection", "body", "reason")
    known = read_stored(spark, f"{store}/_rejected")
    if known is not None:
        rejected = rejected.join(known.select("request_id"), on="request_id", how="left_anti")
    rejected.write.mode("append").parquet(f"{store}/_rejected")
    return new.groupBy("request_id", "collection").agg(
        F.sort_array(F.collect_list(F.struct("position", "_id"))).alias("_p")).select(
        "request_id", "collection", F.col("_p._id").alias("ids"))


def _docs(spark, base, collection=None):
    docs = accepted_documents(read_table(spark, base, "doc_requests"))
    return docs if collection is None else docs.filter(F.col("collection") == collection)


# --- queries -------------------------------------------------------------------


def document_insert(spark: SparkSession, base: str) -> DataFrame:
    """Insert every request's documents into their collections; returns the collections.

    The ids given to each request's documents are stored beside them.
    """
    store = new_location(spark, "documents")
    requests = read_table(spark, base, "doc_requests")
    insert_documents(spark, requests, store).write.parquet(f"{store}/_inserted")
    return spark.read.parquet(f"{store}/collections").select(
        "request_id", "position", "collection", "_id", "doc")


def document_find(spark: SparkSession, base: str) -> DataFrame:
    """Movie documents whose top-level rank is a JSON number greater than 1."""
    docs = _docs(spark, base, "movies").withColumn("rank", Q.field("doc", "rank", "number"))
    return Q.where_compare(docs, F.col("rank") > 1).select("request_id", "position", "rank", "doc")


def document_compare_filter(spark: SparkSession, base: str) -> DataFrame:
    """Live-market documents priced at 100 or more whose Quantity is not 10 or 20 (missing counts)."""
    docs = _docs(spark, base, "live_market").withColumns({
        "LTP": Q.field("doc", "LTP", "number"),
        "_q": Q.field("doc", "Quantity", "number"),
        "Symbol": Q.field("doc", "Symbol", "string"),
        "quantity_state": F.when(~Q.has_field("doc", "Quantity"), F.lit("missing"))
        .when(Q.json_type(Q.sub("doc", "Quantity")) == "null", F.lit("null"))
        .otherwise(F.lit("value")),
    })
    kept = Q.where_compare(docs, (F.col("LTP") >= 100) & Q.not_in("_q", [10, 20]))
    return kept.select("request_id", "position", "Symbol", "LTP", "quantity_state")


def document_field_tests(spark: SparkSession, base: str) -> DataFrame:
    """Per movie document: the JSON kind of rating, its strict number, a nested integer, tag presence."""
    docs = _docs(spark, base, "movies")
    kind = Q.json_type(Q.sub("doc", "rating"))
    return docs.select(
        "request_id", "position",
        F.when(kind.isNull(), F.lit("missing")).when(kind.isin("null", "string", "number"), kind)
        .otherwise(F.lit("other")).alias("rating_kind"),
        Q.field("doc", "rating", "number").alias("rating_number"),
        Q.field("doc", "meta.awards.wins", "integer").alias("wins"),
        Q.has_field("doc", "tags").alias("has_tags"))


def document_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Movie documents projected into flat typed columns."""
    docs = _docs(spark, base, "movies")
    return docs.select(
        "request_id", "position",
        Q.field("doc", "name", "string").alias("name"),
        Q.field("doc", "release_year", "integer").alias("year"),
        Q.field("doc", "meta.lang", "string").alias("lang"),
        Q.field("doc", "meta.awards.wins", "integer").alias("wins"),
        Q.field("doc", "meta.awards.noms", "integer").alias("noms"))


def document_unwind(spark: SparkSession, base: str) -> DataFrame:
    """One row per tag of each movie document, with its index."""
    docs = _docs(spark, base, "movies").select(
        "request_id", "position",
        F.try_variant_get(Q.field("doc", "tags", "array"), "$", "array<variant>").alias("tags"))
    rows = Q.unwind(docs, "tags", index="tag_index", value="_tag")
    return rows.select("request_id", "position", "tag_index",
                       F.when(Q.json_type("_tag") == "string", F.variant_get("_tag", "$", "string")).alias("tag"))


def document_union_collections(spark: SparkSession, base: str) -> DataFrame:
    """Live-market and alert documents in one table despite their different fields."""
    docs = _docs(spark, base)
    live = docs.filter(F.col("collection") == "live_market").select(
        "request_id", "position", "collection",
        Q.field("doc", "Symbol", "string").alias("Symbol"), Q.field("doc", "LTP", "number").alias("LTP"))
    alerts = docs.filter(F.col("collection") == "alerts").select(
        "request_id", "position", "collection",
        Q.field("doc", "Symbol", "string").alias("Symbol"), Q.field("doc", "above", "number").alias("above"))
    return Q.union_with(live, alerts).select("request_id", "position", "collection", "Symbol", "LTP", "above")


def document_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per collection, top-level fields by JSON type and how many documents have them."""
    docs = _docs(spark, base)
    fields = docs.select("collection", F.explode(F.col("doc").cast("map<string,variant>")).alias("field", "_v"))
    return (fields.select("collection", "field", Q.json_type("_v").alias("json_type"))
            .groupBy("collection", "field", "json_type").agg(F.count(F.lit(1)).alias("documents")))


def doc_collection_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per collection: requests, accepted, documents, rejected and retried requests."""
    requests = read_table(spark, base, "doc_requests")
    parsed = parse_requests(requests)
    per_request = parsed.select("request_id", "collection", "accepted", (F.col("_sends") >= 2).alias("_retried"))
    docs = documents(parsed).filter(~F.col("duplicate")).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_docs"))
    j = per_request.join(docs, on="request_id", how="left")
    return j.groupBy("collection").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("accepted").alias("accepted"),
        F.coalesce(F.sum("_docs"), F.lit(0)).cast("bigint").alias("documents"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if("_retried").alias("retried"))


def current_prices(spark: SparkSession, base: str) -> DataFrame:
    return market.latest_quotes(market.valid_quotes(read_table(spark, base, "market_pages"))).select(
        "symbol", "ltp")


def portfolio_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Each portfolio's cost basis and value at current snapshot prices."""
    docs = _docs(spark, base, "portfolios").select(
        "request_id", "position", Q.field("doc", "owner", "string").alias("owner"),
        F.try_variant_get(Q.field("doc", "positions", "array"), "$", "array<variant>").alias("_ps"))
    pos = docs.select("request_id", "position", F.explode("_ps").alias("_p")).select(
        "request_id", "position",
        Q.field("_p", "Symbol", "string").alias("symbol"),
        Q.field("_p", "qty", "number").alias("qty"),
        Q.field("_p", "cost", "number").alias("cost"))
    pos = pos.filter(F.col("symbol").isNotNull() & F.col("qty").isNotNull() & F.col("cost").isNotNull())
    priced = pos.join(current_prices(spark, base), on="symbol", how="left")
    agg = priced.groupBy("request_id", "position").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("qty") * F.col("cost")).alias("cost_basis"),
        F.coalesce(F.sum(F.col("qty") * F.col("ltp")), F.lit(0.0)).alias("market_value"),
        F.count_if(F.col("ltp").isNull()).alias("unpriced"))
    j = docs.select("request_id", "position", "owner").join(agg, on=["request_id", "position"], how="left")
    return j.select("request_id", "position", "owner",
                    F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
                    F.coalesce("cost_basis", F.lit(0.0)).alias("cost_basis"),
                    F.coalesce("market_value", F.lit(0.0)).alias("market_value"),
                    F.coalesce("unpriced", F.lit(0)).cast("bigint").alias("unpriced"))


def watchlist_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each watchlist with the current quote of every listed symbol, in order."""
    docs = _docs(spark, base, "watchlists").select(
        "request_id", "position", Q.field("doc", "user", "string").alias("user"),
        F.try_variant_get(Q.field("doc", "symbols", "array"), "$", "array<variant>").alias("_s"))
    items = docs.select("request_id", "position", F.posexplode("_s").alias("_i", "_v")).select(
        "request_id", "position", "_i", Q.field("_v", "$", "string").alias("symbol"))
    items = items.filter(F.col("symbol").isNotNull())
    quoted = items.join(current_prices(spark, base), on="symbol", how="left")
    nested = quoted.groupBy("request_id", "position").agg(
        F.sort_array(F.collect_list(F.struct("_i", "symbol", "ltp"))).alias("_q"))
    empty = F.array().cast("array<struct<symbol:string,ltp:double>>")
    j = docs.select("request_id", "position", "user").join(nested, on=["request_id", "position"], how="left")
    quotes = F.transform(F.col("_q"), lambda x: F.struct(x["symbol"].alias("symbol"), x["ltp"].alias("ltp")))
    return j.select("request_id", "position", "user", F.coalesce(quotes, empty).alias("quotes"))


def aggregate(docs: DataFrame, sources: dict[str, list], *stages) -> DataFrame:
    """Run a pipeline of the caller's own over document collections.

    ``sources`` maps each collection to the stages its documents pass first; what
    they give is put into one table, where a missing field is null, and passes
    the closing ``stages``.  A stage takes a DataFrame and returns one, so any
    operator or Spark function can be one; the first gets the documents'
    ``request_id, position, collection, _id, doc``.
    """
    parts = [Q.run_stages(docs.filter(F.col("collection") == name), *own) for name, own in sources.items()]
    return Q.run_stages(Q.union_with(*parts), *stages)


def texts_of(doc: str, path: str) -> F.Column:
    """The string elements of an array in a document; empty for anything else."""
    items = F.try_variant_get(Q.field(doc, path, "array"), "$", "array<variant>")
    return F.coalesce(F.array_compact(F.transform(items, lambda v: Q.field(v, "$", "string"))), F.array().cast("array<string>"))


#: Tags of the movies ranked below the first, most used first.
TAGS_OF_RANKED_MOVIES = [
    lambda df: Q.where_compare(df.withColumn("rank", Q.field("doc", "rank", "number")), F.col("rank") > 1),
    lambda df: Q.unwind(Q.compute(df, tags=texts_of("doc", "tags"), rating=Q.field("doc", "rating", "number")), "tags", value="tag"),
    lambda df: Q.group(df, ["tag"], documents=F.count(F.lit(1)), avg_rating=F.avg("rating"), best_rank=F.min("rank")),
    lambda df: df.orderBy(F.col("documents").desc(), F.col("tag").asc()),
]


def document_aggregate(spark: SparkSession, base: str, collection: str = "movies", stages: list | None = None) -> DataFrame:
    """The result of a pipeline of stages over one collection; by default how movies are tagged."""
    return aggregate(_docs(spark, base), {collection: TAGS_OF_RANKED_MOVIES if stages is None else stages})


#: Who watches, holds or waits for a symbol: for each collection one row per mention.
MENTIONS = {
    "watchlists": [
        lambda df: Q.unwind(Q.compute(df, symbols=texts_of("doc", "symbols"), watcher=Q.field("doc", "user", "string")), "symbols", value="symbol"),
        lambda df: Q.reshape(df, keep=["symbol", "watcher"]),
    ],
    "portfolios": [
        lambda df: Q.unwind(Q.compute(df, held=F.try_variant_get(Q.field("doc", "positions", "array"), "$", "array<variant>"), holder=Q.field("doc", "owner", "string")), "held"),
        lambda df: Q.reshape(df, keep=["holder", Q.field("held", "Symbol", "string").alias("symbol"), Q.field("held", "qty", "number").alias("qty"), Q.field("held", "cost", "number").alias("cost")]),
        lambda df: Q.reshape(df.dropna(subset=["qty", "cost"]), drop=["cost"]),
    ],
    "alerts": [lambda df: Q.reshape(df, keep=[Q.field("doc", "Symbol", "string").alias("symbol"), F.lit(1).alias("alert")])],
}


def symbol_interest(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, how many users watch it, hold it (and how much) or have set an alert on it."""
    docs = sinks.materialize(_docs(spark, base), "documents")
    return aggregate(
        docs, MENTIONS, lambda df: df.filter(F.col("symbol").isNotNull()),
        lambda df: Q.group(df, ["symbol"], watchers=F.count_distinct("watcher"), holders=F.count_distinct("holder"),
                           held_qty=F.coalesce(F.sum("qty"), F.lit(0.0)), alerts=F.count("alert")))


def insert_report(requests: DataFrame) -> DataFrame:
    """What became of each distinct request: the ids it inserted and those refused as repeats, in document order."""
    parsed = parse_requests(requests)
    placed = F.struct("position", "_id")

    def ids(chosen: Column) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.when(chosen, placed))), lambda d: d["_id"])

    per_request = documents(parsed).groupBy("request_id").agg(
        ids(~F.col("duplicate")).alias("inserted_ids"), ids(F.col("duplicate") & F.col("_supplied")).alias("repeated_ids"))
    none = F.array().cast("array<string>")
    return parsed.select("request_id", "collection", "accepted").join(per_request, "request_id", "left").select(
        "request_id", "collection", "accepted", F.coalesce(F.size("inserted_ids"), F.lit(0)).alias("inserted"),
        F.coalesce("inserted_ids", none).alias("inserted_ids"), F.coalesce("repeated_ids", none).alias("repeated_ids"))


def document_insert_report(spark: SparkSession, base: str) -> DataFrame:
    """For the sender of each insert request: which document ids were inserted, or that it was rejected."""
    return insert_report(read_table(spark, base, "doc_requests"))
