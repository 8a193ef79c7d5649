"""Ranked title listings: listing pages -> typed title records -> a crawled catalogue.

Each listing page holds up to 50 cards (``div.lister-item-content``) and a
next link (the first ``a`` whose class is exactly ``lister-page-next
next-page``).  A list starts at the stored url whose ``start`` query
parameter is 1; the chain from it is followed with the pointer-doubling job,
each url once (its latest stored copy), a revisit or an unstored url ending
it.  Pages are parsed once per job and the parse is written once and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import html as H
from quarry.operators import clean, extract, pagination, query, sinks, tables
from quarry.session import new_location
from quarry.sources.tables import read_table

CARD = "div.lister-item-content"
NEXT_LINK = 'a[class="lister-page-next next-page"]'
# Card fields: name -> (selector inside the card, attribute or None for text).
CARD_FIELDS = {
    "rank": ("span.lister-item-index", None),
    "name": ("h3.lister-item-header a", None),
    "year": ('span[class="lister-item-year text-muted unbold"]', None),
    "runtime": ("span.runtime", None),
    "genre": ("span.genre", None),
    "rating": ("strong", None),
    "votes": ("p.sort-num_votes-visible", None),
}
RECORD_COLUMNS = ["rank", "name", "release_year", "duration_in_min", "genre", "rating", "vote_count"]


def parse_title_pages(pages: DataFrame) -> DataFrame:
    """Per stored page: ``next_url`` and raw ``cards``; pages with status >= 400 or no body have neither."""
    src = pages.select("page_id", "url", "fetched_at", "status",
                       F.when(F.col("status") < 400, F.col("html")).alias("html"))
    parsed = extract.extract_fields(
        src, {"next_url": H.FirstLink(NEXT_LINK), "cards": H.Records(CARD, CARD_FIELDS)},
        keep=["page_id", "url", "fetched_at", "status"])
    return sinks.materialize(parsed.withColumn("usable", F.col("cards").isNotNull()), "titles_pages")


def type_cards(raw: DataFrame) -> DataFrame:
    """Typed record fields from raw card texts; a missing or unparsable value is null."""
    return raw.withColumns({
        "rank": C.ordinal(F.col("rank")),
        "release_year": C.first_int(F.col("year")),
        "duration_in_min": C.strip_units(F.col("runtime"), " min"),
        "genre": C.strip_text(F.col("genre")),
        "vote_count": C.digits_long(C.without_commas(C.nth_line(F.col("votes"), 2))),
    })


def card_rows(parsed: DataFrame) -> DataFrame:
    """One row per card of every usable page: raw texts and typed fields, with ``card_no``."""
    cards = parsed.filter(F.col("usable")).select(
        "page_id", F.posexplode("cards").alias("card_no", "_c"))
    raw = cards.select("page_id", F.col("card_no").cast("int").alias("card_no"), "_c.*")
    typed = type_cards(raw)
    # A card is loadable when every element is present and every integer parses.
    complete = F.lit(True)
    for c in ["rank", "name", "release_year", "duration_in_min", "genre", "rating", "vote_count"]:
        complete = complete & F.col(c).isNotNull()
    return typed.withColumn("loadable", complete)


def records(parsed: DataFrame) -> DataFrame:
    return card_rows(parsed).select("page_id", "card_no", *RECORD_COLUMNS)


def with_genres(recs: DataFrame) -> DataFrame:
    """Adds ``rating_value`` (plain decimal, else null) and ``genres`` (trimmed, non-empty parts)."""
    return recs.withColumns({
        "rating_value": C.plain_double(F.col("rating")),
        "genres": C.split_list(F.col("genre")),
    })


def title_records(spark: SparkSession, base: str) -> DataFrame:
    return records(parse_title_pages(read_table(spark, base, "title_pages")))


def standing_pages(parsed: DataFrame) -> DataFrame:
    """One row per stored url: its latest copy (by fetched_at, then page_id)."""
    return tables.latest_by_key(
        parsed.select("url", "next_url", "fetched_at", "page_id", "status", "usable"),
        ["url"], ["fetched_at", "page_id"])


def seeds_of(urls: DataFrame) -> DataFrame:
    """Stored urls whose ``start`` query parameter is 1: the first page of a list."""
    return urls.filter(F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit("start")) == "1").select("url")


def list_chains(parsed: DataFrame, weight: str | None = None, nodes: DataFrame | None = None) -> DataFrame:
    """Per seed url, the urls reached along its chain with depth (and record offset)."""
    nodes = standing_pages(parsed) if nodes is None else nodes
    reached = pagination.follow_links(nodes, seeds_of(nodes), weight=weight)
    return reached.withColumnRenamed("seed", "seed_url")


def catalog_rows(parsed: DataFrame) -> DataFrame:
    """Loadable cards of every chain, numbered along the chain (page order, then card order)."""
    cards = card_rows(parsed)
    good = cards.filter(F.col("loadable"))
    # Index of each loadable card among the loadable cards of its page (pages are small).
    good = good.withColumn(
        "_i", (F.row_number().over(Window.partitionBy("page_id").orderBy("card_no")) - 1))
    counts = good.groupBy("page_id").agg(F.count(F.lit(1)).alias("_loaded"))
    nodes = standing_pages(parsed).join(counts, on="page_id", how="left").withColumn(
        "_loaded", F.coalesce(F.col("_loaded"), F.lit(0)))
    chains = list_chains(parsed, weight="_loaded", nodes=nodes)
    on_chain = chains.join(nodes.select("url", "page_id"), on="url")
    rows = on_chain.join(good, on="page_id")
    return rows.select(
        "seed_url", (F.col("offset") + F.col("_i")).cast("int").alias("position"),
        "page_id", "card_no", *RECORD_COLUMNS)


# --- queries -------------------------------------------------------------------


def movie_records(spark: SparkSession, base: str) -> DataFrame:
    """Every title card on every usable listing page as a typed record."""
    return title_records(spark, base)


def movie_genres_split(spark: SparkSession, base: str) -> DataFrame:
    """Each record's rating as a number and its genre list, next to the original strings."""
    return with_genres(title_records(spark, base)).select(
        "page_id", "card_no", "rating", "rating_value", "genre", "genres")


def movie_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Crawl each list from its first page and load its cards into a document collection.

    Malformed cards go to a quarantine folder; loaded cards get a stable
    ``_id`` from their list and position and are appended to the collection.
    Returns the collection as written.
    """
    parsed = parse_title_pages(read_table(spark, base, "title_pages"))
    run = new_location(spark, "movie_catalog")
    sinks.write_new(card_rows(parsed).filter(~F.col("loadable")), f"{run}/quarantine")
    docs = catalog_rows(parsed).withColumn("_id", tables.row_id("seed_url", "position"))
    docs = docs.select("seed_url", "position", "_id", *RECORD_COLUMNS)
    collection = f"{run}/collection"
    docs.write.mode("append").parquet(collection)
    inserted = spark.read.parquet(collection)
    sinks.record_run(spark, f"{run}/inserted", inserted.count(), "movie_catalog")
    return inserted


def catalogue(spark: SparkSession, base: str) -> DataFrame:
    parsed = parse_title_pages(read_table(spark, base, "title_pages"))
    return catalog_rows(parsed)


def movie_find_rank(spark: SparkSession, base: str) -> DataFrame:
    """Catalogued titles whose rank is greater than one."""
    found = clean.find(catalogue(spark, base), F.col("rank") > 1)
    return found.select("seed_url", "position", *RECORD_COLUMNS)


def pagination_cycles(spark: SparkSession, base: str) -> DataFrame:
    """For each list seed: pages reached, the last url and how the chain ends."""
    parsed = parse_title_pages(read_table(spark, base, "title_pages"))
    nodes = standing_pages(parsed)
    last = pagination.chain_ends(nodes, seeds_of(nodes))
    info = nodes.select(F.col("url").alias("last_url"), "next_url", "usable")
    end = (F.when(~F.col("usable"), F.lit("error"))
           .when(F.col("next_url").isNull(), F.lit("last"))
           .when(F.col("cycle"), F.lit("cycle"))
           .otherwise(F.lit("dangling")))
    return last.join(info, on="last_url").select(
        F.col("seed").alias("seed_url"), F.col("pages").cast("int").alias("pages"), "last_url", end.alias("end"))


def chain_merge_points(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages reached from more than one list seed."""
    parsed = parse_title_pages(read_table(spark, base, "title_pages"))
    chains = list_chains(parsed)
    g = chains.groupBy("url").agg(F.sort_array(F.collect_set("seed_url")).alias("seeds"))
    return g.select("url", F.size("seeds").cast("int").alias("n_seeds"), "seeds").filter(
        F.col("n_seeds") >= 2)


def unvisited_links(spark: SparkSession, base: str) -> DataFrame:
    """Next links of usable listing pages that point to urls not in the store."""
    pages = read_table(spark, base, "title_pages")
    parsed = parse_title_pages(pages)
    links = parsed.filter(F.col("usable") & F.col("next_url").isNotNull()).select(
        "page_id", F.col("next_url").alias("url"))
    return pagination.unvisited(links, pages.select("url")).select(
        "page_id", F.col("url").alias("target"))


def movie_name_regex(spark: SparkSession, base: str) -> DataFrame:
    """Records whose name starts with the word 'the' in any case."""
    recs = title_records(spark, base)
    return query.where_regex(recs, "name", r"(?iU)^\s*the\s").select("page_id", "card_no", "name")


def movie_genre_contains(spark: SparkSession, base: str) -> DataFrame:
    """Records listing Drama among at least two genres."""
    g = with_genres(title_records(spark, base))
    kept = query.where_array(g, "genres", contains="Drama", min_size=2)
    return kept.select("page_id", "card_no", "genres")


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per genre: titles, average and best numeric rating, total votes."""
    g = with_genres(title_records(spark, base))
    per_genre = g.select(F.explode(F.array_distinct("genres")).alias("genre"), "rating_value", "vote_count")
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("rating_value").alias("avg_rating"),
        F.max("rating_value").alias("max_rating"),
        F.coalesce(F.sum("vote_count"), F.lit(0)).cast("bigint").alias("total_votes"))


def movie_sort_page(spark: SparkSession, base: str) -> DataFrame:
    """The third page of ten records by votes, most first (positions 21 to 30)."""
    recs = title_records(spark, base)
    order = [F.col("vote_count").desc_nulls_last(), F.col("page_id").asc(), F.col("card_no").asc()]
    page = clean.sort_page(recs, order, skip=20, limit=10, pos_col="pos")
    return page.select("pos", "page_id", "card_no", "name", "vote_count")


def movie_facet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Title counts by decade, rating band and runtime band, in one grouping-sets pass."""
    g = with_genres(title_records(spark, base))
    facets = {
        "decade": (F.col("release_year") - F.col("release_year") % 10).cast("string"),
        "rating_band": F.floor("rating_value").cast("bigint").cast("string"),
        "runtime_band": (F.when(F.col("duration_in_min") < 90, F.lit("short"))
                         .when(F.col("duration_in_min") < 150, F.lit("medium"))
                         .when(F.col("duration_in_min").isNotNull(), F.lit("long"))),
    }
    return query.facet_counts(g.withColumns(facets), list(facets), count_name="titles")


def catalog_rank_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per crawled list, ranks missing from or repeated in the loaded catalogue."""
    cat = catalogue(spark, base)
    per_rank = cat.groupBy("seed_url", "rank").agg(F.count(F.lit(1)).alias("n"))
    per_seed = per_rank.groupBy("seed_url").agg(
        F.max("rank").alias("max_rank"),
        F.sort_array(F.collect_list("rank")).alias("_ranks"),
        F.sort_array(F.collect_list(F.when(F.col("n") > 1, F.col("rank")))).alias("repeated"))
    missing = F.when(
        F.col("max_rank") >= 1,
        F.array_except(F.sequence(F.lit(1).cast("bigint"), F.col("max_rank")), F.col("_ranks")),
    ).otherwise(F.array().cast("array<bigint>"))
    return per_seed.select("seed_url", "max_rank", missing.alias("missing"),
                           F.array_compact("repeated").alias("repeated"))
