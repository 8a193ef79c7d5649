"""Startup directory: faceted listing pages and company detail pages -> name and domain.

Listing pages (path ``/companies`` with an ``industry`` facet, '+' for
space) show company cards (``a.company-card`` with ``span.company-name``)
that link to detail pages (path ``/companies/SLUG``) whose
``div.company-domain`` gives the domain.  Names are joined to domains by the
link url, never by list position; a company shown under several facets
appears once per facet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import html as H
from quarry.operators import clean, extract, joins, sinks, tables
from quarry.session import new_location
from quarry.sources.tables import read_table

CARD = "a.company-card"
NAME = "span.company-name"
DOMAIN = "div.company-domain"
# Facets kept by the finance-focused directory filter.
FINANCE_FACETS = ["Fintech", "Payments", "Banking", "Insurance", "Crypto"]
# Header of the company CSV.
CSV_HEADER = ["Company Name", "Domain Name"]


def _path(url):
    return F.try_parse_url(url, F.lit("PATH"))


def parse_directory_pages(pages: DataFrame) -> DataFrame:
    """Per stored page: url kind, facet, cards, name and link lists, and domain text.

    Only usable pages (status below 400, with a body) are parsed.  The parse
    is written once and shared by every later step.
    """
    path = _path(F.col("url"))
    facet = F.translate(F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit("industry")), "+", " ")
    src = pages.select(
        "page_id", "url", "fetched_at", "status",
        F.when((F.col("status") < 400), F.col("html")).alias("html"),
        F.when((path == "/companies") & facet.isNotNull(), F.lit("listing"))
        .when(path.rlike("^/companies/[^/]+$"), F.lit("detail")).alias("kind"),
        facet.alias("facet"))
    parsed = extract.extract_fields(src, {
        "cards": H.Records(CARD, {"name": (NAME, None), "link": (None, "href")}, resolve=("link",)),
        "names": H.AllValues(NAME),
        "links": H.Links(CARD),
        "domain": H.FirstValue(DOMAIN),
    }, keep=["page_id", "url", "fetched_at", "status", "kind", "facet"])
    return sinks.materialize(parsed.withColumn("usable", F.col("cards").isNotNull()), "directory_pages")


def entries(parsed: DataFrame) -> DataFrame:
    """One row per company card on a usable listing page, link without query or fragment."""
    listing = parsed.filter((F.col("kind") == "listing") & F.col("usable"))
    rows = listing.select("page_id", "facet", F.posexplode("cards").alias("entry_no", "_c"))
    return rows.select(
        "page_id", F.col("entry_no").cast("int").alias("entry_no"), "facet",
        F.col("_c.name").alias("name"),
        F.regexp_replace(F.col("_c.link"), r"[?#].*$", "").alias("link"))


def details(parsed: DataFrame) -> DataFrame:
    """One row per detail url: its latest stored copy's status and trimmed domain."""
    d = parsed.filter(F.col("kind") == "detail").select(
        "url", "fetched_at", "page_id", "status",
        F.when(F.col("usable"), C.strip_text(F.col("domain"))).alias("domain"))
    latest = tables.latest_by_key(d, ["url"], ["fetched_at", "page_id"])
    return latest.select(F.col("url").alias("link"), "domain", F.col("status").alias("detail_status"))


def directory(spark: SparkSession, base: str):
    parsed = parse_directory_pages(read_table(spark, base, "directory_pages"))
    return parsed, entries(parsed), details(parsed)


def company_entries(spark: SparkSession, base: str) -> DataFrame:
    """Every company entry of every facet with the domain from its detail page."""
    _, e, d = directory(spark, base)
    j = joins.attach_detail(e, d, on="link", value_cols=["domain"])
    return j.select("page_id", "entry_no", "facet", F.col("name").alias("company_name"),
                    F.col("domain").alias("domain_name"))


# --- queries -------------------------------------------------------------------


def company_directory(spark: SparkSession, base: str) -> DataFrame:
    """The company directory, also written as a 'Company Name','Domain Name' CSV."""
    rows = sinks.materialize(company_entries(spark, base), "company_entries")
    run = new_location(spark, "company_directory")
    sinks.write_csv(rows.select("company_name", "domain_name"), f"{run}/companies", header=CSV_HEADER)
    sinks.record_run(spark, f"{run}/companies_count", rows.count(), "company_directory")
    return rows


def company_domains_by_url(spark: SparkSession, base: str) -> DataFrame:
    """Distinct company links with their names, domain and detail page status."""
    _, e, d = directory(spark, base)
    names = e.where("link is not null").groupBy("link").agg(F.sort_array(F.collect_set("name")).alias("names"))
    return names.join(d, on="link", how="left").select("link", "names", "domain", "detail_status")


def company_zip_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Names and links of each listing page paired by position; the shorter side pads with nulls."""
    parsed, _, _ = directory(spark, base)
    listing = parsed.filter((F.col("kind") == "listing") & F.col("usable"))
    rows = listing.select("page_id", F.col("links.url").alias("_links"), "names").select(
        "page_id", joins.zip_arrays("names", "_links", names=("name", "link")))
    return rows.select("page_id", F.col("i").cast("int").alias("i"),
                       F.col("_pair.name").alias("name"), F.col("_pair.link").alias("link"))


def company_facet_filter(spark: SparkSession, base: str) -> DataFrame:
    """Listing entries under the finance facets only."""
    _, e, _ = directory(spark, base)
    return clean.in_facets(e, "facet", FINANCE_FACETS).select("page_id", "entry_no", "facet", "name", "link")


def company_multi_facet(spark: SparkSession, base: str) -> DataFrame:
    """Companies listed under more than one facet, with the facets."""
    _, e, _ = directory(spark, base)
    g = e.where("link is not null").groupBy("link").agg(F.sort_array(F.collect_set("facet")).alias("facets"))
    return g.select("link", F.size("facets").cast("int").alias("n_facets"), "facets").filter(
        F.col("n_facets") >= 2)


def company_detail_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Listed company links whose domain is unknown, with why, so a crawler knows what to refetch.

    One row per distinct link of a listing entry without a domain: ``reason``
    is 'not_stored' (no detail page with that url), 'error_page' (the standing
    copy has status 400 or more or no body) or 'no_domain' (no
    ``div.company-domain``); ``entries`` counts the listing entries pointing there.
    """
    parsed, e, _ = directory(spark, base)
    return detail_gaps(parsed, e)


def detail_gaps(parsed: DataFrame, e: DataFrame) -> DataFrame:
    """Distinct entry links without a domain, with the reason (see :func:`company_detail_gaps`)."""
    d = parsed.filter(F.col("kind") == "detail").select(
        F.col("url").alias("link"), "fetched_at", "page_id", "usable",
        C.strip_text(F.col("domain")).alias("domain"))
    standing = tables.latest_by_key(d, ["link"], ["fetched_at", "page_id"])
    per_link = e.groupBy("link").agg(F.count(F.lit(1)).alias("entries"))
    j = per_link.join(standing, on="link", how="left")
    reason = (F.when(F.col("page_id").isNull(), F.lit("not_stored"))
              .when(~F.col("usable"), F.lit("error_page"))
              .when(F.col("domain").isNull(), F.lit("no_domain")))
    return j.select("link", reason.alias("reason"), F.col("entries").cast("bigint").alias("entries")).filter(
        F.col("reason").isNotNull())


def site_name(domain: Column) -> Column:
    """The bare domain of a text that may be a whole url, in lower case."""
    bare = F.regexp_replace(F.lower(domain), r"(?s)^.*?://", "")
    return C.strip_text(F.regexp_replace(bare, r"(?s)[/?#].*$", ""))


def merge_by_domain(e: DataFrame, d: DataFrame) -> DataFrame:
    """One record per web domain of the entries ``e`` with the details ``d``: its links, names and facets."""
    known = d.select("link", site_name(F.col("domain")).alias("domain")).where("domain != ''")
    joined = e.select("link", C.strip_text(F.col("name")).alias("name"), "facet").join(known, "link")

    def values(c: str) -> Column:
        return F.sort_array(F.collect_set(c))

    return joined.groupBy("domain").agg(values("link").alias("links"), values("name").alias("names"), values("facet").alias("facets")).select(
        "domain", F.size("links").cast("bigint").alias("companies"), "links", "names", "facets")


def companies_by_domain(spark: SparkSession, base: str) -> DataFrame:
    """The directory merged into one record per web domain."""
    _, e, d = directory(spark, base)
    return merge_by_domain(e, d)
