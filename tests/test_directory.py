"""Company directory: entries joined to detail pages by url, facets, positional pairing."""

from quarry.plans import directory
from tests.pages import ts

SCHEMA = "page_id bigint, url string, fetched_at timestamp, status int, html string"
SITE = "https://s.test"


def listing(cards):
    body = "".join(f'<a class="company-card" href="{h}"><span class="company-name">{n}</span></a>'
                   for n, h in cards)
    return f"<html><body>{body}</body></html>"


def detail(domain):
    inner = f'<div class="company-domain">{domain}</div>' if domain is not None else "<p>none"
    return f"<html><body><p class='about'>text {inner}</body></html>"


def test_entries_and_domains(spark):
    pages = spark.createDataFrame([
        (1, f"{SITE}/companies?batch=B&industry=Real+Estate", ts(1, 1), 200,
         listing([("Acme", "/companies/acme?ref=list"), ("Beta", "../companies/beta"), ("Gone", "/companies/gone")])),
        (2, f"{SITE}/companies?batch=B&industry=Fintech", ts(1, 2), 200, listing([("Acme", "companies/acme#top")])),
        (3, f"{SITE}/companies/acme", ts(1, 3), 200, detail("  ACME.example \n")),
        (4, f"{SITE}/companies/beta", ts(1, 4), 404, "missing"),
        (5, f"{SITE}/companies/acme", ts(1, 1), 200, detail("old.example")),     # older copy
    ], SCHEMA)
    parsed = directory.parse_directory_pages(pages)
    e = directory.entries(parsed)
    got = {(r.page_id, r.entry_no): (r.facet, r.name, r.link) for r in e.collect()}
    assert got[(1, 0)] == ("Real Estate", "Acme", f"{SITE}/companies/acme")
    assert got[(1, 1)][2] == f"{SITE}/companies/beta"
    assert got[(2, 0)] == ("Fintech", "Acme", f"{SITE}/companies/acme")
    d = {r.link: (r.domain, r.detail_status) for r in directory.details(parsed).collect()}
    assert d[f"{SITE}/companies/acme"] == ("ACME.example", 200)
    assert d[f"{SITE}/companies/beta"] == (None, 404)
    joined = {(r.page_id, r.entry_no): r.domain
              for r in e.join(directory.details(parsed), on="link", how="left").collect()}
    assert joined == {(1, 0): "ACME.example", (1, 1): None, (1, 2): None, (2, 0): "ACME.example"}


def test_detail_gaps(spark):
    pages = spark.createDataFrame([
        (1, f"{SITE}/companies?industry=AI", ts(1, 1), 200,
         listing([("A", "/companies/a"), ("B", "/companies/b"), ("C", "/companies/c"), ("D", "/companies/d")])),
        (2, f"{SITE}/companies/a", ts(1, 2), 200, detail("a.example")),
        (3, f"{SITE}/companies/b", ts(1, 2), 500, "oops"),
        (4, f"{SITE}/companies/c", ts(1, 2), 200, detail(None)),
    ], SCHEMA)
    parsed = directory.parse_directory_pages(pages)
    gaps = directory.detail_gaps(parsed, directory.entries(parsed))
    got = {r.link.rsplit("/", 1)[1]: r.reason for r in gaps.collect()}
    assert got == {"b": "error_page", "c": "no_domain", "d": "not_stored"}
