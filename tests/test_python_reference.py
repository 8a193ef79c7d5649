"""Queries over the stored pages against plain-Python versions of the same rules."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import duckdb
import pytest

from quarry.functions.html import FirstValue, Links, Records, TableRows, parse_html
from quarry.plans import directory, links, market, titles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def fetch(base, table, cols="*"):
    return duckdb.sql(f"select {cols} from '{base}/{table}.parquet'").fetchall()


def test_title_chains_and_catalogue(spark, base):
    pages = fetch(base, "title_pages", "page_id, url, fetched_at, status, html")
    nxt_sel = FirstValue('a[class="lister-page-next next-page"]', "href")
    cards_sel = Records(titles.CARD, titles.CARD_FIELDS)
    standing = {}
    for pid, url, at, st, html in pages:
        if url not in standing or (at, pid) > standing[url][0]:
            ok = st < 400 and html is not None
            root = parse_html(html) if ok else None
            href = nxt_sel(root, url) if ok else None
            standing[url] = ((at, pid), pid, ok, urljoin(url, href) if href is not None else None,
                             cards_sel(root, url) if ok else [])
    seeds = [u for u in standing if re.search(r"[?&]start=1(&|$)", u)]
    expected_cycles, expected_cat, orders = {}, {}, {}
    for seed in seeds:
        seen, order, cur = set(), [], seed
        while cur in standing and cur not in seen:
            seen.add(cur)
            order.append(cur)
            cur = standing[cur][3]
        orders[seed] = order
        last = order[-1]
        _, _, ok, link, _ = standing[last]
        end = "error" if not ok else "last" if link is None else "cycle" if link in standing else "dangling"
        expected_cycles[seed] = (len(order), last, end)
        pos = 0
        for u in order:
            for c in standing[u][4]:
                vals = {k: c[k] for k in c}
                rank = vals["rank"].replace(".", "") if vals["rank"] is not None else None
                ints = [rank, (re.search(r"[0-9]+", vals["year"] or "") or [None])[0],
                        (vals["runtime"] or "").replace(" min", "") if vals["runtime"] is not None else None]
                votes = vals["votes"].split("\n")[2].replace(",", "") if vals["votes"] is not None and \
                    len(vals["votes"].split("\n")) > 2 else None
                ints.append(votes)
                good = all(v is not None and re.fullmatch(r"[0-9]+", v) for v in ints) and \
                    vals["name"] is not None and vals["genre"] is not None and vals["rating"] is not None
                if good:
                    expected_cat[(seed, pos)] = int(ints[0])
                    pos += 1
    got = {r.seed_url: (r.pages, r.last_url, r.end) for r in titles.pagination_cycles(spark, base).collect()}
    assert got == expected_cycles
    cat = {(r.seed_url, r.position): r.rank for r in titles.catalogue(spark, base).collect()}
    assert cat == expected_cat

    reached_from = {}
    for seed, order in orders.items():
        for u in order:
            reached_from.setdefault(u, set()).add(seed)
    merges = {u: sorted(ss) for u, ss in reached_from.items() if len(ss) >= 2}
    got = {r.url: (r.n_seeds, r.seeds) for r in titles.chain_merge_points(spark, base).collect()}
    assert got == {u: (len(ss), ss) for u, ss in merges.items()}

    ranks = {}
    for (seed, _), rank in expected_cat.items():
        ranks.setdefault(seed, []).append(rank)
    gaps = {}
    for seed, rs in ranks.items():
        top = max(rs)
        present = set(rs)
        repeated = sorted(r for r in present if rs.count(r) > 1)
        gaps[seed] = (top, [k for k in range(1, top + 1) if k not in present], repeated)
    got = {r.seed_url: (r.max_rank, r.missing, r.repeated) for r in titles.catalog_rank_gaps(spark, base).collect()}
    assert got == gaps
    got = {(r.seed_url, r.position): r.rank for r in titles.movie_find_rank(spark, base).collect()}
    assert got == {k: v for k, v in expected_cat.items() if v > 1}

    stored = {url for _, url, _, _, _ in pages}
    unvisited = {}
    for pid, url, at, st, html in pages:
        if st >= 400 or html is None:
            continue
        href = nxt_sel(parse_html(html), url)
        target = urljoin(url, href) if href is not None else None
        if target is not None and target not in stored:
            unvisited[pid] = target
    got = {r.page_id: r.target for r in titles.unvisited_links(spark, base).collect()}
    assert got == unvisited


def test_company_directory_rows(spark, base):
    pages = fetch(base, "directory_pages", "page_id, url, fetched_at, status, html")
    card = Records(directory.CARD, {"name": (directory.NAME, None), "href": (None, "href")})
    dom = FirstValue(directory.DOMAIN)
    details = {}
    for pid, url, at, st, html in pages:
        if re.match(r"^https?://[^/]+/companies/[^/?#]+$", url):
            d = dom(parse_html(html), url) if st < 400 and html is not None else None
            if url not in details or (at, pid) > details[url][0]:
                details[url] = ((at, pid), d.strip() if d is not None else None)
    expected = {}
    for pid, url, at, st, html in pages:
        m = re.match(r"^https?://[^/]+/companies\?(.*)$", url)
        if not m or st >= 400 or html is None:
            continue
        facet = dict(p.split("=", 1) for p in m.group(1).split("&") if "=" in p).get("industry")
        if facet is None:
            continue
        for i, c in enumerate(card(parse_html(html), url)):
            link = re.sub(r"[?#].*$", "", urljoin(url, c["href"])) if c["href"] is not None else None
            expected[(pid, i)] = (facet.replace("+", " "), c["name"], details.get(link, (None, None))[1])
    got = {(r.page_id, r.entry_no): (r.facet, r.company_name, r.domain_name)
           for r in directory.company_entries(spark, base).collect()}
    assert got == expected

    finance = {"Fintech", "Payments", "Banking", "Insurance", "Crypto"}
    got = {(r.page_id, r.entry_no): (r.facet, r.name) for r in directory.company_facet_filter(spark, base).collect()}
    assert got == {k: (f, n) for k, (f, n, _) in expected.items() if f in finance}
    facets = {}
    for r in directory.company_facet_filter(spark, base).collect():
        assert r.link is None or ("?" not in r.link and "#" not in r.link)
    for pid, url, at, st, html in pages:
        m = re.match(r"^https?://[^/]+/companies\?(.*)$", url)
        if not m or st >= 400 or html is None:
            continue
        facet = dict(p.split("=", 1) for p in m.group(1).split("&") if "=" in p).get("industry")
        if facet is None:
            continue
        for c in card(parse_html(html), url):
            link = re.sub(r"[?#].*$", "", urljoin(url, c["href"])) if c["href"] is not None else None
            facets.setdefault(link, set()).add(facet.replace("+", " "))
    got = {r.link: (r.n_facets, r.facets) for r in directory.company_multi_facet(spark, base).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in facets.items() if len(v) >= 2}


def test_page_links_counts_and_hosts(spark, base):
    expected = {}
    sel = Links("a")
    for table in links.PAGE_TABLES:
        for pid, url, html in fetch(base, table, "page_id, url, html"):
            if html is None:
                continue
            for i, link in enumerate(sel(parse_html(html), url)):
                expected[(table, pid, i)] = (link["href"], link["url"], link["host"])
    got = {(r.source, r.page_id, r.link_no): (r.href, r.url, r.host) for r in links.page_links(spark, base).collect()}
    assert got == expected


def test_breadth_and_daily_bars(spark, base):
    pages = fetch(base, "market_pages", "page_id, fetched_at, status, html")
    tr = TableRows(market.QUOTE_TABLE)
    num = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    breadth, rows = {}, []
    for pid, at, st, html in pages:
        if st >= 400 or html is None:
            continue
        table = tr(parse_html(html), None)
        if table is None:
            continue
        last = {}
        for i, cells in enumerate(table):
            if len(cells) < 7:
                continue
            vals = [c.strip() for c in cells[1:7]]
            vals = [v if k == 1 else v.replace(",", "") for k, v in enumerate(vals)]
            if not all(num.match(v) for v in vals) or "." in vals[5]:
                continue
            last[cells[0]] = float(vals[1])
            rows.append((cells[0], at, pid, i, float(vals[0]), float(vals[2]), float(vals[3])))
        pcs = list(last.values())
        adv, dec, unc = sum(p > 0 for p in pcs), sum(p < 0 for p in pcs), sum(p == 0 for p in pcs)
        breadth[pid] = (adv, dec, unc, adv + dec + unc)
    got = {r.page_id: (r.advancers, r.decliners, r.unchanged, r.total) for r in market.market_breadth(spark, base).collect()}
    assert got == breadth
    import datetime as dt
    bars = {}
    for sym, at, pid, i, ltp, hi, lo in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        day = (at.astimezone(dt.timezone.utc) + dt.timedelta(minutes=345)).date()
        b = bars.setdefault((sym, day), [ltp, ltp, hi, lo, 0])
        b[1] = ltp
        b[2] = max(b[2], hi)
        b[3] = min(b[3], lo)
        b[4] += 1
    got = {(r.symbol, r.local_date): [r.first_ltp, r.last_ltp, r.day_high, r.day_low, r.snapshots]
           for r in market.daily_ohlc_from_snapshots(spark, base).collect()}
    assert got == bars


class _NamesAndCards(HTMLParser):
    """Texts of ``span.company-name`` and hrefs of ``a.company-card`` in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.names, self.hrefs, self.depth, self.text = [], [], 0, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "a" and "company-card" in classes:
            self.hrefs.append(a.get("href"))
        if self.text is not None:
            self.depth += tag == "span"
        elif tag == "span" and "company-name" in classes:
            self.text, self.depth = [], 1

    def handle_endtag(self, tag):
        if self.text is not None and tag == "span":
            self.depth -= 1
            if self.depth == 0:
                self.names.append("".join(self.text))
                self.text = None

    def handle_data(self, data):
        if self.text is not None:
            self.text.append(data)


def test_company_pairs_and_domains(spark, base):
    pages = fetch(base, "directory_pages", "page_id, url, fetched_at, status, html")
    pairs, names_by_link, details = {}, {}, {}
    for pid, url, at, st, html in pages:
        if re.match(r"^https?://[^/]+/companies/[^/?#]+$", url):
            if url not in details or (at, pid) > details[url][0]:
                d = FirstValue(directory.DOMAIN)(parse_html(html), url) if st < 400 and html is not None else None
                details[url] = ((at, pid), d.strip() if d is not None else None, st)
        m = re.match(r"^https?://[^/]+/companies\?(.*)$", url)
        if not m or st >= 400 or html is None:
            continue
        if dict(p.split("=", 1) for p in m.group(1).split("&") if "=" in p).get("industry") is None:
            continue
        parser = _NamesAndCards()
        parser.feed(html)
        parser.close()
        links = [urljoin(url, h) if h is not None else None for h in parser.hrefs]
        for i in range(max(len(parser.names), len(links))):
            pairs[(pid, i)] = (parser.names[i] if i < len(parser.names) else None, links[i] if i < len(links) else None)
    got = {(r.page_id, r.i): (r.name, r.link) for r in directory.company_zip_by_position(spark, base).collect()}
    assert got == pairs
    card = Records(directory.CARD, {"name": (directory.NAME, None), "href": (None, "href")})
    for pid, url, at, st, html in pages:
        m = re.match(r"^https?://[^/]+/companies\?(.*)$", url)
        if not m or st >= 400 or html is None:
            continue
        if dict(p.split("=", 1) for p in m.group(1).split("&") if "=" in p).get("industry") is None:
            continue
        for c in card(parse_html(html), url):
            link = re.sub(r"[?#].*$", "", urljoin(url, c["href"])) if c["href"] is not None else None
            names_by_link.setdefault(link, set()).add(c["name"])
    got = {r.link: (r.names, r.domain, r.detail_status) for r in directory.company_domains_by_url(spark, base).collect()}
    expected = {}
    for link, names in names_by_link.items():
        _, dom, st = details.get(link, (None, None, None))
        expected[link] = (sorted(n for n in names if n is not None), dom, st)
    assert got == expected
