"""Paged price-history queries against plain-Python versions of the same rules.

Pages are read with the standard library HTML parser, chains are walked one
link at a time, and each derived query is recomputed by brute force.
"""

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict
from urllib.parse import urljoin

import duckdb
import pytest

from quarry.plans import history
from tests.pages import pager_next_href, table_cells

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
FIELDS = ["sn", "date", "txns", "high", "low", "close", "volume", "turnover", "previous_close", "change",
          "percent_change"]
FEATURES = ["high", "low", "close", "volume", "percent_change"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _typed(raw):
    out = {}
    for f in FIELDS:
        v = raw[f]
        if f == "date":
            out[f] = _date(v)
        elif f in ("sn", "txns"):
            out[f] = int(v) if v is not None and INTEGER.fullmatch(v) else None
        else:
            out[f] = float(v) if v is not None and DECIMAL.fullmatch(v) else None
    return out


class History:
    """Chains, raw rows and typed rows of the stored history pages, computed in plain Python."""

    def __init__(self, base):
        pages = duckdb.sql(f"select page_id, crawl_id, symbol, url, fetched_at, status, html "
                           f"from '{base}/history_pages.parquet'").fetchall()
        self.crawls = {}
        standing = {}
        for pid, crawl, sym, url, at, status, html in pages:
            self.crawls[crawl] = sym
            ok = status < 400 and html is not None
            if (crawl, url) not in standing or (at, pid) > standing[(crawl, url)][0]:
                href = pager_next_href(html) if ok else None
                standing[(crawl, url)] = ((at, pid), pid, urljoin(url, href) if href is not None else None)
        self.page = {pid: (crawl, sym, at, status, html) for pid, crawl, sym, url, at, status, html in pages}
        self.chains = {}
        for (crawl, url) in standing:
            if "?page=" in url:
                continue
            cur, depth = url, 0
            while (crawl, cur) in standing and (crawl, cur) not in self.chains:
                self.chains[(crawl, cur)] = (depth, standing[(crawl, cur)][1])
                cur, depth = standing[(crawl, cur)][2], depth + 1
        self.raw = []
        for (crawl, _), (depth, pid) in self.chains.items():
            _, sym, at, status, html = self.page[pid]
            if status >= 400 or html is None:
                continue
            for i, cells in enumerate(table_cells(html, "id", "tblPriceHistory") or []):
                tokens = " ".join(cells).split()
                vals = {f: tokens[k] if k < len(tokens) else None for k, f in enumerate(FIELDS)}
                for f in FIELDS[2:]:
                    if vals[f] is not None:
                        vals[f] = vals[f].replace(",", "")
                self.raw.append({"crawl_id": crawl, "symbol": sym, "page_id": pid, "depth": depth,
                                 "row_no": i, "fetched_at": at, **vals})
        self.daily = self._daily()

    def _daily(self):
        best = {}
        for r in self.raw:
            t = _typed(r)
            if any(v is None for v in t.values()):
                continue
            key = (r["symbol"], t["date"])
            order = (r["fetched_at"], r["page_id"], -r["row_no"])
            if key not in best or order > best[key][0]:
                best[key] = (order, tuple(t[f] for f in FEATURES))
        return {k: v for k, (_, v) in best.items()}

    def series(self):
        """Per symbol, its (date, close) pairs in date order."""
        out = defaultdict(list)
        for (sym, day), feats in sorted(self.daily.items()):
            out[sym].append((day, feats[2]))
        return out


@pytest.fixture(scope="module")
def ref(base):
    return History(base)


def test_chains(spark, base, ref):
    got = {(r.crawl_id, r.url): (r.depth, r.page_id) for r in history.pagination_chains(spark, base).collect()}
    assert got == ref.chains


def test_raw_rows(spark, base, ref):
    got = {(r.page_id, r.row_no): (r.crawl_id, r.symbol, r.depth, *[r[f] for f in FIELDS])
           for r in history.price_history_raw(spark, base).collect()}
    expected = {(r["page_id"], r["row_no"]): (r["crawl_id"], r["symbol"], r["depth"], *[r[f] for f in FIELDS])
                for r in ref.raw}
    assert got == expected


def test_features_multiset(spark, base, ref):
    unique = {(r["symbol"], *[r[f] for f in FIELDS]): r for r in ref.raw}
    expected = Counter()
    for r in unique.values():
        t = _typed(r)
        if all(t[f] is not None for f in FIELDS if f != "date"):
            expected[(r["symbol"], t["date"], *[t[f] for f in FEATURES])] += 1
    got = Counter((r.symbol, r.date, *[r[f] for f in FEATURES]) for r in history.price_features(spark, base).collect())
    assert got == expected


def test_daily_close_series(spark, base, ref):
    got = {(r.symbol, r.date): tuple(r[f] for f in FEATURES) for r in history.daily_close_series(spark, base).collect()}
    assert got == ref.daily


def test_moving_windows(spark, base, ref):
    expected = {}
    for sym, pts in ref.series().items():
        ranks = {c: i + 1 for i, c in enumerate(sorted({c for _, c in pts}, reverse=True))}
        for i, (day, close) in enumerate(pts):
            window = [c for _, c in pts[max(0, i - 4):i + 1]]
            expected[(sym, day)] = (close, pts[i - 1][1] if i else None, sum(window) / len(window),
                                    max(c for _, c in pts[:i + 1]), ranks[close])
    got = {(r.symbol, r.date): (r.close, r.prev_close, r.ma5, r.cum_max_close, r.close_rank)
           for r in history.price_moving_windows(spark, base).collect()}
    assert set(got) == set(expected)
    for k, (close, prev, ma5, cum, rank) in got.items():
        e = expected[k]
        assert (close, prev, cum, rank) == (e[0], e[1], e[3], e[4])
        assert ma5 == pytest.approx(e[2], rel=1e-9)


def test_volatility_and_gaps(spark, base, ref):
    vol, gaps = {}, {}
    for sym, pts in ref.series().items():
        rets = [c / p - 1 for (_, p), (_, c) in zip(pts, pts[1:]) if p != 0]
        vol[sym] = (len(rets), statistics.fmean(rets) if rets else None,
                    statistics.stdev(rets) if len(rets) > 1 else None)
        for (d0, _), (d1, _) in zip(pts, pts[1:]):
            if (d1 - d0).days > 7:
                gaps[(sym, d0)] = (d1, (d1 - d0).days)
    got = {r.symbol: (r.n_returns, r.mean_return, r.stddev_return) for r in history.symbol_volatility(spark, base).collect()}
    assert set(got) == set(vol)
    for sym, (n, mean, sd) in got.items():
        en, emean, esd = vol[sym]
        assert n == en
        for a, b in ((mean, emean), (sd, esd)):
            assert (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))
    got_gaps = {(r.symbol, r.gap_start): (r.gap_end, r.gap_days) for r in history.history_gaps(spark, base).collect()}
    assert got_gaps == gaps


def test_buckets_and_crawl_counts(spark, base, ref):
    rows, syms = Counter(), defaultdict(set)
    for (sym, _), feats in ref.daily.items():
        close = feats[2]
        lower = max((b for b in history.PRICE_BOUNDARIES if close >= b), default=None)
        if lower is not None:
            rows[lower] += 1
            syms[lower].add(sym)
    got = {r.lower: (r.rows, r.symbols) for r in history.price_buckets(spark, base).collect()}
    assert got == {k: (rows[k], len(syms[k])) for k in rows}
    reached, raw, complete = Counter(), Counter(), Counter()
    for (crawl, _) in ref.chains:
        reached[crawl] += 1
    for r in ref.raw:
        raw[r["crawl_id"]] += 1
        t = _typed(r)
        complete[r["crawl_id"]] += all(t[f] is not None for f in FIELDS if f != "date")
    got = {r.crawl_id: (r.symbol, r.pages_reached, r.raw_rows, r.complete_rows)
           for r in history.crawl_row_counts(spark, base).collect()}
    assert got == {c: (s, reached[c], raw[c], complete[c]) for c, s in ref.crawls.items()}


def _kept(ref):
    """Rows price_features keeps, each with its first source position among raw rows."""
    ordered = sorted(ref.raw, key=lambda r: (r["crawl_id"], r["depth"], r["row_no"]))
    first = {}
    for i, r in enumerate(ordered):
        first.setdefault((r["symbol"], *[r[f] for f in FIELDS]), (i, r))
    out = []
    for i, r in sorted(first.values(), key=lambda x: x[0]):
        t = _typed(r)
        if all(t[f] is not None for f in FIELDS if f != "date"):
            out.append((r["symbol"], t["date"], *[t[f] for f in FEATURES]))
    return out


def test_head_and_since(spark, base, ref):
    kept = _kept(ref)
    got = sorted((r.pos, r.symbol, r.date, *[r[f] for f in FEATURES]) for r in history.history_head(spark, base).collect())
    assert got == [(i + 1, *row) for i, row in enumerate(kept[:5])]
    since = Counter(row for row in kept if row[1] is not None and row[1] >= dt.date(2010, 1, 1))
    got = Counter((r.symbol, r.date, *[r[f] for f in FEATURES]) for r in history.price_history_since(spark, base).collect())
    assert got == since


def test_duplicates_and_null_report(spark, base, ref):
    texts = Counter((r["symbol"], " ".join(r[f] if r[f] is not None else "" for f in FIELDS)) for r in ref.raw)
    got = {(r.symbol, r.row_text): r.occurrences for r in history.history_duplicate_rows(spark, base).collect()}
    assert got == {k: n for k, n in texts.items() if n >= 2}
    nulls = Counter()
    for r in ref.raw:
        for f, v in _typed(r).items():
            nulls[f] += v is None
    got = {r.field: (r.null_count, r.any_null, r.rows) for r in history.history_null_report(spark, base).collect()}
    assert got == {f: (nulls[f], nulls[f] > 0, len(ref.raw)) for f in FIELDS}


def test_symbol_history_lookup(spark, base, ref):
    series = ref.series()
    listings = duckdb.sql(f"select symbol, company_name from '{base}/listings.parquet'").fetchall()
    expected = {s: (name, series.get(s, [])) for s, name in listings}
    got = {r.symbol: (r.company_name, [(h.date, h.close) for h in r.history]) for r in
           history.symbol_history_lookup(spark, base).collect()}
    assert got == expected
    assert all(r.days == len(r.history) for r in history.symbol_history_lookup(spark, base).collect())


def test_listing_coverage_and_reconcile(spark, base, ref):
    from quarry.plans import coverage
    from tests.test_market_reference import LOCAL, quote_rows

    quotes = quote_rows(base)
    quote_n = Counter(r["symbol"] for r in quotes)
    days = Counter(sym for sym, _ in ref.daily)
    listed = {s for (s,) in duckdb.sql(f"select symbol from '{base}/listings.parquet'").fetchall()}
    expected = {s: (s in listed, s in quote_n, s in days, quote_n[s], days[s]) for s in listed | set(quote_n)}
    got = {r.symbol: (r.listed, r.quoted, r.has_history, r.quote_rows, r.history_days)
           for r in coverage.listing_coverage(spark, base).collect()}
    assert got == expected
    last = {}
    for r in quotes:
        last[(r["symbol"], (r["fetched_at"] + LOCAL).date())] = r["ltp"]
    expected = {}
    for (sym, day), feats in ref.daily.items():
        if (sym, day) in last:
            close, ltp = feats[2], last[(sym, day)]
            expected[(sym, day)] = (close, ltp, ltp - close, 100 * (ltp - close) / close if close != 0 else None)
    got = {(r.symbol, r.date): (r.close, r.last_ltp, r.diff, r.diff_pct)
           for r in coverage.history_vs_live_reconcile(spark, base).collect()}
    assert set(got) == set(expected)
    for k, (close, ltp, diff, pct) in got.items():
        e = expected[k]
        assert (close, ltp) == e[:2] and diff == pytest.approx(e[2])
        assert (pct is None and e[3] is None) or pct == pytest.approx(e[3])
