"""Snapshot quote queries against plain-Python versions of the same rules.

Quote rows are read from the stored pages with the standard library HTML
parser, typed with plain regular expressions and then run through each
query's rule by brute force.
"""

import datetime as dt
import math
import re
from collections import defaultdict

import duckdb
import pytest

from quarry.plans import market
from tests.pages import QUOTE_CLASS, table_cells

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
LOCAL = dt.timedelta(hours=5, minutes=45)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def _num(text, pattern, cast, commas=True):
    v = text.strip()
    if commas:
        v = v.replace(",", "")
    return cast(v) if pattern.fullmatch(v) else None


FIELD_RULES = [  # (name, cell, pattern, cast, commas removed)
    ("ltp", 1, DECIMAL, float, True),
    ("percentage_change", 2, DECIMAL, float, False),
    ("high", 3, DECIMAL, float, True),
    ("low", 4, DECIMAL, float, True),
    ("open", 5, DECIMAL, float, True),
    ("quantity", 6, INTEGER, int, True),
]


def all_quote_rows(base, keep=lambda at: True):
    """Every quote row of the usable pages: page_id, row_no, fetched_at (UTC, naive), cells, typed fields, reasons."""
    out = []
    pages = duckdb.sql(f"select page_id, fetched_at, status, html from '{base}/market_pages.parquet'").fetchall()
    for pid, at, status, html in pages:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if status >= 400 or html is None or not keep(at):
            continue
        for i, cells in enumerate(table_cells(html, "class", QUOTE_CLASS) or []):
            row = {"page_id": pid, "row_no": i, "fetched_at": at, "cells": cells}
            if len(cells) < 7:
                row["reasons"] = ["short_row"]
            else:
                row["symbol"] = cells[0]
                row.update({name: _num(cells[k], pat, cast, commas) for name, k, pat, cast, commas in FIELD_RULES})
                row["reasons"] = sorted(f"bad_{name}" for name, *_ in FIELD_RULES if row[name] is None)
            out.append(row)
    return sorted(out, key=lambda r: (r["fetched_at"], r["page_id"], r["row_no"]))


def quote_rows(base, keep=lambda at: True):
    """Valid quote rows in (fetched_at, page_id, row_no) order."""
    return [r for r in all_quote_rows(base, keep) if not r["reasons"]]


def last_per_symbol(rows):
    last = {}
    for r in rows:
        last[r["symbol"]] = r
    return last


def stored_state(base):
    cols = "symbol, ltp, percentage_change, high, low, open, quantity, fetched_at, page_id, row_no, watch"
    out = {}
    for rec in duckdb.sql(f"select {cols} from '{base}/quote_state.parquet'").fetchall():
        r = dict(zip([c.strip() for c in cols.split(",")], rec))
        r["fetched_at"] = r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out[r["symbol"]] = r
    return out


def merged_state(base, rows):
    """The stored quotes merged with the batch: a newer stored row wins, stored-only symbols stay."""
    order = ("fetched_at", "page_id", "row_no")
    state = stored_state(base)
    out = {s: {**r} for s, r in state.items()}
    for sym, r in last_per_symbol(rows).items():
        old = state.get(sym)
        if old is None or tuple(old[k] for k in order) <= tuple(r[k] for k in order):
            out[sym] = {**r, "watch": old["watch"] if old else None}
    return out


STATE_FIELDS = ["ltp", "percentage_change", "high", "low", "open", "quantity", "page_id", "row_no", "watch"]


@pytest.fixture(scope="module")
def rows(base):
    return quote_rows(base)


@pytest.fixture(scope="module")
def listings(base):
    return duckdb.sql(f"select symbol, sector, listed_on from '{base}/listings.parquet'").fetchall()


def test_typed_rows(spark, base, rows):
    got = {(r.page_id, r.row_no): (r.symbol, r.ltp, r.percentage_change, r.high, r.low, r.open, r.quantity)
           for r in market.market_quotes_typed(spark, base).collect()}
    expected = {(r["page_id"], r["row_no"]): (r["symbol"], r["ltp"], r["percentage_change"], r["high"],
                                              r["low"], r["open"], r["quantity"]) for r in rows}
    assert got == expected


def test_range_violations(spark, base, rows):
    expected = {}
    for r in rows:
        problems = []
        if r["ltp"] < r["low"] or r["ltp"] > r["high"]:
            problems.append("ltp_outside")
        if r["open"] < r["low"] or r["open"] > r["high"]:
            problems.append("open_outside")
        if r["low"] > r["high"]:
            problems.append("low_above_high")
        if problems:
            expected[(r["page_id"], r["row_no"])] = (r["symbol"], sorted(problems))
    got = {(r.page_id, r.row_no): (r.symbol, list(r.problems))
           for r in market.quote_range_violations(spark, base).collect()}
    assert got == expected


def test_intraday_moves(spark, base, rows):
    last, expected = {}, {}
    for r in rows:
        prev = last.get(r["symbol"])
        expected[(r["page_id"], r["row_no"])] = (r["symbol"], r["ltp"], prev)
        last[r["symbol"]] = r["ltp"]
    got = {}
    for r in market.intraday_moves(spark, base).collect():
        got[(r.page_id, r.row_no)] = (r.symbol, r.ltp, r.prev_ltp)
        if r.prev_ltp is None:
            assert r.ltp_change is None
        else:
            assert r.ltp_change == pytest.approx(r.ltp - r.prev_ltp)
    assert got == expected


def test_sector_turnover(spark, base, rows, listings):
    last = {}
    for r in rows:
        last[(r["symbol"], (r["fetched_at"] + LOCAL).date())] = r
    sector = {s: sec for s, sec, _ in listings}
    turnover, symbols = defaultdict(float), defaultdict(set)
    for (sym, day), r in last.items():
        if sym in sector:
            turnover[(sector[sym], day)] += r["ltp"] * r["quantity"]
            symbols[(sector[sym], day)].add(sym)
    got = {(r.sector, r.local_date): (r.turnover, r.symbols)
           for r in market.sector_turnover(spark, base).collect()}
    assert set(got) == set(turnover)
    for k, (t, n) in got.items():
        assert t == pytest.approx(turnover[k], rel=1e-9) and n == len(symbols[k])


def test_distinct_symbols_per_day(spark, base, rows):
    exact = defaultdict(set)
    for r in rows:
        exact[(r["fetched_at"] + LOCAL).date()].add(r["symbol"])
    got = {r.local_date: r.approx_symbols for r in market.approx_distinct_symbols_daily(spark, base).collect()}
    assert set(got) == set(exact)
    for day, est in got.items():
        n = len(exact[day])
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_first_quote_per_listed_symbol(spark, base, rows, listings):
    first = {}
    for r in rows:
        first.setdefault(r["symbol"], r)
    expected = {}
    for sym, _, listed_on in listings:
        r = first.get(sym)
        expected[sym] = (listed_on, r["ltp"], r["page_id"], r["row_no"]) if r else (listed_on, None, None, None)
    got = {r.symbol: (r.listed_on, r.ltp, r.page_id, r.row_no)
           for r in market.first_quote_per_symbol(spark, base).collect()}
    assert got == expected


def test_heavy_volume_symbols(spark, base, rows):
    per = defaultdict(int)
    for r in rows:
        per[r["symbol"]] += r["quantity"]
    total = sum(per.values())
    got = {r.symbol: r.approx_quantity for r in market.approx_heavy_volume_symbols(spark, base).collect()}
    for sym, q in per.items():
        if q >= 0.01 * total:
            assert sym in got
        if q < 0.005 * total:
            assert sym not in got
    for sym, est in got.items():
        assert abs(est - per[sym]) <= 0.005 * total


def test_price_quantiles(spark, base, rows):
    values = defaultdict(list)
    for r in rows:
        values[r["symbol"]].append(r["ltp"])
    got = {r.symbol: (r.p50, r.p90) for r in market.approx_price_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for sym, estimates in got.items():
        vals = sorted(values[sym])
        n = len(vals)
        slack = max(1, 0.01 * n)
        for est, q in zip(estimates, (0.5, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_quarantine_covers_every_row_once(spark, base, rows):
    everything = all_quote_rows(base)
    expected = {(r["page_id"], r["row_no"]): (r["cells"], r["reasons"]) for r in everything if r["reasons"]}
    got = {(r.page_id, r.row_no): (list(r.cells), list(r.reasons))
           for r in market.quote_quarantine(spark, base).collect()}
    assert got == expected
    good = {(r["page_id"], r["row_no"]) for r in rows}
    assert not good & set(got) and good | set(got) == {(r["page_id"], r["row_no"]) for r in everything}


def test_live_load_merges_and_reruns_to_the_same_state(spark, base, rows):
    expected = {s: tuple(r[f] for f in STATE_FIELDS) for s, r in merged_state(base, rows).items()}
    runs = []
    for _ in range(2):
        runs.append({r.symbol: tuple(r[f] for f in STATE_FIELDS)
                     for r in market.live_market_current(spark, base).collect()})
    assert runs[0] == expected and runs[1] == expected


def test_scheduled_load_counts_trading_hours_only(spark, base):
    def trading(at):
        local = at + LOCAL
        return local.isoweekday() in (7, 1, 2, 3, 4) and 11 <= local.hour <= 15

    rows = quote_rows(base, keep=trading)
    expected = {s: tuple(r[f] for f in STATE_FIELDS) for s, r in merged_state(base, rows).items()}
    got = {r.symbol: tuple(r[f] for f in STATE_FIELDS) for r in market.scheduled_live_market(spark, base).collect()}
    assert got == expected


def test_change_classes(spark, base, rows):
    order = ("fetched_at", "page_id", "row_no")
    state = stored_state(base)
    expected = {}
    for sym, r in last_per_symbol(rows).items():
        old = state.get(sym)
        expected[sym] = ("update", tuple(old[k] for k in order) > tuple(r[k] for k in order)) if old else ("insert", False)
    got = {r.symbol: (r.change, r.stale) for r in market.quote_change_classes(spark, base).collect()}
    assert got == expected


def test_staged_csv_round_trip(spark, base, rows):
    fields = ["ltp", "percentage_change", "high", "low", "open", "quantity"]
    expected = {s: tuple(r[f] for f in fields) for s, r in last_per_symbol(rows).items()}
    got = {r.symbol: tuple(r[f] for f in fields) for r in market.staged_quotes_csv(spark, base).collect()}
    assert got == expected


def test_page_status_reasons(spark, base):
    expected = {}
    for pid, status, html in duckdb.sql(f"select page_id, status, html from '{base}/market_pages.parquet'").fetchall():
        if status >= 400:
            expected[pid] = "http_error"
        elif html is None:
            expected[pid] = "no_body"
        elif table_cells(html, "class", QUOTE_CLASS) is None:
            expected[pid] = "no_table"
    got = {r.page_id: r.reason for r in market.page_status_check(spark, base).collect()}
    assert got == expected
