"""Jobs derived from quotes, series, requests and logs, against plain Python."""

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest

from quarry.plans import coverage, directory, documents, history, indicators, market, runlog
from quarry.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_quote_periods_equal_a_walk(spark, base):
    quotes = market.valid_quotes(read_table(spark, base, "market_pages")).collect()
    want = []
    for _, rows in groupby(sorted(quotes, key=lambda r: (r.symbol, r.fetched_at, r.page_id, r.row_no)), key=lambda r: r.symbol):
        periods = [list(p) for _, p in groupby(rows, key=lambda r: tuple(r)[:7])]
        for p, after in zip(periods, [*periods[1:], None]):
            want.append((*tuple(p[0])[:7], p[0].fetched_at, after and after[0].fetched_at, len(p), p[0].page_id, p[0].row_no))
    got = [tuple(r) for r in market.quote_change_periods(spark, base).collect()]
    assert sorted(got, key=lambda r: r[-2:]) == sorted(want, key=lambda r: r[-2:]) and want


def test_indicators_equal_a_walk(spark):
    closes = {"A": [100 + (i * 37 % 11) - i % 3 for i in range(40)], "FLAT": [5.0] * 20, "ONE": [7.0]}
    day = dt.date(2024, 1, 1)
    rows = [(s, day + dt.timedelta(2 * i), float(c)) for s, cs in closes.items() for i, c in enumerate(cs)]
    want = {}
    for s, cs in closes.items():
        fast = slow = cs[0]
        ups, downs = [], []
        for i, c in enumerate(cs):
            fast, slow = fast + 2 / 13 * (c - fast), slow + 2 / 27 * (c - slow)
            if i:
                ups.append(max(0, c - cs[i - 1]))
                downs.append(max(0, cs[i - 1] - c))
            if i == 14:
                g, l = sum(ups) / 14, sum(downs) / 14
            elif i > 14:
                g, l = (13 * g + ups[-1]) / 14, (13 * l + downs[-1]) / 14
            want[s, day + dt.timedelta(2 * i)] = (fast, slow, 100 * g / (g + l) if i >= 14 and g + l else None)
    got = {(r.symbol, r.date): (r.ema_12, r.ema_26, r.rsi_14) for r in indicators.indicators(spark.createDataFrame(rows[::-1], "symbol string, date date, close double")).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def test_factsheets_equal_a_walk(spark, base):
    series = defaultdict(list)
    for r in history.daily_series(spark, base).collect():
        series[r.symbol].append(r)
    latest = {r.symbol: r for r in market.latest_quote_per_symbol(spark, base).collect()}
    found = coverage.listing_factsheet(spark, base).collect()
    assert len(found) == read_table(spark, base, "listings").count()
    for r in found:
        assert r.ltp == (latest[r.symbol].ltp if r.symbol in latest else None)
        days = sorted(series[r.symbol], key=lambda d: d.date)
        if not days:
            assert r.last_date is r.last_close is r.year_return is None
            continue
        year = [d for d in days if d.date > days[-1].date - dt.timedelta(365)]
        assert (r.last_date, r.last_close, r.year_high, r.year_low) == (days[-1].date, days[-1].close, max(d.high for d in year), min(d.low for d in year))
        assert r.avg_volume == pytest.approx(sum(d.volume for d in year) / len(year))
        assert r.year_return == pytest.approx(days[-1].close / year[0].close - 1)


def test_companies_merge_by_domain(spark):
    entries = spark.createDataFrame([("u1", " Acme ", "Fintech"), ("u1", "Acme", "Banking"), ("u2", "Acme Labs", "Crypto"), ("u3", "Gone", "Crypto"), ("u4", "Odd", "Crypto")],
                                    "link string, name string, facet string")
    details = spark.createDataFrame([("u1", "ACME.example"), ("u2", "https://acme.example/?a=b://c"), ("u3", None), ("u4", "http://")], "link string, domain string")
    assert [tuple(r) for r in directory.merge_by_domain(entries, details).collect()] == [
        ("acme.example", 2, ["u1", "u2"], ["Acme", "Acme Labs"], ["Banking", "Crypto", "Fintech"])]


def test_insert_report(spark, base):
    at = [dt.datetime(2024, 1, 1, h) for h in range(5)]
    rows = [(1, "notes", '[{"_id": "a"}, {"x": 1}, {"_id": "a"}]', True, at[0]), (1, "notes", '[{"_id": "a"}]', True, at[4]),
            (2, "notes", '{"_id": "a"}', False, at[1]), (3, "notes", "[]", True, at[2]), (4, "notes", "{'x': 1}", False, at[3])]
    got = {r.request_id: r for r in documents.insert_report(spark.createDataFrame(rows, "request_id long, collection string, body string, many boolean, sent_at timestamp")).collect()}
    assert {i: (r.accepted, r.inserted, r.repeated_ids) for i, r in got.items()} == {1: (True, 2, ["a"]), 2: (True, 0, ["a"]), 3: (True, 0, []), 4: (False, 0, [])}
    assert got[1].inserted_ids[0] == "a" and len(got[1].inserted_ids) == 2
    requests = read_table(spark, base, "doc_requests")
    reported = [i for r in documents.insert_report(requests).collect() for i in r.inserted_ids]
    assert sorted(reported) == sorted(r._id for r in documents.accepted_documents(requests).select("_id").collect())


def test_missed_slots_equal_a_walk(spark, base):
    runs = [r for r in runlog.run_log_audit(spark, base).collect() if r.file.endswith("/airflow/log.txt")]
    by_file = defaultdict(set)
    for r in runs:
        # these logs write market time
        by_file[r.file].add(r.ran_at_local)
    want = set()
    for file, times in by_file.items():
        day = min(times).date()
        while day <= max(times).date():
            for hour in range(11, 16):
                slot = dt.datetime.combine(day, dt.time(hour, 5))
                if day.isoweekday() in (7, 1, 2, 3, 4) and min(times) < slot < max(times) and not any(slot <= t < slot + dt.timedelta(hours=1) for t in times):
                    want.add((file, slot, max(t for t in times if t < slot)))
            day += dt.timedelta(1)
    assert {tuple(r) for r in runlog.missed_scheduled_runs(spark, base).collect()} == want and want
