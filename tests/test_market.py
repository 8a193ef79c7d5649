"""Snapshot quotes: typing, quarantine, latest row per symbol, merge into stored state."""

import re

from pyspark.sql import functions as F

from quarry.plans import market
from quarry.sources.tables import schema_of
from tests.pages import market_page, pages_df, ts


def good(sym, ltp="1,250.50", pc="-1.25", hi="1,270.00", lo="1,240.00", op="1,266.00", qty="12,400"):
    return [f'<a href="/c/{sym}">{sym}</a>', ltp, pc, hi, lo, op, qty]


def test_typing_and_reasons(spark):
    rows = [
        good("AAA"),
        good("BBB", ltp="-", qty="1,240.0"),           # bad ltp and a fractional quantity
        good("CCC", pc="1,200.5"),                      # commas are not allowed in % change
        good("DDD", pc="1d", hi="NaN", lo=""),          # Java-style and NaN numbers are not plain decimals
        good("EEE", ltp="\xa01,300.0 "),                # no-break space and trailing space are trimmed
        ["FFF", "1", "2"],                              # short row
        good(" GGG ") + ["extra", "cells"],             # symbol kept untouched, extra cells ignored
        good("HHH", qty="16,777,217", pc="+0.50"),
    ]
    pages = pages_df(spark, [(1, ts(4, 6), 200, market_page(rows, decoy=True))])
    typed = {r.row_no: r for r in market.typed_quote_rows(pages).collect()}
    assert typed[0].valid and typed[0].ltp == 1250.5 and typed[0].quantity == 12400
    assert typed[1].reasons == ["bad_ltp", "bad_quantity"]
    assert typed[2].reasons == ["bad_percentage_change"]
    assert typed[3].reasons == ["bad_high", "bad_low", "bad_percentage_change"]
    assert typed[4].valid and typed[4].ltp == 1300.0
    assert typed[5].reasons == ["short_row"]
    assert typed[6].valid and typed[6].symbol == " GGG "
    assert typed[7].valid and typed[7].quantity == 16777217 and typed[7].percentage_change == 0.5
    # Good and rejected rows together cover every row once.
    assert len(typed) == 8
    assert sum(r.valid for r in typed.values()) == 4


def test_page_status_reasons(spark):
    pages = pages_df(spark, [
        (1, ts(4, 6), 200, market_page([good("AAA")])),
        (2, ts(4, 7), 503, "<html>Service Unavailable</html>"),
        (3, ts(4, 8), 200, None),
        (4, ts(4, 9), 200, market_page([], decoy=True, table=False)),
        (5, ts(4, 10), 200, market_page([])),
    ])
    got = {r.page_id: r.reason for r in market.page_status(pages).collect()}
    assert got == {2: "http_error", 3: "no_body", 4: "no_table"}


def test_latest_row_wins_by_fetch_time_not_arrival(spark):
    pages = pages_df(spark, [
        (1, ts(4, 6), 200, market_page([good("AAA", ltp="10"), good("AAA", ltp="11")])),
        (2, ts(4, 8), 200, market_page([good("AAA", ltp="12"), good("BBB", ltp="5")])),
        (3, ts(4, 7), 200, market_page([good("AAA", ltp="99")])),   # late page: fetched earlier
    ])
    latest = {r.symbol: r for r in market.latest_quotes(market.valid_quotes(pages)).collect()}
    assert latest["AAA"].ltp == 12.0 and latest["AAA"].page_id == 2
    assert latest["BBB"].ltp == 5.0


def test_merge_keeps_stored_only_and_newer_stored_rows(spark):
    pages = pages_df(spark, [(10, ts(5, 6), 200, market_page([good("AAA", ltp="20"), good("NEW", ltp="3"),
                                                              good("OLD", ltp="1")]))])
    state = spark.createDataFrame([
        ("AAA", 1.0, None, None, None, None, None, ts(1, 6), 1, 0, "core"),
        ("OLD", 2.0, 0.0, 2.0, 2.0, 2.0, 5, ts(9, 6), 99, 0, ""),      # stored row newer than the batch
        ("KEEP", 7.0, 0.0, 7.0, 7.0, 7.0, 1, ts(1, 6), 1, 1, None),
    ], schema_of("quote_state"))
    merged = {r.symbol: r for r in market.merge_current(state, market.valid_quotes(pages)).collect()}
    assert merged["AAA"].ltp == 20.0 and merged["AAA"].watch == "core" and merged["AAA"].page_id == 10
    assert merged["OLD"].ltp == 2.0 and merged["OLD"].page_id == 99
    assert merged["NEW"].watch is None and merged["KEEP"].ltp == 7.0
    assert len(merged) == 4


def test_trading_hours_edges(spark):
    # Local time is UTC+05:45: 05:15 UTC is 11:00 local, 10:14 UTC is 15:59 local.
    pages = pages_df(spark, [
        (1, ts(4, 5, 14, 59), 200, "x"),   # Sunday 10:59:59 local: out
        (2, ts(4, 5, 15), 200, "x"),       # Sunday 11:00 local: in
        (3, ts(8, 10, 14, 59), 200, "x"),  # Thursday 15:59:59 local: in
        (4, ts(8, 10, 15), 200, "x"),      # Thursday 16:00 local: out
        (5, ts(9, 6), 200, "x"),           # Friday: out
        (6, ts(10, 6), 200, "x"),          # Saturday: out
    ])
    kept = sorted(r.page_id for r in market.trading_hours(pages).collect())
    assert kept == [2, 3]
    assert [r.page_id for r in market.trading_hours(pages, minute=0).collect()] == [2]


def _brute_latest(rows):
    """Reference computation in plain Python over (page_id, fetched_at, status, html)."""
    table_re = re.compile(r'<table class="table table-hover live-trading sortable">(.*?)</table>', re.S)
    num = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    out = {}
    import html as htmllib
    for pid, at, st, body in rows:
        if st >= 400 or body is None:
            continue
        m = table_re.search(body)
        if not m:
            continue
        tbody = m.group(1).split("<tbody>", 1)[1]
        for row_no, tr in enumerate(re.findall(r"<tr>(.*?)</tr>", tbody, re.S)):
            cells = [htmllib.unescape(re.sub(r"<[^>]+>", "", c)) for c in re.findall(r"<td[^>]*>(.*?)</td>", tr, re.S)]
            if len(cells) < 7:
                continue
            vals = []
            for i, c in enumerate(cells[1:7], start=1):
                t = c.strip()
                if i != 2:
                    t = t.replace(",", "")
                ok = num.match(t) and (i != 6 or "." not in t)
                vals.append(float(t) if ok else None)
            if any(v is None for v in vals):
                continue
            key = (at, pid, row_no)
            if cells[0] not in out or key > out[cells[0]][0]:
                out[cells[0]] = (key, vals[0])
    return {s: v for s, (k, v) in out.items()}


def test_latest_matches_brute_force_on_stored_pages(spark, data_dir):
    import duckdb
    base = f"{data_dir}/sf0.01"
    rows = duckdb.sql(f"select page_id, fetched_at, status, html from '{base}/market_pages.parquet'").fetchall()
    expected = _brute_latest(rows)
    got = {r.symbol: r.ltp for r in market.latest_quote_per_symbol(spark, base).collect()}
    assert got == expected
    top = [r.symbol for r in market.top_current_prices(spark, base).collect()]
    assert top == sorted(expected, key=lambda s: (-expected[s], s.encode()))[:10]


def test_breadth_counts_each_symbol_once_per_page(spark):
    pages = pages_df(spark, [
        (1, ts(4, 6), 200, market_page([good("AAA", pc="1"), good("AAA", pc="-1"), good("BBB", pc="0"),
                                        good("CCC", ltp="-")])),
        (2, ts(4, 7), 200, market_page([["x"]])),
    ])
    got = {r.page_id: (r.advancers, r.decliners, r.unchanged, r.total) for r in market.breadth(pages).collect()}
    assert got == {1: (0, 1, 1, 2), 2: (0, 0, 0, 0)}


def test_real_cast_narrows_only_in_table(spark, data_dir):
    out = market.quote_history_real_cast(spark, f"{data_dir}/sf0.001")
    assert dict(out.dtypes)["ltp"] == "float" and dict(out.dtypes)["quantity"] == "float"
    narrowed = spark.createDataFrame([(330.8, 16777217)], "x double, q bigint").select(
        F.col("x").cast("float").alias("x"), F.col("q").cast("float").alias("q")).first()
    assert abs(narrowed.x - 330.799988) < 1e-6 and narrowed.q == 16777216.0


def test_previous_by_key_matches_window_lag_with_a_hot_key(spark):
    from pyspark.sql import Window

    from quarry.operators.tables import previous_by_key

    # One hot key holding most rows, spread over many slices.
    rows = [("HOT", i, float(i)) for i in range(500)] + [(f"K{i % 7}", i, float(-i)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = sorted(tuple(r) for r in previous_by_key(df, ["k"], ["t"], ["v"], partitions=16)
                 .select("k", "t", "v", "prev_v").collect())
    ref = sorted(tuple(r) for r in df.withColumn(
        "prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t"))).collect())
    assert got == ref


def test_history_append_is_idempotent(spark, scratch):
    pages = pages_df(spark, [(1, ts(4, 6), 200, market_page([good("AAA"), good("BBB")])),
                             (2, ts(5, 6), 200, market_page([good("AAA", ltp="3")]))])
    quotes = market.valid_quotes(pages)
    market.append_history(spark, quotes, "history_rerun_test", f"{scratch}/history")
    market.append_history(spark, quotes, "history_rerun_test", f"{scratch}/history")
    stored = spark.table("history_rerun_test")
    assert stored.count() == 3
    assert {r.local_date.isoformat() for r in stored.select("local_date").distinct().collect()} == \
        {"2026-01-04", "2026-01-05"}
