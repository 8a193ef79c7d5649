"""Paged price history: chains per crawl, raw tokens, typing, dedupe and the daily series."""

import datetime as dt

import duckdb

from quarry.plans import history
from tests.pages import table_cells, ts

HIST_SCHEMA = "page_id bigint, crawl_id bigint, symbol string, url string, fetched_at timestamp, status int, html string"
BASE = "https://p.test/company/AAA/history"


def page(rows, next_href=None):
    trs = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    link = f'<a href="{next_href}">&raquo;</a>' if next_href is not None else "<a>&raquo;</a>"
    return (f'<html><body><table id="tblPriceHistory"><thead><tr><th>S.N.</th></tr></thead><tbody>{trs}</tbody>'
            f'</table><div id="divPricePager"><ul><li class="prev"><a href="{BASE}">&laquo;</a></li>'
            f'<li class="next">{link}</li></ul></div></body></html>')


def row(sn, date, txns="1,204", close="605.00", pc="0.83"):
    return [sn, date, txns, "612.00", "598.50", close, "48,310", "29,227,550.00", "600.00", "5.00", pc]


def frame(spark, rows):
    return spark.createDataFrame(rows, HIST_SCHEMA)


def test_chain_rows_typing_and_cleaning(spark):
    pages = frame(spark, [
        (1, 7, "AAA", BASE, ts(3, 6), 200, page([row("1", "2026-01-02"), row("2", "2026-01-01")], "?page=2")),
        (2, 7, "AAA", BASE + "?page=2", ts(3, 6, 1), 200,
         page([row("3", "2025-12-31"), row("3", "2025-12-31"),        # repeated row
               row("4", "2025-12-30", txns=""),                     # empty cell shifts tokens
               row("5", "2025/12/29"),                              # other date layout: null date
               row("6", "2025-12-28", pc="-")], "?page=2")),        # self link ends the chain
        (3, 7, "AAA", BASE + "?page=3", ts(3, 6, 2), 200, page([row("9", "2025-12-01")])),   # not linked
        (4, 7, "AAA", BASE + "?page=2", ts(3, 5), 200, page([], "?page=3")),                 # older copy
        (5, 8, "AAA", BASE, ts(4, 6), 404, "<html>not found</html>"),
    ])
    parsed = history.parse_history_pages(pages)
    chains = {(r.crawl_id, r.url): (r.depth, r.page_id) for r in history.crawl_chains(parsed).collect()}
    assert chains == {(7, BASE): (0, 1), (7, BASE + "?page=2"): (1, 2), (8, BASE): (0, 5)}
    raw = history.raw_rows(parsed, history.crawl_chains(parsed))
    got = {(r.page_id, r.row_no): r for r in raw.collect()}
    assert len(got) == 7
    shifted = got[(2, 2)]
    assert shifted.txns == "612.00" and shifted.percent_change is None      # fields moved left
    assert got[(1, 0)].txns == "1204" and got[(1, 0)].sn == "1"
    feats = history.clean_features(raw).collect()
    # Row 3 twice -> once; shifted row, '-' change and null date: the first two dropped, null date kept.
    dates = sorted((r.date for r in feats), key=lambda d: (d is None, d))
    assert dates == [dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 1, 2), None]
    assert len(history.clean_features(raw, dedupe=False).collect()) == 5
    assert history.clean_features(raw, keep_date=False).columns == ["symbol", *history.FEATURES]
    series = history.close_series(raw).collect()
    assert sorted(r.date for r in series) == [dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    report = {r.field: r.null_count for r in history.null_report_of(raw).collect()}
    # The shifted row has a fractional txns and no % change; the "-" row has no % change.
    assert report["date"] == 1 and report["percent_change"] == 2 and report["txns"] == 1 and report["change"] == 0


def test_latest_fetched_page_wins_in_daily_series(spark):
    pages = frame(spark, [
        (1, 1, "AAA", BASE, ts(3, 6), 200, page([row("1", "2026-01-02", close="10.00")])),
        (2, 2, "AAA", BASE, ts(5, 6), 200, page([row("1", "2026-01-02", close="11.00"),
                                                 row("2", "2026-01-02", close="12.00")])),
    ])
    parsed = history.parse_history_pages(pages)
    raw = history.raw_rows(parsed, history.crawl_chains(parsed))
    (only,) = history.close_series(raw).collect()
    assert only.close == 11.0


def test_refetch_changes(spark):
    pages = frame(spark, [
        (1, 1, "AAA", BASE, ts(3, 6), 200, page([row("1", "2026-01-02")])),
        (2, 1, "AAA", BASE, ts(3, 7), 200, page([row("1", "2026-01-03")])),      # rows moved on
        (3, 1, "AAA", BASE + "?page=2", ts(3, 6), 200, page([row("2", "2026-01-01")])),
        (4, 1, "AAA", BASE + "?page=2", ts(3, 8), 200, page([row("2", "2026-01-01")])),
        (5, 1, "AAA", BASE + "?page=2", ts(3, 9), 502, "bad gateway"),
    ])
    got = {r.url: (r.copies, r.usable_copies, r.changed)
           for r in history.refetch_changes(history.parse_history_pages(pages)).collect()}
    assert got == {BASE: (2, 2, True), BASE + "?page=2": (3, 2, False)}


def test_page_table_cells_match_standard_parser(spark, data_dir):
    for name in ["sf0.01", "odd"]:
        base = f"{data_dir}/{name}"
        expected = {}
        for pid, status, html in duckdb.sql(
                f"select page_id, status, html from '{base}/history_pages.parquet'").fetchall():
            if status >= 400 or html is None:
                continue
            for i, cells in enumerate(table_cells(html, "id", "tblPriceHistory") or []):
                expected[(pid, i)] = cells
        got = {(r.page_id, r.row_no): r.cells for r in history.page_table_cells(spark, base).collect()}
        assert got == expected, name
