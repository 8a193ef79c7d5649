"""Small page builders shared by the tests (markup invented for the tests)."""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

QUOTE_CLASS = "table table-hover live-trading sortable"
UTC = dt.timezone.utc


def market_page(rows, decoy=False, table=True, extra=""):
    """A snapshot page whose quote table has ``rows`` (lists of cell html)."""
    body = []
    if decoy:
        body.append('<table class="table table-hover live-trading"><tbody>'
                    '<tr><td>IDX</td><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td></tr>'
                    '</tbody></table>')
    if table:
        trs = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
        body.append(f'<table class="{QUOTE_CLASS}"><thead><tr><th>Symbol</th></tr></thead>'
                    f'<tbody>{trs}</tbody></table>')
    return f"<html><body><p>As of <b>now{extra}{''.join(body)}</body></html>"


def ts(day, hour, minute=0, second=0):
    return dt.datetime(2026, 1, day, hour, minute, second, tzinfo=UTC)


PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, status int, html string"


def pages_df(spark, rows):
    """rows: (page_id, fetched_at, status, html)."""
    data = [(pid, f"https://m.test/live/main?ts={pid}", at, st, html) for pid, at, st, html in rows]
    return spark.createDataFrame(data, PAGE_SCHEMA)


class _TableCells(HTMLParser):
    """Body-row cell texts of the first table whose ``attr`` equals ``value``, by the standard library parser."""

    def __init__(self, attr, value):
        super().__init__(convert_charrefs=True)
        self.attr, self.value = attr, value
        self.rows, self.depth, self.done = None, 0, False
        self.in_body = self.cell = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth == 0 and dict(attrs).get(self.attr) == self.value:
                self.rows, self.depth = [], 1
            elif self.depth:
                self.depth += 1
        elif self.depth and tag == "tbody":
            self.in_body = True
        elif self.depth and self.in_body and tag == "tr":
            self.rows.append([])
        elif self.depth and self.in_body and tag == "td" and self.rows:
            self.cell = []

    def handle_endtag(self, tag):
        if not self.depth or self.done:
            return
        if tag == "td" and self.cell is not None:
            self.rows[-1].append("".join(self.cell))
            self.cell = None
        elif tag == "tbody":
            self.in_body = False
        elif tag == "table":
            self.depth -= 1
            self.done = self.depth == 0

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)


def table_cells(html, attr, value):
    """Rows (lists of untrimmed cell texts) of the first matching table; None without one."""
    parser = _TableCells(attr, value)
    parser.feed(html)
    parser.close()
    return parser.rows


class _FirstHref(HTMLParser):
    """``href`` of the first ``a`` inside an ``li`` with class ``next`` inside ``div#divPricePager``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pager = self.li = 0
        self.found, self.href = False, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if self.found:
            return
        if tag == "div" and (self.pager or a.get("id") == "divPricePager"):
            self.pager += 1
        elif self.pager and tag == "li" and (self.li or "next" in (a.get("class") or "").split()):
            self.li += 1
        elif self.li and tag == "a":
            self.found, self.href = True, a.get("href")

    def handle_endtag(self, tag):
        if tag == "div" and self.pager:
            self.pager -= 1
        elif tag == "li" and self.li:
            self.li -= 1


def pager_next_href(html):
    """The raw next-page href of a history page (None when absent)."""
    parser = _FirstHref()
    parser.feed(html)
    parser.close()
    return parser.href
