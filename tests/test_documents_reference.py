"""Document queries over the stored requests against Python's json module."""

import json

import duckdb
import pytest

from quarry.plans import documents


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def accepted(base):
    rows = duckdb.sql(f"select request_id, collection, body, many, sent_at from '{base}/doc_requests.parquet'").fetchall()
    first = {}
    for rid, coll, body, many, at in rows:
        if rid not in first or at < first[rid][3]:
            first[rid] = (coll, body, many, at)
    docs = []
    seen_ids = set()
    ordered = []
    for rid, (coll, body, many, at) in first.items():
        try:
            v = json.loads(body.strip())
        except ValueError:
            continue
        if many:
            if not isinstance(v, list) or not all(isinstance(x, dict) for x in v):
                continue
            items = v
        else:
            if not isinstance(v, dict):
                continue
            items = [v]
        for pos, d in enumerate(items):
            ordered.append((at, rid, pos, coll, d))
    for at, rid, pos, coll, d in sorted(ordered, key=lambda x: (x[0], x[1], x[2])):
        sid = d.get("_id") if isinstance(d.get("_id"), str) else None
        if sid is not None:
            if (coll, sid) in seen_ids:
                continue
            seen_ids.add((coll, sid))
        docs.append((rid, pos, coll, {k: x for k, x in d.items() if k != "_id"}))
    return docs


def test_find_and_compare_filter(spark, base):
    docs = accepted(base)
    exp_find = {(r, p): float(d["rank"]) for r, p, c, d in docs
                if c == "movies" and number(d.get("rank")) and d["rank"] > 1}
    got = {(r.request_id, r.position): r.rank for r in documents.document_find(spark, base).collect()}
    assert got == exp_find
    exp = {}
    for r, p, c, d in docs:
        if c != "live_market" or not number(d.get("LTP")) or d["LTP"] < 100:
            continue
        q = d.get("Quantity", "__missing__")
        if number(q) and q in (10, 20):
            continue
        state = "missing" if q == "__missing__" else "null" if q is None else "value"
        sym = d.get("Symbol") if isinstance(d.get("Symbol"), str) else None
        exp[(r, p)] = (sym, float(d["LTP"]), state)
    got = {(r.request_id, r.position): (r.Symbol, r.LTP, r.quantity_state)
           for r in documents.document_compare_filter(spark, base).collect()}
    assert got == exp


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def test_field_tests_and_schema_profile(spark, base):
    docs = accepted(base)
    exp = {}
    for r, p, c, d in docs:
        if c != "movies":
            continue
        k = "missing" if "rating" not in d else kind(d["rating"])
        k = k if k in ("missing", "null", "string", "number") else "other"
        wins = d.get("meta", {}).get("awards", {}).get("wins") if isinstance(d.get("meta"), dict) and \
            isinstance(d["meta"].get("awards"), dict) else None
        wins = wins if isinstance(wins, int) and not isinstance(wins, bool) else None
        exp[(r, p)] = (k, float(d["rating"]) if k == "number" else None, wins, "tags" in d)
    got = {(r.request_id, r.position): (r.rating_kind, r.rating_number, r.wins, r.has_tags)
           for r in documents.document_field_tests(spark, base).collect()}
    assert got == exp
    prof = {}
    for r, p, c, d in docs:
        for f, v in d.items():
            prof[(c, f, kind(v))] = prof.get((c, f, kind(v)), 0) + 1
    got = {(r.collection, r.field, r.json_type): r.documents
           for r in documents.document_schema_profile(spark, base).collect()}
    assert got == prof


def integer(v):
    return isinstance(v, int) and not isinstance(v, bool)


def path(d, *keys):
    for k in keys:
        if not isinstance(d, dict) or k not in d:
            return None
        d = d[k]
    return d


def test_unwind_and_flatten(spark, base):
    movies = [(rid, pos, d) for rid, pos, coll, d in accepted(base) if coll == "movies"]
    expected = {}
    for rid, pos, d in movies:
        if isinstance(d.get("tags"), list):
            for i, t in enumerate(d["tags"]):
                expected[(rid, pos, i)] = t if isinstance(t, str) else None
    got = {(r.request_id, r.position, r.tag_index): r.tag for r in documents.document_unwind(spark, base).collect()}
    assert got == expected

    def typed(v, test):
        return v if test(v) else None

    def is_str(v):
        return isinstance(v, str)

    expected = {(rid, pos): (typed(d.get("name"), is_str), typed(d.get("release_year"), integer),
                             typed(path(d, "meta", "lang"), is_str), typed(path(d, "meta", "awards", "wins"), integer),
                             typed(path(d, "meta", "awards", "noms"), integer))
                for rid, pos, d in movies}
    got = {(r.request_id, r.position): (r.name, r.year, r.lang, r.wins, r.noms)
           for r in documents.document_flatten(spark, base).collect()}
    assert got == expected


def test_collection_stats(spark, base):
    rows = duckdb.sql(f"select request_id, collection, sent_at from '{base}/doc_requests.parquet'").fetchall()
    first, sends = {}, {}
    for rid, coll, at in rows:
        if rid not in first or at < first[rid][1]:
            first[rid] = (coll, at)
        sends.setdefault(rid, set()).add(at)
    docs = accepted(base)
    stats = {}
    for rid, (coll, _) in first.items():
        s = stats.setdefault(coll, [0, 0, 0, 0, 0])
        s[0] += 1
        s[1] += _valid_request(base, rid)
        s[4] += len(sends[rid]) >= 2
    for rid, pos, coll, d in docs:
        stats[coll][2] += 1
    for s in stats.values():
        s[3] = s[0] - s[1]
    got = {r.collection: [r.requests, r.accepted, r.documents, r.rejected, r.retried]
           for r in documents.doc_collection_stats(spark, base).collect()}
    assert got == stats


def _valid_request(base, rid):
    """Whether the earliest copy of a request is strict JSON of the shape its ``many`` flag asks for."""
    body, many = duckdb.sql(f"select body, many from '{base}/doc_requests.parquet' where request_id = {rid} "
                            f"order by sent_at limit 1").fetchall()[0]
    try:
        v = json.loads(body.strip())
    except ValueError:
        return False
    if many:
        return isinstance(v, list) and all(isinstance(x, dict) for x in v)
    return isinstance(v, dict)


def test_portfolio_valuation(spark, base):
    from quarry.plans import market

    prices = {r.symbol: r.ltp for r in market.latest_quote_per_symbol(spark, base).collect()}
    expected = {}
    for rid, pos, coll, d in accepted(base):
        if coll != "portfolios":
            continue
        items = d.get("positions") if isinstance(d.get("positions"), list) else []
        valid = [p for p in items if isinstance(p, dict) and isinstance(p.get("Symbol"), str)
                 and number(p.get("qty")) and number(p.get("cost"))]
        priced = [p for p in valid if prices.get(p["Symbol"]) is not None]
        expected[(rid, pos)] = (len(valid), sum(p["qty"] * p["cost"] for p in valid),
                                sum(p["qty"] * prices[p["Symbol"]] for p in priced), len(valid) - len(priced))
    got = {(r.request_id, r.position): (r.positions, r.cost_basis, r.market_value, r.unpriced)
           for r in documents.portfolio_valuation(spark, base).collect()}
    assert set(got) == set(expected)
    for k, (n, cost, value, unpriced) in got.items():
        en, ecost, evalue, eun = expected[k]
        assert (n, unpriced) == (en, eun)
        assert cost == pytest.approx(ecost, rel=1e-9, abs=1e-9) and value == pytest.approx(evalue, rel=1e-9, abs=1e-9)


def test_watchlist_quotes(spark, base):
    from quarry.plans import market

    prices = {r.symbol: r.ltp for r in market.latest_quote_per_symbol(spark, base).collect()}
    expected = {}
    for rid, pos, coll, d in accepted(base):
        if coll != "watchlists":
            continue
        syms = d.get("symbols") if isinstance(d.get("symbols"), list) else []
        user = d.get("user") if isinstance(d.get("user"), str) else None
        expected[(rid, pos)] = (user, [(s, prices.get(s)) for s in syms if isinstance(s, str)])
    got = {(r.request_id, r.position): (r.user, [(q.symbol, q.ltp) for q in r.quotes])
           for r in documents.watchlist_quotes(spark, base).collect()}
    assert got == expected


def test_union_collections(spark, base):
    expected = {}
    for rid, pos, coll, d in accepted(base):
        if coll not in ("live_market", "alerts"):
            continue
        sym = d.get("Symbol") if isinstance(d.get("Symbol"), str) else None
        ltp = float(d["LTP"]) if coll == "live_market" and number(d.get("LTP")) else None
        above = float(d["above"]) if coll == "alerts" and number(d.get("above")) else None
        expected[(rid, pos)] = (coll, sym, ltp, above)
    got = {(r.request_id, r.position): (r.collection, r.Symbol, r.LTP, r.above)
           for r in documents.document_union_collections(spark, base).collect()}
    assert got == expected
