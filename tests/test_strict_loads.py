"""Loads that take everything or nothing, keys that are enforced, and pipelines given by the caller."""

import json
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import query as Q
from quarry.plans import documents, ledger, market, runlog
from quarry.sources.tables import read_table


def real(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def test_one_bad_value_keeps_a_whole_page_out(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    pages = defaultdict(list)
    for r in market.typed_quote_rows(read_table(spark, base, "market_pages")).collect():
        pages[r.page_id].append(r)
    whole = [rows for rows in pages.values() if all(r.valid for r in rows)]
    assert 0 < len(whole) < len(pages)  # some pages hold bad values, some don't
    want = sorted((r.symbol, *(real(r[c]) for c in market.QUOTE_FIELDS[1:])) for rows in whole for r in rows)
    got = market.strict_market_table_load(spark, base)
    assert {t for _, t in got.dtypes[1:]} == {"float"}
    assert sorted(map(tuple, got.collect())) == want


def test_backfill_adds_logged_runs_and_keeps_the_key(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    known = {tuple(r) for r in ledger.apply_ops(read_table(spark, base, "ledger_ops")).collect()}
    logged = {(r.dt, r.dag_id) for r in runlog.run_ledger_from_log(spark, base).collect()}
    got = runlog.run_ledger_backfill(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted((*k, k not in known) for k in known | logged)
    again = runlog.backfill(got.select(*ledger.KEY), runlog.run_ledger_from_log(spark, base))
    assert again.where("backfilled").isEmpty()
    for bad in ("date'2024-01-01', null", "date'2024-01-01', 'twice'"):
        rows = spark.sql(f"select {bad} union all select {bad}").toDF("dt", "dag_id")
        with pytest.raises(Exception, match="primary key violated"):
            runlog.backfill(got.select(*ledger.KEY), rows).collect()


def stored(spark, base):
    docs = documents._docs(spark, base).select("collection", F.to_json("doc").alias("doc"))
    return [(r.collection, json.loads(r.doc)) for r in docs.collect()]


def number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def test_symbol_interest_equals_counting_in_python(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    watchers, holders, held, alerts, symbols = defaultdict(set), defaultdict(set), defaultdict(float), defaultdict(int), set()
    for collection, doc in stored(spark, base):
        if collection == "watchlists" and isinstance(doc.get("symbols"), list):
            for s in (s for s in doc["symbols"] if isinstance(s, str)):
                symbols.add(s)
                watchers[s] |= {doc["user"]} if isinstance(doc.get("user"), str) else set()
        if collection == "portfolios" and isinstance(doc.get("positions"), list):
            for p in doc["positions"]:
                if isinstance(p, dict) and isinstance(p.get("Symbol"), str) and number(p.get("qty")) and number(p.get("cost")):
                    symbols.add(p["Symbol"])
                    holders[p["Symbol"]] |= {doc["owner"]} if isinstance(doc.get("owner"), str) else set()
                    held[p["Symbol"]] += p["qty"]
        if collection == "alerts" and isinstance(doc.get("Symbol"), str):
            symbols.add(doc["Symbol"])
            alerts[doc["Symbol"]] += 1
    got = {r.symbol: tuple(r)[1:] for r in documents.symbol_interest(spark, base).collect()}
    assert got == {s: (len(watchers[s]), len(holders[s]), pytest.approx(held[s]), alerts[s]) for s in symbols}


def test_a_pipeline_takes_the_callers_collection_and_stages(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    movies = [d for c, d in stored(spark, base) if c == "movies" and number(d.get("rank")) and d["rank"] > 1]
    tags = defaultdict(list)
    for d in movies:
        for t in d["tags"] if isinstance(d.get("tags"), list) else []:
            if isinstance(t, str):
                tags[t].append(d)
    want = sorted(((-len(ds), t, min(d["rank"] for d in ds)) for t, ds in tags.items()))
    assert [(-r.documents, r.tag, r.best_rank) for r in documents.document_aggregate(spark, base).collect()] == want
    users = documents.document_aggregate(spark, base, "watchlists", [lambda df: Q.group(df, [Q.field("doc", "user", "string").alias("user")], n=F.count("*"))])
    assert sum(r.n for r in users.collect()) == sum(c == "watchlists" for c, _ in stored(spark, base))


def test_whole_numbers_written_with_a_fraction(spark):
    doc = spark.sql("""select parse_json('{"a": 3, "b": 3.0, "c": 3.5, "d": "3"}') as doc""")
    row = doc.select(*(Q.field("doc", k, "integer").alias(k) for k in "abcd")).first()
    assert tuple(row) == (3, 3, None, None)
