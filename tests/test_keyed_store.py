"""A table merged bucket by bucket equals one merged whole."""

import glob
import random

import pytest

from quarry.operators import tables
from quarry.operators.keyed_store import merge_keyed, read_keyed
from quarry.plans import market


def test_batches_rewrite_only_what_they_touch(spark, scratch):
    path, schema = f"{scratch}/table", "k string, v int, at int, note string"
    draw = random.Random(2)
    whole = spark.createDataFrame([(f"k{i}", i, 5, "old" if i % 2 else None) for i in range(200)] + [(None, 0, 5, "null key")], schema)
    assert merge_keyed(whole, path, ["k"], ["at"], buckets=16) == list(range(16))
    files = lambda: set(glob.glob(f"{path}/data/*/*/*.parquet"))
    for step in range(3):
        before = files()
        ids = draw.sample(range(220), 4)
        batch = spark.createDataFrame([(f"k{i}", None if i % 3 == 0 else -i, draw.randrange(10)) for i in ids], "k string, v int, at int")
        touched = merge_keyed(batch, path, ["k"], ["at"], buckets=16)
        assert 1 <= len(touched) <= 4 and before < files() and len(files() - before) == len(touched)
        whole = tables.upsert(whole, batch, ["k"], ["at"])
        assert sorted(map(tuple, read_keyed(spark, path).select("k", "v", "at", "note").collect()), key=str) == sorted(map(tuple, whole.select("k", "v", "at", "note").collect()), key=str)
    assert merge_keyed(whole.limit(0), path, ["k"], buckets=16) == []


def test_a_load_that_died_changes_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    assert read_keyed(spark, path) is None
    merge_keyed(spark.createDataFrame([(1, "a")], "k int, v string"), path, ["k"], buckets=4)
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("lost")))
    with pytest.raises(RuntimeError):
        merge_keyed(spark.sql("select 1 as k, 'b' as v"), path, ["k"], buckets=4)
    assert [tuple(r) for r in read_keyed(spark, path).collect()] == [(1, "a")]


def test_live_load_in_buckets_equals_the_full_merge(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = lambda df: sorted(map(tuple, df.select(*market.QUOTE_COLUMNS, "watch").collect()))
    assert rows(market.live_market_in_buckets(spark, base)) == rows(market.live_market_current(spark, base))
