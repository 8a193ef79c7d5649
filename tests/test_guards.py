"""Checks that must stop bad data, storage that must read back as written, and reruns that add nothing."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import clean, sinks, tables
from quarry.plans import documents
from quarry.sources.documents import strict_json
from quarry.sources.tables import read_csv, read_stored


def test_strict_mode_fails_whatever_is_selected(spark):
    df = clean.split_invalid(spark.createDataFrame([(1, 5.0), (2, None)], "id int, price double"), {"no_price": F.col("price").isNull()})
    with pytest.raises(Exception, match="no_price"):
        clean.fail_on_invalid(df).select("id").collect()
    assert clean.fail_on_invalid(df.where("id = 1")).select("id").count() == 1


@pytest.mark.parametrize("rows", [[(1, "again")], [(None, "no key")], [(7, "x"), (7, "y")]])
def test_primary_key_is_enforced(spark, rows):
    target = spark.createDataFrame([(1, "one")], "k int, v string")
    with pytest.raises(Exception, match="primary key violated"):
        tables.insert_unique(target, spark.createDataFrame(rows, "k int, v string"), ["k"]).select("v").collect()
    assert tables.insert_unique(target, spark.createDataFrame([(2, "two")], "k int, v string"), ["k"]).count() == 2


def test_previous_row_equals_lag_without_shuffle_reuse(spark):
    df = spark.range(1_000_000).selectExpr("id % 3 as k", "xxhash64(id) as t", "id as v", "repeat('x', 5) as extra")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = tables.previous_by_key(df, ["k"], ["t"], ["v"])
        want = df.withColumn("want", F.lag("v").over(Window.partitionBy("k").orderBy("t"))).select("v", "want")
        assert got.join(want, "v").where("not (prev_v <=> want)").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_only_one_whole_json_value_is_accepted(spark):
    texts = ['{"rank":2}', '{"rank":2} trailing', '{"a":1},{"b":2}', "1],[2", '{"a":1}}', "[1, 2]", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", strict_json(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.i for r in rows if r.ok] == [0, 5]


def test_second_insert_adds_nothing(spark, scratch):
    requests = spark.createDataFrame(
        [("r1", "c", '{"a":1}', False, 1), ("r2", "c", '{"a":1} x', False, 2)], "request_id string, collection string, body string, many boolean, sent_at long")
    first, second = (documents.insert_documents(spark, requests, scratch).count() for _ in range(2))
    assert (first, second) == (1, 0)
    assert spark.read.parquet(f"{scratch}/collections").count() == spark.read.parquet(f"{scratch}/_rejected").count() == 1


def test_csv_returns_every_string_unchanged(spark, scratch):
    rows = [("", 1), ("two\nlines", 2), ('a "quote"', 3), ("NA", 4), (" b ", None), (None, 6)]
    sinks.write_csv(spark.createDataFrame(rows, "symbol string, n int"), f"{scratch}/csv")
    got = {tuple(r) for r in read_csv(spark, f"{scratch}/csv", "symbol string, n int").collect()}
    assert got == set(rows)


def test_only_a_missing_path_counts_as_nothing_stored(spark, scratch):
    assert read_stored(spark, f"{scratch}/none") is None
    spark.createDataFrame([("not parquet",)], "t string").write.text(f"{scratch}/text")
    with pytest.raises(Exception):
        read_stored(spark, f"{scratch}/text")
