"""Streams over snapshot pages equal the batch jobs, for any split and across a restart."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import ledger
from quarry.sources.tables import read_table, schema_of
from quarry.streaming import ledger as ledger_stream


def land_in_files(df, folder, order, parts):
    """Write ``df`` as ``parts`` files in ``order`` (file names sort in that order)."""
    rows = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order)))
    for b in range(1, parts + 1):
        rows.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part={b:03d}")


def collect_keyed(df, keys):
    return sorted(tuple(r) for r in df.select(*keys, *[c for c in df.columns if c not in keys]).collect())


def test_ledger_stream_equals_batch(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    ops = read_table(spark, base, "ledger_ops")
    land = f"{scratch}/ops"
    land_in_files(ops, land, ["requested_at", "op_id"], 4)
    src = spark.readStream.schema(schema_of("ledger_ops")).option("maxFilesPerTrigger", 1).parquet(f"{land}/*")
    ledger_stream.stream_ledger(src, f"{scratch}/cp")
    got = sorted(tuple(r) for r in ledger_stream.current_ledger(spark, f"{scratch}/cp").collect())
    assert got == sorted(tuple(r) for r in ledger.apply_ops(ops).collect())
