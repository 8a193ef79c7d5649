"""A keyed table of which a batch rewrites only the parts it touches.

Rows are dealt into buckets by a hash of their key.  A load reads the buckets its
keys fall into, merges them and writes them to new folders; the others keep
their files.  Each load ends by writing a short list of the folder that holds
each bucket: until then readers see the table as it was, and a load that died
left nothing but unused files.  Of two loads at once, the second to end fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tables
from quarry.operators.sinks import materialize
from quarry.sources.tables import read_stored

BUCKETS = 64


def _versions(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The number of the last load and the folder of each bucket then."""
    stored = read_stored(spark, f"{path}/versions")
    if stored is None:
        return -1, {}
    last = stored.agg(F.max("version")).first()[0]
    return int(last), {r.bucket: r.folder for r in stored.where(F.col("version") == last).collect()}


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first load."""
    _, folders = _versions(spark, path)
    return spark.read.parquet(*(f"{path}/{f}" for f in folders.values())) if folders else None


def merge_keyed(batch: DataFrame, path: str, keys: list[str], order_by: list[str] | None = None, buckets: int = BUCKETS) -> list[int]:
    """Merge ``batch`` (one row per key) into the table at ``path`` as :func:`tables.upsert` does; returns the buckets written.

    ``buckets`` must stay the same for the life of the table, and so many that
    each fits a task.  A batch has the table's columns, or some of them.
    """
    spark = batch.sparkSession
    version, folders = _versions(spark, path)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    batch = materialize(batch.withColumn("_bucket", bucket), "batch")
    touched = sorted(r[0] for r in batch.select("_bucket").distinct().collect())
    if not touched:
        return []
    old = [f"{path}/{folders[b]}" for b in touched if b in folders]
    rows = batch.drop("_bucket")
    if old:
        rows = tables.upsert(spark.read.parquet(*old), rows, keys, order_by)
    elif folders:
        rows = spark.read.parquet(f"{path}/{next(iter(folders.values()))}").limit(0).unionByName(rows, allowMissingColumns=True)
    folder = f"data/load={uuid.uuid4().hex}"
    rows.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{path}/{folder}")
    folders |= {b: f"{folder}/_bucket={b}" for b in touched}
    spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1).write.mode("errorifexists").parquet(f"{path}/versions/version={version + 1}")
    return touched
