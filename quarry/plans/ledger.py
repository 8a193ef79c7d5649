"""The run ledger: a set of (logical date, job) keys under a primary key.

Requests insert or delete one key each and apply in ``(requested_at,
op_id)`` order.  An insert of a present key or with a null part is
rejected; a delete of an absent key does nothing.  So a key is in the final
ledger exactly when its last valid request is an insert, which is one
aggregate per key with no sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sinks, tables
from quarry.session import fixed_location, new_location
from quarry.sources.tables import read_table

KEY = ["dt", "dag_id"]
LEDGER_DDL = "dt date, dag_id string"
OPS = ("insert", "delete")


def valid_ops(ops: DataFrame) -> DataFrame:
    """One row per op_id, with op exactly 'insert' or 'delete'."""
    return ops.dropDuplicates(["op_id"]).filter(F.col("op").isin(*OPS))


def apply_ops(ops: DataFrame) -> DataFrame:
    """The ledger after all requests: keys whose last valid request is an insert."""
    keyed = valid_ops(ops).dropna(subset=KEY)
    last = tables.latest_by_key(keyed.select(*KEY, "op", "requested_at", "op_id"), KEY,
                                ["requested_at", "op_id"])
    return last.filter(F.col("op") == "insert").select(*KEY)


def rejected_inserts(ops: DataFrame) -> DataFrame:
    """Insert requests that break the key: a null part, or the key present just before."""
    v = valid_ops(ops)
    null_key = F.col("dt").isNull() | F.col("dag_id").isNull()
    keyed = v.filter(~null_key).select("op_id", "op", *KEY, "requested_at")
    prev = tables.previous_by_key(keyed, KEY, ["requested_at", "op_id"], ["op"], prefix="_prev_")
    dup = prev.filter((F.col("op") == "insert") & (F.col("_prev_op") == "insert"))
    nulls = v.filter(null_key & (F.col("op") == "insert"))
    return (dup.select("op_id", *KEY, F.lit("duplicate_key").alias("reason"))
            .unionByName(nulls.select("op_id", *KEY, F.lit("null_key").alias("reason"))))


def _ops(spark, base):
    return read_table(spark, base, "ledger_ops")


def reset_run(spark: SparkSession, base: str) -> DataFrame:
    """Maintain the ledger: create it if absent, apply all requests, write the result anew."""
    location = fixed_location(spark, "run_ledger", "table")
    sinks.ensure_table(spark, "run_ledger", LEDGER_DDL, location)
    ops = _ops(spark, base)
    run = new_location(spark, "run_ledger")
    sinks.write_new(rejected_inserts(ops), f"{run}/rejected_inserts")
    return sinks.write_new(apply_ops(ops), f"{run}/ledger")


def ledger_delete_key(spark: SparkSession, base: str) -> DataFrame:
    """Inserted keys that no delete request names, ignoring order."""
    ops = _ops(spark, base)
    inserted = ops.filter(F.col("op") == "insert").dropna(subset=KEY).select(*KEY).distinct()
    deletes = ops.filter(F.col("op") == "delete").select(*KEY)
    return tables.delete_by_key(inserted, deletes, KEY)


def ledger_insert_unique(spark: SparkSession, base: str) -> DataFrame:
    """Insert requests that would break the ledger key, with why."""
    return rejected_inserts(_ops(spark, base))


# Reference SQL (DuckDB) for the ledger jobs, over the table ledger_ops.

# Keys whose last valid request, by (requested_at, op_id), is an insert.
LEDGER_AFTER_REQUESTS_SQL = """
WITH ops AS (
  SELECT DISTINCT op_id, op, dt, dag_id, requested_at FROM ledger_ops
  WHERE op IN ('insert', 'delete')
), ranked AS (
  SELECT dt, dag_id, op,
         row_number() OVER (PARTITION BY dt, dag_id ORDER BY requested_at DESC, op_id DESC) AS rn
  FROM ops WHERE dt IS NOT NULL AND dag_id IS NOT NULL
)
SELECT dt, dag_id FROM ranked WHERE rn = 1 AND op = 'insert'
"""

# Inserted keys that no delete names.
INSERTED_KEYS_NEVER_DELETED_SQL = """
SELECT dt, dag_id FROM ledger_ops WHERE op = 'insert' AND dt IS NOT NULL AND dag_id IS NOT NULL
EXCEPT
SELECT dt, dag_id FROM ledger_ops WHERE op = 'delete' AND dt IS NOT NULL AND dag_id IS NOT NULL
"""

# Inserts rejected for a null key part or a key present just before them.
REJECTED_INSERTS_SQL = """
WITH ops AS (
  SELECT DISTINCT op_id, op, dt, dag_id, requested_at FROM ledger_ops
  WHERE op IN ('insert', 'delete')
), keyed AS (
  SELECT *, lag(op) OVER (PARTITION BY dt, dag_id ORDER BY requested_at, op_id) AS prev_op
  FROM ops WHERE dt IS NOT NULL AND dag_id IS NOT NULL
)
SELECT op_id, dt, dag_id, 'duplicate_key' AS reason FROM keyed WHERE op = 'insert' AND prev_op = 'insert'
UNION ALL
SELECT op_id, dt, dag_id, 'null_key' AS reason FROM ops
WHERE op = 'insert' AND (dt IS NULL OR dag_id IS NULL)
"""
