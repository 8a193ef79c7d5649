"""Queries against reference SQL run in DuckDB over the same stored tables."""

import datetime as dt
import math

import duckdb
import pytest

from quarry.plans import ledger, market, runlog

CASES = [
    (ledger.reset_run, ledger.LEDGER_AFTER_REQUESTS_SQL, ["ledger_ops"]),
    (ledger.ledger_delete_key, ledger.INSERTED_KEYS_NEVER_DELETED_SQL, ["ledger_ops"]),
    (ledger.ledger_insert_unique, ledger.REJECTED_INSERTS_SQL, ["ledger_ops"]),
    (runlog.run_log_audit, runlog.RUN_AUDIT_SQL, ["run_log_lines"]),
    (runlog.run_ledger_from_log, runlog.LEDGER_KEYS_FROM_LOG_SQL, ["run_log_lines"]),
    (runlog.run_cadence_stats, runlog.RUN_CADENCE_SQL, ["run_log_lines"]),
    (market.trading_hours_snapshots, market.TRADING_HOURS_SQL, ["market_pages"]),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("fn,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_equals_reference_sql(spark, data_dir, folder, fn, sql, tables):
    base = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = rows_of(con.execute(sql).fetchall())
    got = rows_of(fn(spark, base).collect())
    assert got == expected
