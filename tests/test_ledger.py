"""Run ledger: final state and rejected inserts, against a sequential replay."""

import datetime as dt
import random

from quarry.plans import ledger


def replay(ops):
    state, rejected = set(), {}
    seen = set()
    for op_id, op, d, dag, at in sorted(ops, key=lambda o: (o[4], o[0])):
        if op_id in seen or op not in ("insert", "delete"):
            continue
        seen.add(op_id)
        key = (d, dag)
        if op == "insert":
            if d is None or dag is None:
                rejected[op_id] = "null_key"
            elif key in state:
                rejected[op_id] = "duplicate_key"
            else:
                state.add(key)
        elif d is not None and dag is not None:
            state.discard(key)
    return state, rejected


def make_ops(seed, n=300):
    rnd = random.Random(seed)
    days = [dt.date(2026, 1, d) for d in range(1, 6)] + [None]
    dags = ["etl", "load", None]
    ops = []
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(n):
        op = rnd.choice(["insert", "insert", "delete", "INSERT", "remove"])
        row = (i, op, rnd.choice(days), rnd.choice(dags), base + dt.timedelta(minutes=rnd.randint(0, 500)))
        ops.append(row)
        if rnd.random() < 0.05:
            ops.append(row)        # logged twice
    return ops


def test_ledger_matches_replay(spark):
    for seed in range(3):
        ops = make_ops(seed)
        df = spark.createDataFrame(ops, "op_id bigint, op string, dt date, dag_id string, requested_at timestamp")
        state, rejected = replay(ops)
        assert {(r.dt, r.dag_id) for r in ledger.apply_ops(df).collect()} == state
        assert {r.op_id: r.reason for r in ledger.rejected_inserts(df).collect()} == rejected
