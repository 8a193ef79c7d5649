"""Run-log lines: which lines are runs, and their local and absolute times."""

import datetime as dt

from quarry.plans import runlog


def test_parse_run_lines(spark):
    # Log lines below are made up for the test.
    lines = spark.createDataFrame([
        (1, "r/stock/log.txt", 1, ""),
        (2, "r/stock/log.txt", 2, "This Script ran at:  2026-06-10 10:55:04.271007."),
        (3, "r/airflow/log.txt", 1, "This Script ran at:  2026-06-10 11:05:03.000001+05:45."),
        (4, "r/stock/log.txt", 3, "Traceback (most recent call last):"),
        (5, "r/stock/log.txt", 4, "This Script ran at: 2026-06-10 11:00:00."),      # one space only
        (6, "r/stock/log.txt", 5, "This Script ran at:  2026-06-10 11:00:00."),
    ], "line_id bigint, file string, line_no int, line string")
    runs = {r.line_id: r for r in runlog.parse_run_lines(lines).collect()}
    assert set(runs) == {2, 3, 6}
    assert runs[2].utc_offset_min is None and runs[3].utc_offset_min == 345
    assert runs[2].ran_at_local == dt.datetime(2026, 6, 10, 10, 55, 4, 271007)
    assert runs[2].ran_at == dt.datetime(2026, 6, 10, 5, 10, 4, 271007)
    assert runs[3].ran_at == dt.datetime(2026, 6, 10, 5, 20, 3, 1)
    keys = {(r.dt, r.dag_id) for r in runlog.ledger_keys_from_log(runlog.parse_run_lines(lines)).collect()}
    assert keys == {(dt.date(2026, 6, 10), "r/stock"), (dt.date(2026, 6, 10), "r/airflow")}
