"""Loader run logs -> audit table of completion times -> cadence and ledger keys.

A completed run writes ``This Script ran at:  <timestamp>.`` where the
timestamp is market-local wall-clock time, naive in the script logs and
with an explicit ``+05:45`` in the scheduler logs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timeutil import MARKET_OFFSET, TRADING_FIRST_HOUR, TRADING_LAST_HOUR, local_time
from quarry.operators import sinks, tables
from quarry.operators.scan import scan
from quarry.plans import ledger
from quarry.session import fixed_location, new_location
from quarry.sources.tables import read_stored, read_table

# Minute of each trading hour at which the scheduled loads start.
SCHEDULED_MINUTE = 5
# A completed-run line: fixed text, two spaces, timestamp, optional offset, final dot.
RUN_LINE = (r"^This Script ran at:  ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?)"
            r"([+-][0-9]{2}:[0-9]{2})?\.$")


def parse_run_lines(lines: DataFrame) -> DataFrame:
    """Run lines with ``ran_at_local`` (as written), ``utc_offset_min`` and the instant ``ran_at``."""
    ts = F.regexp_extract("line", RUN_LINE, 1)
    off = F.regexp_extract("line", RUN_LINE, 3)
    offset_min = F.when(off != "", (F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
                                    * (F.substring(off, 2, 2).cast("int") * 60
                                       + F.substring(off, 5, 2).cast("int"))))
    zone = F.when(off != "", off).otherwise(F.lit(MARKET_OFFSET))
    runs = lines.filter(F.col("line").rlike(RUN_LINE)).select(
        "line_id", "file", "line_no",
        ts.try_cast("timestamp_ntz").alias("ran_at_local"),
        offset_min.cast("int").alias("utc_offset_min"),
        F.try_to_timestamp(F.concat(ts, zone), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")).alias("ran_at"))
    return runs.filter(F.col("ran_at_local").isNotNull())


def run_log_audit(spark: SparkSession, base: str) -> DataFrame:
    """Completion times of every logged run, appended to an audit table."""
    runs = parse_run_lines(read_table(spark, base, "run_log_lines"))
    # One audit table per log source, so a rerun over the same logs adds nothing.
    source = hashlib.sha256(os.path.abspath(base).encode()).hexdigest()[:16]
    audit = fixed_location(spark, "run_audit", source)
    stored = read_stored(spark, audit)
    # a line that changed since is a new entry
    new = runs if stored is None else runs.join(
        stored.select("line_id", "ran_at"), on=["line_id", "ran_at"], how="left_anti").select(runs.columns)
    new.write.mode("append").parquet(audit)
    return runs.select("line_id", "file", "line_no", "ran_at_local", "utc_offset_min", "ran_at")


def run_cadence_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per log file: runs, first and last run, median and largest same-day gap in seconds."""
    runs = parse_run_lines(read_table(spark, base, "run_log_lines"))
    per_file = runs.groupBy("file").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("ran_at_local").alias("first_run"),
        F.max("ran_at_local").alias("last_run"))
    # Gaps are taken over distinct run times within one file and day, so a window
    # partition holds one day of one job's runs however many copies of the logs are stored.
    distinct = runs.select("file", "ran_at_local").distinct().withColumn("_day", F.to_date("ran_at_local"))
    prev = F.lag("ran_at_local").over(Window.partitionBy("file", "_day").orderBy("ran_at_local"))
    micros = F.unix_micros(F.col("ran_at_local").cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))
    gaps = distinct.select("file", (micros / F.lit(1e6)).alias("gap")).filter(F.col("gap").isNotNull())
    g = gaps.groupBy("file").agg(F.percentile("gap", 0.5).alias("median_gap_s"),
                                 F.max("gap").alias("max_gap_s"))
    return per_file.join(g, on="file", how="left").select(
        "file", "runs", "first_run", "last_run", "median_gap_s", "max_gap_s")


def ledger_keys_from_log(runs: DataFrame) -> DataFrame:
    """Run-ledger keys: logical date and job name (the log file without '/log.txt')."""
    return runs.select(F.to_date("ran_at_local").alias("dt"),
                       F.regexp_replace("file", r"/log\.txt$", "").alias("dag_id"))


def run_ledger_from_log(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (date, job) ledger keys of the logged runs, with run counts."""
    runs = parse_run_lines(read_table(spark, base, "run_log_lines"))
    return ledger_keys_from_log(runs).groupBy("dt", "dag_id").agg(F.count(F.lit(1)).alias("runs"))


def backfill(known: DataFrame, logged: DataFrame) -> DataFrame:
    """The ledger ``known`` with the ``logged`` keys it lacks, marked ``backfilled``.

    The inserts obey the ledger's key: a null or repeated one fails the job.
    """
    missing = tables.delete_by_key(logged.select(*ledger.KEY), known, ledger.KEY)
    return tables.insert_unique(known.withColumn("backfilled", F.lit(False)), missing.withColumn("backfilled", F.lit(True)), ledger.KEY)


def run_ledger_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The run ledger with the runs that only the loader logs know added, written anew."""
    known = ledger.reset_run(spark, base)
    return sinks.write_new(backfill(known, run_ledger_from_log(spark, base)), new_location(spark, "run_ledger_backfill"))


def missed_slots(runs: DataFrame) -> DataFrame:
    """Scheduled times between a file's first and last run at which no run started within the hour.

    ``runs`` has ``file`` and the instant ``ran_at``.  The schedule fires at
    minute 5 of every trading hour.  Returns ``file, slot, previous_run`` in market time.
    """
    ran = runs.select("file", local_time("ran_at").alias("at")).distinct()
    span = ran.groupBy("file").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    days = span.select("*", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day")).where(F.dayofweek("day").between(1, 5))
    hours = F.explode(F.sequence(F.lit(TRADING_FIRST_HOUR), F.lit(TRADING_LAST_HOUR)))
    slots = days.select("*", hours.alias("hour")).select(
        "file", "first", "last", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours="hour", mins=F.lit(SCHEDULED_MINUTE))).alias("at"))
    slots = slots.where("at > first and at < last").select("file", "at")
    # slots are an hour apart, so each run can serve only the one it follows
    late = F.make_dt_interval(mins=F.lit(SCHEDULED_MINUTE))
    served = ran.select("file", (F.date_trunc("hour", F.col("at") - late).cast("timestamp_ntz") + late).alias("at")).distinct()
    missed = slots.join(served, ["file", "at"], "left_anti")
    events = ran.select("file", "at", F.col("at").alias("run")).unionByName(missed.withColumn("run", F.lit(None).cast("timestamp_ntz")))
    return scan(events, ["file"], ["at"], {"previous_run": ("max", "run")}).where("run is null").select("file", F.col("at").alias("slot"), "previous_run")


def missed_scheduled_runs(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled market loads that left no completed run in their log."""
    runs = parse_run_lines(read_table(spark, base, "run_log_lines"))
    return missed_slots(runs.where(F.col("file").endswith("/airflow/log.txt")))


def record_runs(spark: SparkSession, runs: DataFrame, job: str) -> None:
    """Append one audit row per run batch to the job's run log."""
    sinks.record_run(spark, fixed_location(spark, "run_log", job), runs.count(), job)


# Reference SQL (DuckDB) for the run-log jobs, over the table run_log_lines.
_RUN_LINES_CTE = r"""
WITH runs AS (
  SELECT line_id, file, line_no,
         CAST(regexp_extract(line, '^This Script ran at:  ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)([+-][0-9]{2}:[0-9]{2})?\.$', 1) AS TIMESTAMP) AS ran_at_local,
         NULLIF(regexp_extract(line, '^This Script ran at:  ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)([+-][0-9]{2}:[0-9]{2})?\.$', 3), '') AS off
  FROM run_log_lines
  WHERE regexp_matches(line, '^This Script ran at:  ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)([+-][0-9]{2}:[0-9]{2})?\.$')
)
"""

# One row per completed run line with its local time, written offset and instant.
RUN_AUDIT_SQL = _RUN_LINES_CTE + """
SELECT line_id, file, line_no, ran_at_local,
       CAST(CASE WHEN off IS NULL THEN NULL
                 ELSE (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(off, 2, 2) AS INTEGER) * 60 + CAST(substr(off, 5, 2) AS INTEGER)) END
            AS INTEGER) AS utc_offset_min,
       CAST(ran_at_local - to_minutes(CAST(COALESCE(
            (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(off, 2, 2) AS INTEGER) * 60 + CAST(substr(off, 5, 2) AS INTEGER)), 345) AS BIGINT))
            AS TIMESTAMPTZ) AS ran_at
FROM runs
"""

# Distinct (date, job) ledger keys of the logged runs with run counts.
LEDGER_KEYS_FROM_LOG_SQL = _RUN_LINES_CTE + """
SELECT CAST(ran_at_local AS DATE) AS dt, regexp_replace(file, '/log\\.txt$', '') AS dag_id,
       CAST(count(*) AS BIGINT) AS runs
FROM runs GROUP BY 1, 2
"""

# Per file: runs, first and last run, median and largest same-day gap in seconds.
RUN_CADENCE_SQL = _RUN_LINES_CTE + """
, per_file AS (
  SELECT file, CAST(count(*) AS BIGINT) AS runs, min(ran_at_local) AS first_run, max(ran_at_local) AS last_run
  FROM runs GROUP BY file
), distinct_runs AS (
  SELECT DISTINCT file, ran_at_local FROM runs
), gaps AS (
  SELECT file,
         (epoch_us(ran_at_local) - epoch_us(lag(ran_at_local) OVER (
            PARTITION BY file, CAST(ran_at_local AS DATE) ORDER BY ran_at_local))) / 1e6 AS gap
  FROM distinct_runs
), g AS (
  SELECT file, quantile_cont(gap, 0.5) AS median_gap_s, max(gap) AS max_gap_s
  FROM gaps WHERE gap IS NOT NULL GROUP BY file
)
SELECT p.file, runs, first_run, last_run, median_gap_s, max_gap_s
FROM per_file p LEFT JOIN g ON p.file = g.file
"""
