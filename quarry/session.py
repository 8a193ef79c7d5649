"""Session set-up and the shared work folder.

Jobs that write (staged CSV, new state tables, audit rows, stream sinks and
checkpoints) put their output under the cluster's shared folder named by
``spark.checkpoint.dir``.  The library reads that setting and never falls
back to a machine-local folder; callers without a cluster set it themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the library's jobs are tuned for.  Pages can be tens of kilobytes
# or more, so Arrow batches to Python workers are capped by bytes (16 MiB) as
# well as rows, which bounds Python worker memory whatever the page sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict | None = None) -> SparkSession:
    """A session with the library's defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; fails when it is unset."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a shared folder")
    return d.rstrip("/")


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder under the shared folder for one run's output."""
    return "/".join([shared_dir(spark), "quarry", *parts, uuid.uuid4().hex])


def fixed_location(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared folder (for tables a rerun must find again)."""
    return "/".join([shared_dir(spark), "quarry", *parts])


def table_path(base: str, name: str) -> str:
    """Path of a stored table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")
