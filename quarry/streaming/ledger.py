"""The run ledger kept current from a stream of ledger requests.

Each key's state is its last valid request by ``(requested_at, op_id)``, kept by
a streaming aggregation.  A repeated request row changes nothing, so replays are
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ledger import KEY, OPS
from quarry.session import new_location
from quarry.sources.tables import schema_of
from quarry.streaming import state
from quarry.streaming.market import source_path


def stream_ledger(ops: DataFrame, checkpoint: str, available_now: bool = True):
    """Keep, per ledger key, its last valid request while requests stream in."""
    valid = ops.filter(F.col("op").isin(*OPS)).dropna(subset=KEY)
    last = valid.groupBy(*KEY).agg(F.max_by("op", F.struct("requested_at", "op_id")).alias("op"))
    return state.keep(last, checkpoint, available_now)


def current_ledger(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keys whose last request was an insert."""
    held = state.read(spark, checkpoint, "dt date, dag_id string", "op string, latest struct<requested_at: timestamp, op_id: bigint>")
    return held.filter(F.col("op") == "insert").select(*KEY)


def stream_ledger_state(spark: SparkSession, base: str) -> DataFrame:
    """The run ledger after streaming every ledger request through a restartable query."""
    checkpoint = new_location(spark, "stream_ledger_state")
    ops = spark.readStream.schema(schema_of("ledger_ops")).parquet(source_path(base, "ledger_ops"))
    stream_ledger(ops, checkpoint)
    return current_ledger(spark, checkpoint)
