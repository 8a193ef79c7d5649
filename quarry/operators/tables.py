"""Keyed state and table changes: latest row per key, upsert, delete, unique insert.

Stored Parquet tables are immutable here: every change is a DataFrame ->
DataFrame function whose result the caller writes to a new location.  That
keeps reruns and task retries safe, and never overwrites a table that the
same plan is still reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The last row per key by ``order_by``: the net effect of repeated upserts.

    One aggregate with a map-side partial step, so a hot key is reduced on
    every partition before the shuffle.  ``order_by`` must not tie within a key.
    """
    payload = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*payload), F.struct(*order_by)).alias("_last"))
            .select(*keys, "_last.*"))


def classify_changes(target: DataFrame, batch: DataFrame, keys: list[str],
                     order_by: list[str] | None = None) -> DataFrame:
    """Per batch key: ``change`` ('update' when the key is stored, else 'insert').

    With ``order_by`` also ``stale``: the stored row is newer than the batch
    row (always false for inserts).  ``batch`` holds one row per key.
    """
    order_by = order_by or []
    b = batch.select(*keys, F.struct(*order_by).alias("_bo") if order_by else F.lit(None).alias("_bo"))
    t = target.select(*keys, F.struct(*order_by).alias("_to") if order_by else F.lit(None).alias("_to"),
                      F.lit(True).alias("_stored"))
    j = b.join(t, on=keys, how="left")
    stored = F.col("_stored").isNotNull()
    cols = [*keys, F.when(stored, F.lit("update")).otherwise(F.lit("insert")).alias("change")]
    if order_by:
        cols.append((stored & F.coalesce(F.col("_to") > F.col("_bo"), F.lit(False))).alias("stale"))
    return j.select(*cols)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str],
           order_by: list[str] | None = None) -> DataFrame:
    """Merge a batch (one row per key) into a keyed table.

    Keys only in the target stay; new keys are added; for a shared key the
    batch row replaces the stored one field by field, a supplied null
    included, unless ``order_by`` says the stored row is newer.  Columns only
    the target has are always kept from the target (null for new keys).
    Output columns: the target's, then any the batch adds.
    """
    t_cols = [c for c in target.columns if c not in keys]
    b_cols = [c for c in batch.columns if c not in keys]
    t = target.select(*keys, F.struct(*t_cols).alias("_t"), F.lit(True).alias("_in_t"))
    b = batch.select(*keys, F.struct(*b_cols).alias("_b"), F.lit(True).alias("_in_b"))
    j = t.join(b, on=keys, how="full_outer")
    take_batch = F.col("_in_b").isNotNull()
    if order_by:
        newer_stored = F.coalesce(
            F.struct(*[F.col(f"_t.{c}") for c in order_by]) > F.struct(*[F.col(f"_b.{c}") for c in order_by]),
            F.lit(False))
        take_batch = take_batch & (F.col("_in_t").isNull() | ~newer_stored)
    out = []
    for c in t_cols:
        if c in b_cols:
            out.append(F.when(take_batch, F.col(f"_b.{c}")).otherwise(F.col(f"_t.{c}")).alias(c))
        else:
            out.append(F.col(f"_t.{c}").alias(c))
    for c in b_cols:
        if c not in t_cols:
            out.append(F.when(take_batch, F.col(f"_b.{c}")).otherwise(F.lit(None)).alias(c))
    return j.select(*keys, *out)


def delete_by_key(target: DataFrame, key_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Remove target rows whose key matches a row of ``key_rows``; no match is a no-op.

    A null key part never matches.
    """
    return target.join(key_rows.select(*keys).dropna().distinct(), on=keys, how="left_anti")


def key_violations(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that would break a primary key on ``keys``, with a ``reason``.

    'null_key' for a null key part, 'duplicate_key' when the key is already in
    ``target`` or occurs more than once in ``rows``.
    """
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    flagged = rows.withColumn("_null", null_key)
    repeated = (flagged.filter(~F.col("_null")).groupBy(*keys).count()
                .filter(F.col("count") > 1).select(*keys, F.lit(True).alias("_rep")))
    stored = target.select(*keys).distinct().withColumn("_stored", F.lit(True))
    j = flagged.join(repeated, on=keys, how="left").join(stored, on=keys, how="left")
    reason = (F.when(F.col("_null"), F.lit("null_key"))
              .when(F.col("_rep") | F.col("_stored"), F.lit("duplicate_key")))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_null", "_rep", "_stored")


def insert_unique(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Append ``rows`` under a primary key; fails the job if any row breaks it."""
    bad = key_violations(target, rows, keys)
    checked = rows.join(bad.select(*keys).dropna().distinct().withColumn("_bad", F.lit(True)),
                        on=keys, how="left")
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    # as a filter the check runs whatever columns are read later
    guard = F.when(null_key | F.col("_bad").isNotNull(), F.raise_error(F.lit("primary key violated")).cast("boolean")).otherwise(F.lit(True))
    return target.unionByName(checked.filter(guard).drop("_bad"))


def cast_to(df: DataFrame, schema: T.StructType, by_position: bool = True) -> DataFrame:
    """Cast columns to a target schema, binding by position (as an SQL INSERT does) or name."""
    if by_position:
        cols = [F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    else:
        cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def row_id(*cols) -> Column:
    """A stable 24-hex-digit id from the given columns (same input, same id)."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000"))
             for c in cols]
    return F.substring(F.sha2(F.concat_ws("\u001f", *parts), 256), 1, 24)


def previous_by_key(df: DataFrame, keys: list[str], order_by: list[str], values: list[str],
                    prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add, per row, the ``values`` of the preceding row of the same key (by ``order_by``).

    Equivalent to ``lag(v).over(Window.partitionBy(keys).orderBy(order_by))``
    but safe when one key holds a large share of all rows: rows are range
    partitioned on ``keys + order_by``, so a hot key is spread over many
    tasks; the lag is taken inside each (key, partition) slice and the first
    row of each slice gets the last row of the key's previous slice from a
    small per-slice summary (at most one row per key and partition).
    ``order_by`` must not tie within a key.
    """
    from quarry.operators.sinks import materialize

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # range boundaries are sampled: both uses below must see the same slices, so they are written once
    part = materialize(df.repartitionByRange(n, *[F.col(c) for c in keys + order_by])
                       .withColumn("_slice", F.spark_partition_id()), "slices")
    order = F.struct(*order_by)
    w = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    lagged = part.withColumns({f"{prefix}{v}": F.lag(v).over(w) for v in values}) \
        .withColumn("_first", F.row_number().over(w) == 1)
    slices = part.groupBy(*keys, "_slice").agg(
        F.min(order).alias("_lo"), F.max_by(F.struct(*values), order).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_lo")
    carry = slices.select(*keys, "_slice", F.lag("_last").over(before).alias("_carry"))
    j = lagged.join(carry, on=[*keys, "_slice"], how="left")
    out = {f"{prefix}{v}": F.when(F.col("_first"), F.col(f"_carry.{v}")).otherwise(F.col(f"{prefix}{v}"))
           for v in values}
    return j.withColumns(out).drop("_slice", "_first", "_carry")
