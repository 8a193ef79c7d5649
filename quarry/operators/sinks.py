"""Sinks: staged CSV, catalog tables, appends and the run audit.

Writers never overwrite an input.  ``write_new`` puts a result in a fresh
folder and reads it back, which both persists it and cuts the lineage of
what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.tables import cast_to
from quarry.sources.tables import CSV_OPTIONS


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist yet, and scan it back."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a fresh Parquet folder of the shared work area and scan it back.

    This cuts the lineage (later steps and task retries read the files,
    never recompute the plan) and, unlike ``DataFrame.checkpoint``, runs the
    plan a single time.
    """
    from quarry.session import new_location

    return write_new(df, new_location(df.sparkSession, "stage", name))


def write_csv(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Header CSV without an index column into a new folder ``path`` (never over existing data).

    ``header`` renames the columns in the file (e.g. 'Company Name').
    Quotes are escaped by doubling and white space is kept.
    """
    out = df.toDF(*header) if header else df
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    out.write.mode("errorifexists").options(**opts).csv(path)


def ensure_table(spark: SparkSession, name: str, schema: str | T.StructType, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Create a Parquet catalog table at ``location`` unless it already exists."""
    if isinstance(schema, T.StructType):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    else:
        ddl = schema
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{parts} LOCATION '{location}'")


def append_rows(df: DataFrame, table: str, by_position: bool = True) -> None:
    """Append rows to a catalog table, casting to its column types (positional by default)."""
    spark = df.sparkSession
    target = spark.table(table).schema
    spark_cols = [f for f in target.fields]
    cast_to(df, T.StructType(spark_cols), by_position=by_position).write.insertInto(table)


def record_run(spark: SparkSession, log_path: str, rows: int, job: str) -> None:
    """Append one audit row (completion time, rows loaded, job) to the run log at ``log_path``."""
    spark.range(1).select(
        F.current_timestamp().alias("ran_at"),
        F.lit(rows).cast("bigint").alias("rows"),
        F.lit(job).alias("job"),
    ).write.mode("append").parquet(log_path)
