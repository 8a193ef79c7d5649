"""Scans of the stored tables, always with an explicit schema.

Reading with a declared schema keeps types stable (a symbol ``NA`` stays a
string, a timestamp stays an instant) and lets Parquet prune columns and push
filters before anything reaches Python.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import table_path

_PAGE_FIELDS = "page_id bigint, url string, fetched_at timestamp, status int, html string"

# Declared layout of every stored table this library reads.
SCHEMAS: dict[str, str] = {
    "listings": "symbol string, company_name string, sector string, listed_on date, face_value bigint",
    "quote_state": ("symbol string, ltp double, percentage_change double, high double, low double, "
                    "open double, quantity bigint, fetched_at timestamp, page_id bigint, row_no int, "
                    "watch string"),
    "market_pages": _PAGE_FIELDS,
    "history_pages": ("page_id bigint, crawl_id bigint, symbol string, url string, "
                      "fetched_at timestamp, status int, html string"),
    "title_pages": _PAGE_FIELDS,
    "directory_pages": _PAGE_FIELDS,
    "pages": "page_id bigint, url string, html string",
    "doc_requests": "request_id bigint, collection string, body string, many boolean, sent_at timestamp",
    "run_log_lines": "line_id bigint, file string, line_no int, line string",
    "ledger_ops": "op_id bigint, op string, dt date, dag_id string, requested_at timestamp",
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under ``base`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


def read_pages(spark: SparkSession, path: str, schema: str | T.StructType = _PAGE_FIELDS,
               text: bool = False) -> DataFrame:
    """Stored page snapshots.

    A Parquet table by default; with ``text`` a folder of raw HTML files, one
    page per file, becoming ``page_id`` (hash of the path), ``url`` (the file
    path) and ``html``.
    """
    if text:
        from pyspark.sql import functions as F
        raw = spark.read.option("wholetext", True).text(path)
        return raw.select(
            F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
            F.col("_metadata.file_path").alias("url"),
            F.col("value").alias("html"),
        )
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return spark.read.schema(schema).parquet(path)


# CSV dialect shared by the writer and reader: header, quotes escaped by
# doubling, white space kept, only empty fields read as null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "mode": "FAILFAST",
}


# A quoted empty field is an empty string, an unquoted one null; quoted fields may span lines.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing is stored yet; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Header CSV; with ``schema`` the columns take those names and types, else all strings."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_positional(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Header CSV whose header is skipped; string columns are named by position."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).toDF(*names)


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored document collection (Parquet with a variant ``doc``, or JSON lines)."""
    if fmt == "json":
        return spark.read.json(path)
    return spark.read.parquet(path)
