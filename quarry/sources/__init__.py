"""Readers for stored pages, staged files and document collections."""

from quarry.sources.documents import parse_documents
from quarry.sources.tables import (
    SCHEMAS, read_collection, read_csv, read_csv_positional, read_pages, read_table,
)

__all__ = ["SCHEMAS", "parse_documents", "read_collection", "read_csv", "read_csv_positional",
           "read_pages", "read_table"]
