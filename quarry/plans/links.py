"""Every hyperlink of every stored page, resolved, with its host."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import extract
from quarry.sources.tables import read_table

PAGE_TABLES = ["market_pages", "history_pages", "title_pages", "directory_pages"]


def all_pages(spark: SparkSession, base: str, names=PAGE_TABLES) -> DataFrame:
    """The page tables stacked, with a ``source`` column naming each row's table."""
    parts = [read_table(spark, base, n).select(F.lit(n).alias("source"), "page_id", "url", "html")
             for n in names]
    return reduce(lambda a, b: a.unionByName(b), parts)


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """Every ``a`` element with an href in any stored page with a body, whatever its status."""
    pages = all_pages(spark, base).filter(F.col("html").isNotNull())
    links = extract.extract_links(pages, "a", keep=["source", "page_id", "url"])
    return links.select("source", "page_id", "link_no", "href", F.col("target").alias("url"), "host")
